"""Selector-based element extraction from a table of HTML pages.

This is the only step of the page jobs that runs in Python. It is map-only; page selection,
filtering, numbering, deduplication and link traversal are all left to Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from feira.functions.markup import Element, PageScanner
from feira.functions.selectors import Selector
from feira.operators.parallelism import spread

# Number of ancestor levels in an element's context, used to find the text associated with a link.
CONTEXT_ANCESTOR_DEPTH = 3

# Elements are indexed in document order, so a subtree is a half-open index range.
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "attribute": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "surrounding_start": pa.int32(),
            "surrounding_end": pa.int32(),
        }
    )
)


def extract(
    pages: DataFrame, selectors: Mapping[str, Selector], among: DataFrame | None = None
) -> DataFrame:
    """Replace ``html`` with one array of matches per selector; failed fetches (null ``html``) are dropped.

    Each match has the element's ``text``, the ``attribute`` that the selector reads, and its position in
    the page. If ``among`` is given, only pages whose ``page_id`` appears in it are parsed and returned.
    """
    fetched = pages.where("html IS NOT NULL").selectExpr(
        "* EXCEPT (html)", "binary(html) AS html"
    )
    match_fields = [
        StructField(name, from_arrow_type(_MATCHES_TYPE)) for name in selectors
    ]
    schema = StructType(fetched.schema.fields[:-1] + match_fields)
    selected = (
        spread(fetched)
        if among is None
        else spread(fetched).join(among, "page_id", "left_semi")
    )
    return selected.select(*fetched.columns).mapInArrow(
        partial(_extract_batches, selectors=selectors), schema
    )


def _extract_batches(
    batches: Iterator[pa.RecordBatch], selectors: Mapping[str, Selector]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scanner = PageScanner(list(selectors.values()))
        columns = {name: [] for name in selectors}
        for page in batch.column("html"):
            matches = scanner.scan(page.as_py().decode("utf-8", "replace"))
            for (name, selector), elements in zip(selectors.items(), matches):
                columns[name].append(
                    [
                        _build_match_record(scanner, selector, element)
                        for element in _filter_matches(selector, elements)
                    ]
                )
        batch = batch.drop_columns("html")
        for name, column in columns.items():
            batch = batch.append_column(name, pa.array(column, _MATCHES_TYPE))
        yield batch


def _filter_matches(selector: Selector, elements: list[Element]) -> list[Element]:
    if selector.own_text_over is not None:
        elements = [
            element
            for element in elements
            if len(element.own_text) > selector.own_text_over
        ]
    return elements[:1] if selector.first_only else elements


def _build_match_record(
    scanner: PageScanner, selector: Selector, element: Element
) -> tuple:
    text = scanner.text_of(element) if selector.text else ""
    ancestor = element.ancestor(CONTEXT_ANCESTOR_DEPTH)
    context_range = (ancestor.start, ancestor.end) if ancestor else (None, None)
    return (
        text,
        element.attributes.get(selector.read),
        element.start,
        element.end,
        *context_range,
    )
