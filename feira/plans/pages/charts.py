"""Extract entries from stored film chart pages. Years and ratings are kept as raw strings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import literal, aliased_exprs
from feira.functions.selectors import Selector
from feira.operators.extraction import extract
from feira.sources.csv_files import replace_csv
from feira.sources.scratch import materialize, resolve_output_folder
from feira.sources.tables import Shop, Source

_ENTRY_FIELDS = ("title", "year", "rating")


@dataclass(frozen=True)
class ChartLayout:
    """Selectors and filters for the entry fields on a chart site."""

    title: Selector = Selector("h3", "ipc-title__text")
    year: Selector = Selector("span", "jttFlJ", within=Selector("div", "cZkKPy"))
    rating: Selector = Selector("span", "ipc-rating-star--rating")
    # Filter out false matches: the page heading shares its markup with titles, and running times with years.
    page_heading: str = "Filmarol Charts"
    year_pattern: str = "199|200|201"


LAYOUT = ChartLayout()


def chart_first_entry(
    spark: SparkSession, source: Source, layout: ChartLayout = LAYOUT
) -> DataFrame:
    """Return the first title, year and rating on each chart page, matched independently."""
    pages = extract_chart_fields(Shop(spark, source), layout)
    return pages.selectExpr(
        "page_id", *(f"get({field}, 0).text AS {field}" for field in _ENTRY_FIELDS)
    )


def chart_entries(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    layout: ChartLayout = LAYOUT,
) -> DataFrame:
    """Extract all chart entries and export them to ``chart_entries`` under ``target``.

    Years and ratings are assigned to the preceding title, so a missing value never misaligns later entries.
    """
    matches = _assign_fields_to_entries(
        extract_chart_fields(Shop(spark, source), layout)
    ).filter("entry > 0")
    aggs = {
        field: f"min_by(text, place) FILTER (WHERE part = '{field}')"
        for field in _ENTRY_FIELDS
    }
    entries = materialize(
        matches.groupBy("page_id", *aliased_exprs(position="entry")).agg(
            *aliased_exprs(**aggs)
        )
    )
    export = entries.sortWithinPartitions("page_id", "position").selectExpr(
        *(f"{c} AS {c.title()}" for c in _ENTRY_FIELDS)
    )
    replace_csv(export, f"{resolve_output_folder(spark, target)}/chart_entries")
    return entries


def chart_lists_by_position(
    spark: SparkSession, source: Source, layout: ChartLayout = LAYOUT
) -> DataFrame:
    """Zip titles, years and ratings by list position, as in the legacy export, and flag misaligned rows."""
    positional_aggs = {
        field: f"max(text) FILTER (WHERE by_list AND part = '{field}')"
        for field in _ENTRY_FIELDS
    }
    entry_aggs = {
        f"own_{c}": f"min_by(text, place) FILTER (WHERE NOT by_list AND part = '{c}')"
        for c in _ENTRY_FIELDS[1:]
    }
    return (
        _assign_fields_to_entries(extract_chart_fields(Shop(spark, source), layout))
        .selectExpr(
            "*", "stack(2, true, place + 1, false, entry) AS (by_list, position)"
        )
        .groupBy("page_id", "position")
        .agg(*aliased_exprs(**positional_aggs, **entry_aggs))
        .dropna(subset=_ENTRY_FIELDS)
        .selectExpr(
            "page_id",
            "position",
            *_ENTRY_FIELDS,
            "year <=> own_year AND rating <=> own_rating AS is_aligned",
        )
    )


def extract_chart_fields(
    shop: Shop, layout: ChartLayout, keep_ranks: bool = False
) -> DataFrame:
    """Return one row per chart page, with an array of ``(start, text)`` structs for each entry field."""
    pages = (
        shop.table("stored_pages")
        .filter("page_kind = 'chart'")
        .select("page_id", "html")
    )

    def clean_matches(
        field: str, predicate: str = "true", text: str = "match.text"
    ) -> str:
        return f"transform(filter({field}, match -> {predicate}), match -> struct(match.start, {text} AS text)) AS {field}"

    return extract(
        pages, {field: getattr(layout, field) for field in _ENTRY_FIELDS}
    ).selectExpr(
        "page_id",
        clean_matches(
            "title",
            predicate=f"NOT contains(match.text, {literal(layout.page_heading)})",
            text=(
                "match.text"
                if keep_ranks
                else "regexp_replace(match.text, '^[0-9]+[.] ', '')"
            ),
        ),
        clean_matches(
            "year", predicate=f"match.text RLIKE {literal(layout.year_pattern)}"
        ),
        clean_matches("rating"),
    )


def _assign_fields_to_entries(pages: DataFrame) -> DataFrame:
    """Explode to one row per title, year or rating, with its array index (``place``) and ``entry`` number."""
    return (
        pages.selectExpr(
            "page_id",
            f"explode(map({', '.join(f'{c!r}, {c}' for c in _ENTRY_FIELDS)})) AS (part, matches)",
        )
        .selectExpr("page_id", "part", "posexplode(matches) AS (place, match)")
        .selectExpr(
            "page_id",
            "part",
            "place",
            "match.text",
            "int(count_if(part = 'title') OVER (PARTITION BY page_id ORDER BY match.start)) AS entry",
        )
    )
