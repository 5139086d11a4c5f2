"""Extract results from stored search pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import literal, aliased_exprs
from feira.functions.selectors import Selector
from feira.operators.extraction import extract
from feira.plans.relations import resolve_run_time
from feira.sources.csv_files import replace_csv, add_timestamp_suffix
from feira.sources.scratch import materialize, resolve_output_folder
from feira.sources.tables import Shop, Source

SEARCH_SITE = "zuvelo"

# Placeholders in the exported results.
NO_TITLE = "No title found"
NO_DESCRIPTION = "No description found"

# Use the first non-blank value of: a long text block around the link, the next one after it, the page's first snippet.
DESCRIPTION = (
    "coalesce(nullif(text_around, ''), nullif(text_after, ''), nullif(snippet, ''))"
)

_SELECTORS = {
    "links": Selector("a", attributes={"href": "^https://"}, read="href"),
    "headings": Selector("h3", first_only=True),
    "long_texts": Selector("div", own_text_over=50),
    "snippets": Selector("div", attributes={"class": "desc|snippet"}, first_only=True),
}


def search_results(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime | None = None,
    search_site: str = SEARCH_SITE,
) -> DataFrame:
    """Extract each search page's external links and export them to ``search_results_<run time>`` under ``target``."""
    results = materialize(
        extract_external_links(Shop(spark, source).table("stored_pages"), search_site)
    )
    export = results.sortWithinPartitions("page_id", "position")
    output_name = add_timestamp_suffix("search_results", resolve_run_time(run_time))
    replace_csv(
        export.selectExpr("title AS Title", "url AS URL", "description AS Description"),
        f"{resolve_output_folder(spark, target)}/{output_name}",
    )
    return results


def extract_external_links(
    pages: DataFrame, search_site: str, description: str = DESCRIPTION
) -> DataFrame:
    """Return the first titled link per search page and URL, excluding URLs that contain ``search_site``."""
    pages = extract(
        pages.filter("page_kind = 'search'").select("page_id", "html"), _SELECTORS
    )
    links = _with_nearby_texts(pages).filter(
        f"NOT contains(lower(url), {literal(search_site.lower())}) AND title != ''"
    )
    link_struct = f"struct(title, coalesce({description}, {literal(NO_DESCRIPTION)}) AS description)"
    return (
        links.groupBy("page_id", "url")
        .agg(*aliased_exprs(start="min(start)", link=f"min_by({link_struct}, start)"))
        .selectExpr(
            "page_id",
            "url",
            "row_number() OVER (PARTITION BY page_id ORDER BY start) AS position",
            "link.*",
        )
    )


def _with_nearby_texts(pages: DataFrame) -> DataFrame:
    """Return one row per link, with the first long text block in its surrounding element and the first after it.

    Both are lookups of the next long text block from a position in the page. Lookups and text blocks are combined
    and scanned by one descending window, which avoids a cross join of each page's links and text blocks.
    """

    def build_markers(matches: str, role: str, position: str) -> str:
        return f"transform({matches}, match -> struct('{role}' AS role, {position} AS place, match))"

    marker_arrays = ", ".join(
        (
            build_markers("long_texts", "text", "match.start"),
            build_markers("links", "around", "match.surrounding_start + 1"),
            build_markers("links", "after", "match.end"),
        )
    )
    descending_window = "PARTITION BY page_id ORDER BY place DESC, role != 'text' ROWS UNBOUNDED PRECEDING"
    return (
        pages.selectExpr(
            "page_id",
            "get(headings, 0).text AS heading",
            "get(snippets, 0).text AS snippet",
            f"inline(concat({marker_arrays}))",
        )
        .selectExpr(
            "*",
            f"last(IF(role = 'text', match, NULL), true) OVER ({descending_window}) AS found",
        )
        .filter("role != 'text'")
        .groupBy(
            "page_id",
            "snippet",
            *aliased_exprs(
                start="match.start",
                url="match.attribute",
                title=f"coalesce(nullif(match.text, ''), heading, {literal(NO_TITLE)})",
            ),
        )
        .agg(
            *aliased_exprs(
                text_around="max(found.text) FILTER (WHERE role = 'around' AND found.start < match.surrounding_end)",
                text_after="max(found.text) FILTER (WHERE role = 'after')",
            )
        )
    )
