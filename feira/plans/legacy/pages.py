"""Legacy page exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.plans.pages.charts import LAYOUT, ChartLayout, extract_chart_fields
from feira.plans.pages.search import DESCRIPTION, SEARCH_SITE, extract_external_links
from feira.sources.tables import Shop, Source


def legacy_search_results(
    spark: SparkSession, source: Source, search_site: str = SEARCH_SITE
) -> DataFrame:
    """Return search results, with a null description if any of its three candidate fields is null."""
    description_expr = (
        f"IF(concat(text_around, text_after, snippet) IS NULL, NULL, {DESCRIPTION})"
    )
    return extract_external_links(
        Shop(spark, source).table("stored_pages"), search_site, description_expr
    )


def legacy_chart_entries(
    spark: SparkSession, source: Source, layout: ChartLayout = LAYOUT
) -> DataFrame:
    """Zip chart fields by array index, truncating titles such as 'Dr. Vabo' to 'Dr' and appending the raw titles."""
    truncated_titles = "transform(title.text, ranked -> IF(contains(ranked, '. '), split_part(ranked, '. ', 2), ranked))"
    return (
        extract_chart_fields(Shop(spark, source), layout, keep_ranks=True)
        .selectExpr(
            "page_id",
            f"concat({truncated_titles}, title.text) AS title",
            "year.text AS year",
            "rating.text AS rating",
        )
        .selectExpr(
            "page_id", "posexplode(arrays_zip(title, year, rating)) AS (place, entry)"
        )
        .selectExpr("page_id", "place + 1 AS position", "entry.*")
        .dropna()
    )
