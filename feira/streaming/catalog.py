"""Streaming upserts of fetched pages into the product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import aliased_exprs
from feira.plans.pages.storefront import (
    PRODUCT_SPEC,
    LAYOUT,
    StoreLayout,
    parse_fetches,
)
from feira.sources.scratch import resolve_output_folder
from feira.sources.tables import Shop, Source
from feira.streaming.upserts import UpsertTable

_SCHEMA = """url string, page_id bigint, fetched_at timestamp_ntz, title string, price string, description string,
             first_fetched_at timestamp_ntz, good_fetches bigint"""


def live_catalog_table(spark: SparkSession, target: str) -> UpsertTable:
    """Return the product table under ``target``, which can be read while the stream runs."""
    return UpsertTable(spark, f"{target}/live_catalog", _SCHEMA, ["url"])


def stream_catalog_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    interval: str | None = None,
    layout: StoreLayout = LAYOUT,
) -> DataFrame:
    """Upsert newly fetched product pages into the product table and return the stored table.

    Each URL keeps its latest valid fetch regardless of arrival order. Error pages never overwrite existing data.
    """
    pages_df = (
        Shop(spark, source).stream("stored_pages").filter("page_kind = 'product'")
    )
    products_df = (
        parse_fetches(pages_df, layout, PRODUCT_SPEC)
        .filter("product_fault IS NULL")
        .groupBy("url")
        .agg(
            *aliased_exprs(
                newest="max_by(struct(page_id, fetched_at, title, price, description), struct(fetched_at, page_id))",
                first_fetched_at="min(fetched_at)",
                good_fetches="count(*)",
            )
        )
        .select("url", "newest.*", "first_fetched_at", "good_fetches")
    )
    table = live_catalog_table(spark, resolve_output_folder(spark, target))
    table.follow(products_df, interval).awaitTermination()
    return table.read()
