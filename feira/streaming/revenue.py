"""Streaming aggregation of order revenue by purchase date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import money_sum, aliased_exprs
from feira.plans.relations import aggregate_paid_amounts
from feira.sources.schemas import MONEY
from feira.sources.scratch import materialize, resolve_output_folder
from feira.sources.tables import Shop, Source
from feira.streaming.upserts import UpsertTable


def daily_revenue_table(spark: SparkSession, target: str) -> UpsertTable:
    """Return the revenue table under ``target``, which can be read while the stream runs."""
    schema = f"purchase_date date, order_count bigint, total_revenue {MONEY}"
    return UpsertTable(spark, f"{target}/daily_revenue", schema, ["purchase_date"])


def stream_daily_revenue(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the daily paid-order count and revenue with new orders and return the stored table.

    There is no watermark, so late-arriving orders are always counted. The state holds one row per day.
    Payments are aggregated by order once per run, not once per micro-batch.
    """
    shop = Shop(spark, source)
    daily_revenue_df = (
        shop.stream("shop_orders")
        .join(materialize(aggregate_paid_amounts(shop)), "order_id")
        .groupBy(*aliased_exprs(purchase_date="to_date(order_purchase_timestamp)"))
        .agg(*aliased_exprs(order_count="count(*)", total_revenue=money_sum("paid")))
    )
    table = daily_revenue_table(spark, resolve_output_folder(spark, target))
    table.follow(daily_revenue_df, interval).awaitTermination()
    return table.read()
