"""Seller scorecard with one row per seller, including sellers with no sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import money_sum, aliased_exprs
from feira.operators.joins import salted_join
from feira.operators.parallelism import run_concurrently
from feira.operators.ranking import exact_medians
from feira.plans.marts.review_totals import ReviewTotals
from feira.plans.relations import DELIVERY_MEASURES, ORDER_PROGRESS_COLUMNS, PERSON_KEY
from feira.sources.scratch import materialize, resolve_output_folder, scratch_scope
from feira.sources.tables import Shop, Source
from feira.sources.versions import replace_table

_COLUMNS = (
    "seller_id",
    "seller_state",
    "total_units_sold",
    "total_revenue",
    "total_orders",
    "unique_customers",
    "median_days_to_carrier",
    "avg_delivery_time",
    "on_time_delivery_rate",
    "cancellation_rate",
    "total_reviews",
    "avg_review_score",
)


def seller_scorecard(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each seller's sales, customer, dispatch, delivery and review metrics to ``seller_scorecard``.

    Revenue includes freight. Each order is fully attributed once to each of its sellers, regardless of status.
    """
    shop = Shop(spark, source)
    with scratch_scope(spark):
        orders, reviews = run_concurrently(
            spark,
            lambda: materialize(_build_seller_orders(shop)),
            lambda: ReviewTotals.of(shop.reviews),
        )
        sales_aggs = aliased_exprs(
            total_units_sold="count(*)",
            total_revenue=money_sum("price + freight_value"),
        )
        scorecard = shop.sellers
        for metrics in (
            shop.items.groupBy("seller_id").agg(*sales_aggs),
            orders.groupBy("seller_id").agg(
                *aliased_exprs(total_orders="count(*)", **DELIVERY_MEASURES)
            ),
            orders.groupBy("seller_id").agg(
                *aliased_exprs(unique_customers=f"count(DISTINCT {PERSON_KEY})")
            ),
            exact_medians(orders, "seller_id", "days_to_carrier").withColumnRenamed(
                "median", "median_days_to_carrier"
            ),
            reviews.measures(orders, ["seller_id"]),
        ):
            scorecard = scorecard.join(metrics, "seller_id", "left")
        scorecard = scorecard.fillna(
            0, ["total_units_sold", "total_orders", "unique_customers", "total_reviews"]
        )
        return replace_table(
            scorecard.select(*_COLUMNS),
            f"{resolve_output_folder(spark, target)}/seller_scorecard",
        )


def _build_seller_orders(shop: Shop) -> DataFrame:
    """Return one row per seller and known order, with the person key where the customer account exists."""
    orders = salted_join(
        shop.orders, shop.customers, ["customer_id"], ["order_id"], "left"
    ).selectExpr(
        "order_id",
        PERSON_KEY,
        *ORDER_PROGRESS_COLUMNS,
        "datediff(order_delivered_carrier_date, order_purchase_timestamp) AS days_to_carrier",
    )
    return (
        shop.items.select("order_id", "seller_id").distinct().join(orders, "order_id")
    )
