"""The legacy order and product marts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formulas import exact_mean, literal, aliased_exprs, safe_divide
from feira.operators.joins import join_summary
from feira.plans.legacy.fanout import REVIEW_DAYS, aggregate_raw_reviews
from feira.plans.marts.columns import PRODUCT_SUMMARY_COLUMNS
from feira.plans.marts.facts import MartFacts
from feira.plans.marts.orders import (
    assemble_order_summary,
    compute_buyer_history_metrics,
    flag_repeat_purchases,
    build_orders_with_baskets,
    aggregate_payments,
    aggregate_reviews,
)
from feira.plans.marts.products import (
    RECENT_DAYS,
    SENTIMENT,
    get_top_states,
    build_order_lines,
    compute_price_metrics,
    build_products_with_sales,
    compute_seller_concentration,
)
from feira.plans.marts.review_totals import ReviewTotals
from feira.plans.relations import AS_OF, PERSON_KEY, placed_orders, resolve_run_time
from feira.sources.scratch import materialize
from feira.sources.tables import Shop, Source

# Columns that the legacy product mart declared but never populated, grouped by data type.
_NULL_COLUMNS_BY_TYPE = {
    "string": "best_selling_month worst_selling_month",
    "bigint": "category_sales_rank category_revenue_rank category_size",
    "double": """recent_vs_overall_price_trend avg_monthly_units sales_volatility max_monthly_growth min_monthly_growth
                 category_sales_percentile category_revenue_percentile repeat_purchase_rate new_customer_percent
                 relative_category_price avg_delivery_time avg_delivery_vs_estimated on_time_delivery_rate
                 cancellation_rate""",
}


def legacy_order_summary(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Build the order mart using its legacy definition.

    Each payment counts as one instalment, and reviews are not deduplicated. A repeat customer's first
    order is also flagged as a repeat, as is a second unit from the same seller within an order. Order
    value is compared with the person's mean unit price.
    """
    shop = Shop(spark, source)
    facts = MartFacts(shop)
    orders = build_orders_with_baskets(facts)
    items = facts.stored_by_order(
        shop.items.select("order_id", "seller_id", "price")
    ).join(orders, "order_id")
    unit_prices = items.groupBy(PERSON_KEY).agg(
        *aliased_exprs(unit_price=exact_mean("price"))
    )
    row_number_expr = "row_number() OVER (PARTITION BY customer_id, seller_id ORDER BY order_purchase_timestamp, order_id)"
    return assemble_order_summary(
        facts,
        orders,
        resolve_run_time(run_time),
        compute_buyer_history_metrics(orders).selectExpr(
            "order_id", "order_sequence_number", "person_orders > 1 AS is_repeat_order"
        ),
        join_summary(orders, unit_prices, [PERSON_KEY]).select(
            "order_id",
            *aliased_exprs(
                order_value_vs_customer_avg="total_order_value - unit_price"
            ),
        ),
        flag_repeat_purchases(items, row_number_expr),
        aggregate_payments(
            facts.by_order(shop.payments).withColumn("payment_installments", F.lit(1))
        ),
        aggregate_reviews(facts.by_order(shop.reviews)),
    )


def legacy_product_summary(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the product mart using its legacy definition.

    Nineteen columns are always null. Reviews and states are counted once per unit, the review rate excludes
    unreviewed orders, customers are counted by account, and seller concentration is units per seller.
    """
    shop = Shop(spark, source)
    order_lines = materialize(build_order_lines(shop))
    units = shop.items.join(placed_orders(shop), "order_id")
    null_columns = {
        name: f"CAST(NULL AS {data_type})"
        for data_type, names in _NULL_COLUMNS_BY_TYPE.items()
        for name in names.split()
    }
    mart = build_products_with_sales(shop, order_lines, as_of).drop(*null_columns)
    for metrics in (
        compute_seller_concentration(shop.items).withColumn(
            "seller_concentration_index",
            F.expr("round(top_seller_units / top_seller_share) / unique_sellers_count"),
        ),
        units.groupBy("product_id").agg(
            *aliased_exprs(unique_customers="count(DISTINCT customer_id)")
        ),
        get_top_states(units),
        compute_price_metrics(shop, as_of, RECENT_DAYS).drop(*null_columns),
        _aggregate_unit_weighted_reviews(order_lines, shop),
    ):
        mart = mart.join(metrics, "product_id", "left")
    extra_columns = aliased_exprs(
        **null_columns, etl_timestamp=literal(resolve_run_time(run_time))
    )
    return mart.select("*", *extra_columns).selectExpr(*PRODUCT_SUMMARY_COLUMNS)


def _aggregate_unit_weighted_reviews(order_lines: DataFrame, shop: Shop) -> DataFrame:
    """Aggregate reviews per product, weighting per-order totals by unit count to avoid a unit-review join fan-out."""

    def unit_weighted_mean(total_expr: str, count_expr: str = "review_rows") -> str:
        return safe_divide(
            f"sum(double(units) * {total_expr})", f"sum(double(units) * {count_expr})"
        )

    agg_exprs = aliased_exprs(
        total_reviews="CAST(sum(CAST(units AS DECIMAL(19,0)) * review_rows) AS BIGINT)",
        avg_review_score=unit_weighted_mean("points", "scores"),
        five_star_percent=unit_weighted_mean("fives"),
        one_star_percent=unit_weighted_mean("ones"),
        comment_rate=unit_weighted_mean("comments"),
        avg_days_to_review=unit_weighted_mean(REVIEW_DAYS, "dated_reviews"),
        reviewed_orders="count(*)",
    )
    reviewed_lines = join_summary(
        order_lines, aggregate_raw_reviews(shop.reviews), ["order_id"], "inner"
    )
    weighted_metrics = reviewed_lines.groupBy("product_id").agg(*agg_exprs)
    deduplicated_metrics = ReviewTotals.of(shop.reviews).measures(
        order_lines, ["product_id"]
    )
    distinct_review_counts = deduplicated_metrics.selectExpr(
        "product_id", "total_reviews AS review_ids"
    )
    derived_exprs = aliased_exprs(
        review_rate="review_ids / reviewed_orders", product_sentiment=SENTIMENT
    )
    return weighted_metrics.join(distinct_review_counts, "product_id").select(
        "*", *derived_exprs
    )
