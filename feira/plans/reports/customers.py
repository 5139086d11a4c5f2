"""Customer reports on location, spend and retention.

A customer is identified by ``customer_unique_id`` and may have several accounts (``customer_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formulas import (
    label_by_threshold,
    cast_money,
    money_sum,
    aliased_exprs,
    safe_divide,
)
from feira.functions.text import matches_normalized_name
from feira.operators.ranking import top_k
from feira.plans.relations import (
    DELAY_DAYS,
    PERSON_KEY,
    deduplicate_reviews,
    aggregate_paid_amounts,
    placed_orders,
)
from feira.sources.tables import Shop, Source

HOME_CITY = "São Paulo"

# Spend segments and the minimum total spend for each.
SPEND_SEGMENT = label_by_threshold(
    "total_spent",
    {"High Value": 1000, "Medium Value": 500, "Low Value": 100},
    "Very Low Value",
)

_BUYER_COLUMNS = ("order_id", "customer_id", PERSON_KEY, "customer_city")


def latest_delivered_customers(
    spark: SparkSession, source: Source, k: int = 5, city: str = HOME_CITY
) -> DataFrame:
    """Return the customers of the latest ``k`` delivered orders by purchase time; ``is_sp`` flags those in ``city``."""
    delivered_orders = placed_orders(Shop(spark, source)).filter(
        "order_status = 'delivered'"
    )
    latest_orders = top_k(
        delivered_orders, k, F.desc("order_purchase_timestamp"), "order_id"
    )
    return latest_orders.select(
        "position",
        *_BUYER_COLUMNS,
        matches_normalized_name("customer_city", city).cast("int").alias("is_sp"),
    )


def customer_city_flag(
    spark: SparkSession, source: Source, city: str = HOME_CITY
) -> DataFrame:
    """Return the customer of each delivered order; ``is_sp`` flags those whose normalized city matches ``city``."""
    delivered_orders = placed_orders(Shop(spark, source)).filter(
        "order_status = 'delivered'"
    )
    return delivered_orders.select(
        *_BUYER_COLUMNS,
        matches_normalized_name("customer_city", city).cast("int").alias("is_sp"),
    )


def top_customers_by_sales(
    spark: SparkSession, source: Source, k: int = 1000
) -> DataFrame:
    """Return the top ``k`` customers by sales, with average order value and first order date, over paid orders only."""
    shop = Shop(spark, source)
    measures = {
        "total_sales": money_sum("paid"),
        "average_order_sales": cast_money(f"round({money_sum('paid')} / count(*), 2)"),
        "first_order_date": "min(order_purchase_timestamp)",
    }
    customer_sales = (
        placed_orders(shop)
        .join(aggregate_paid_amounts(shop), "order_id")
        .groupBy(PERSON_KEY)
        .agg(*aliased_exprs(**measures))
    )
    return top_k(customer_sales, k, F.desc("total_sales"), PERSON_KEY).select(
        PERSON_KEY, "position", *measures
    )


def above_average_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return cities whose order count exceeds the mean number of orders per customer, highest count first."""
    account_orders = _aggregate_orders_by_account(Shop(spark, source))
    avg_orders = (
        account_orders.groupBy(PERSON_KEY)
        .agg(*aliased_exprs(orders="sum(orders)"))
        .agg(F.avg("orders"))
    )
    return (
        account_orders.groupBy("customer_city", "customer_state")
        .agg(*aliased_exprs(order_count="sum(orders)"))
        .withColumn("mean_orders_per_person", avg_orders.scalar())
        .filter("order_count > mean_orders_per_person")
        .orderBy(F.desc("order_count"), "customer_city", "customer_state")
    )


def customer_spend_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each paying customer's total spend and spend segment, highest spend first."""
    shop = Shop(spark, source)
    return (
        placed_orders(shop)
        .join(aggregate_paid_amounts(shop), "order_id")
        .groupBy(PERSON_KEY)
        .agg(*aliased_exprs(total_spent=money_sum("paid")))
        .select("*", *aliased_exprs(customer_segment=SPEND_SEGMENT))
        .orderBy(F.desc("total_spent"), PERSON_KEY)
    )


def customer_order_span(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar days between each customer's first and last order, with the mean across all customers."""
    order_spans = (
        _aggregate_orders_by_account(Shop(spark, source))
        .groupBy(PERSON_KEY)
        .agg(
            *aliased_exprs(first_order="min(first_order)", last_order="max(last_order)")
        )
        .select(
            "*", *aliased_exprs(days_between_orders="datediff(last_order, first_order)")
        )
    )
    avg_span = order_spans.agg(F.avg("days_between_orders"))
    # Most customers order once, which skews the sort. The secondary sort key spreads the tied rows across tasks.
    return order_spans.withColumn("avg_days_between_orders", avg_span.scalar()).orderBy(
        F.desc("days_between_orders"), PERSON_KEY
    )


def first_category_purchased(spark: SparkSession, source: Source) -> DataFrame:
    """Return each paying customer's spend segment and first category ordered, which may come from an unpaid order."""
    shop = Shop(spark, source)
    order_categories = (
        shop.items.join(
            shop.products.filter("product_category_name IS NOT NULL"), "product_id"
        )
        .groupBy("order_id")
        .agg(*aliased_exprs(category="min_by(product_category_name, product_id)"))
    )
    first_category_expr = "min_by(category, struct(order_purchase_timestamp, order_id)) FILTER (WHERE category IS NOT NULL)"
    return (
        placed_orders(shop)
        .join(aggregate_paid_amounts(shop), "order_id", "left")
        .join(order_categories, "order_id", "left")
        .groupBy(PERSON_KEY)
        .agg(
            *aliased_exprs(
                paid_orders="count(payment_rows)",
                total_spent=money_sum("paid"),
                first_category=first_category_expr,
            )
        )
        .filter("paid_orders > 0")
        .select(
            PERSON_KEY,
            "total_spent",
            *aliased_exprs(customer_segment=SPEND_SEGMENT),
            "first_category",
        )
    )


def acquisition_cohort_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention, order count and revenue for each acquisition cohort.

    Window partitions hold one row per month, so their size is bounded regardless of order volume.
    """
    shop = Shop(spark, source)
    monthly_activity = (
        placed_orders(shop)
        .join(aggregate_paid_amounts(shop), "order_id", "left")
        .groupBy(
            PERSON_KEY, *aliased_exprs(month="trunc(order_purchase_timestamp, 'MONTH')")
        )
        .agg(*aliased_exprs(orders="count(*)", paid=money_sum("paid")))
        .select(
            "*", *aliased_exprs(cohort=f"min(month) OVER (PARTITION BY {PERSON_KEY})")
        )
    )
    cohort_metrics = monthly_activity.groupBy("cohort", "month").agg(
        *aliased_exprs(
            active_people="count(*)",
            order_count="sum(orders)",
            revenue=money_sum("paid"),
        )
    )
    cohort_size_expr = "max(active_people) OVER (PARTITION BY cohort)"
    return cohort_metrics.selectExpr(
        "date_format(cohort, 'yyyy-MM') AS cohort_month",
        "CAST(months_between(month, cohort) AS INT) AS months_since",
        f"{cohort_size_expr} AS cohort_size",
        "active_people",
        f"active_people / {cohort_size_expr} AS retention_rate",
        "order_count",
        "revenue",
    )


def lateness_vs_review_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize review scores by state and delivery outcome (on time, late, no estimate or undelivered)."""
    shop = Shop(spark, source)
    review_aggs = aliased_exprs(
        reviews="count(*)",
        scores="count(review_score)",
        points="sum(review_score)",
        negative="count_if(review_score < 3)",
        positive="count_if(review_score >= 4)",
    )
    outcome_expr = f"""CASE WHEN order_delivered_customer_date IS NULL THEN 'undelivered'
                       WHEN order_estimated_delivery_date IS NULL THEN 'no_estimate'
                       WHEN {DELAY_DAYS} > 0 THEN 'late'
                       ELSE 'on_time' END"""
    return (
        placed_orders(shop)
        .join(
            deduplicate_reviews(shop, "review_score")
            .groupBy("order_id")
            .agg(*review_aggs),
            "order_id",
            "left",
        )
        .groupBy("customer_state", *aliased_exprs(delivery_outcome=outcome_expr))
        .agg(
            *aliased_exprs(
                order_count="count(*)",
                review_count="coalesce(sum(reviews), 0)",
                avg_review_score=safe_divide("sum(points)", "sum(scores)"),
                negative_share=safe_divide("sum(negative)", "sum(scores)"),
                positive_share=safe_divide("sum(positive)", "sum(scores)"),
            )
        )
    )


def _aggregate_orders_by_account(shop: Shop) -> DataFrame:
    """Return each known account's order count and first and last order time, pre-aggregated to avoid join skew."""
    order_aggs = aliased_exprs(
        orders="count(*)",
        first_order="min(order_purchase_timestamp)",
        last_order="max(order_purchase_timestamp)",
    )
    return (
        shop.orders.groupBy("customer_id")
        .agg(*order_aggs)
        .join(shop.customers, "customer_id")
    )
