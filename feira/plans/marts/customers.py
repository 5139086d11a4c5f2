"""The customer mart: one row per person and address with at least one order.

Each fact table is aggregated separately before joining, so join fan-out cannot double-count orders,
items, payments or reviews. Rates and percentages are expressed as fractions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import literal, money_sum, aliased_exprs, safe_divide
from feira.plans.marts.columns import CUSTOMER_SUMMARY_COLUMNS
from feira.plans.marts.facts import (
    CUSTOMER_KEY,
    CUSTOMER_COLUMNS,
    CustomerFacts,
    MartFacts,
    join_on_customer,
    join_on_person,
)
from feira.plans.marts.rfm import with_rfm_segments
from feira.plans.relations import AS_OF, DELIVERY_MEASURES, PERSON_KEY, resolve_run_time
from feira.sources.scratch import materialize, resolve_output_folder, scratch_scope
from feira.sources.tables import Shop, Source
from feira.sources.versions import replace_table

TOP_CATEGORIES = 3

SENTIMENT = """CASE WHEN avg_review_score > 4 THEN 'Positive'
                    WHEN avg_review_score >= 3 THEN 'Neutral'
                    WHEN avg_review_score < 3 THEN 'Negative' END"""

_SAME_STATE_RATIO = "count_if(seller_state = address.customer_state) / count(*)"


def customer_order_activity(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's order counts, order frequency, delivery metrics and acquisition period."""
    facts = MartFacts(Shop(spark, source), shared=["orders"])
    return build_customer_profile(facts, as_of, ACTIVITY).selectExpr(
        *CUSTOMER_COLUMNS,
        "total_orders",
        "first_order_date",
        "last_order_date",
        "customer_lifetime_days",
        "delivered_orders",
        "canceled_orders",
        "cancellation_rate",
        "avg_days_between_orders",
        "days_since_last_order",
        "avg_delivery_time",
        "avg_delivery_vs_estimated",
        "on_time_delivery_rate",
        "acquisition_year",
        "acquisition_quarter",
        "acquisition_month",
    )


def customer_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's spend, freight cost and payment metrics."""
    facts = MartFacts(Shop(spark, source), shared=["orders", "payments"])
    return build_customer_profile(facts, AS_OF, VALUE).selectExpr(
        *CUSTOMER_COLUMNS,
        "total_spend",
        "avg_order_value",
        "total_freight_cost",
        "freight_to_price_ratio",
        "payment_methods_count",
        "avg_installments",
        "primary_payment_method",
    )


def customer_product_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's distinct product, category and seller counts, top categories and same-state share."""
    facts = MartFacts(Shop(spark, source), shared=["orders", "described_items"])
    return build_customer_profile(facts, AS_OF, PRODUCT_MIX).selectExpr(
        *CUSTOMER_COLUMNS,
        "unique_products_purchased",
        "unique_categories_count",
        "top_categories",
        "unique_sellers",
        "same_state_purchase_percent",
    )


def customer_review_behavior(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's review frequency, time to review, score metrics and sentiment."""
    return build_customer_profile(
        MartFacts.stored(Shop(spark, source)), AS_OF, REVIEWS
    ).selectExpr(
        *CUSTOMER_COLUMNS,
        "total_reviews",
        "avg_review_score",
        "review_rate",
        "five_star_percent",
        "one_star_percent",
        "avg_days_to_review",
        "customer_sentiment",
    )


def customer_summary(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the customer mart, write it to ``customer_summary`` under ``target`` and return the written table."""
    with scratch_scope(spark):
        mart = build_customer_summary(
            MartFacts.stored(Shop(spark, source)), as_of, resolve_run_time(run_time)
        )
        return replace_table(
            mart, f"{resolve_output_folder(spark, target)}/customer_summary"
        )


def build_customer_summary(
    facts: MartFacts, as_of: date, run_time: datetime
) -> DataFrame:
    """Build all 47 columns of the customer mart."""
    fact_subsets = facts.by_person(facts.orders)
    profiles = (
        build_customer_profile(subset, as_of, ACTIVITY, VALUE, PRODUCT_MIX, REVIEWS)
        for subset in fact_subsets
    )
    return assemble_customer_summary(reduce(DataFrame.unionByName, profiles), run_time)


def assemble_customer_summary(profile: DataFrame, run_time: datetime) -> DataFrame:
    """Add the RFM columns and ETL timestamp to a full profile, and select the columns in published order."""
    scored = with_rfm_segments(
        materialize(profile).select(
            "*",
            *aliased_exprs(
                recency_days="days_since_last_order",
                frequency="total_orders",
                monetary="total_spend",
            ),
        )
    )
    timestamped = scored.selectExpr(
        "*", "address.*", f"{literal(run_time)} AS etl_timestamp"
    )
    return timestamped.selectExpr(*CUSTOMER_SUMMARY_COLUMNS)


@dataclass(frozen=True)
class ColumnGroup:
    """Related mart columns, defined by per-customer and per-person aggregates and SQL expressions over them."""

    formulas: Mapping[str, str]
    per_customer: tuple[Callable[[CustomerFacts], DataFrame], ...]
    per_person: tuple[Callable[[CustomerFacts], DataFrame], ...] = ()


def build_customer_profile(
    facts: CustomerFacts, as_of: date, *column_groups: ColumnGroup
) -> DataFrame:
    """Aggregate orders per customer and add the columns defined by ``column_groups``.

    Per-customer aggregates are co-partitioned and join without a shuffle, so they are all joined
    before the per-person aggregates.
    """
    profile = facts.orders.groupBy(*CUSTOMER_KEY).agg(
        *aliased_exprs(
            total_orders="count(*)",
            first_order_date="min(order_purchase_timestamp)",
            last_order_date="max(order_purchase_timestamp)",
            days_since_last_order=f"datediff({literal(as_of)}, max(order_purchase_timestamp))",
            delivered_orders="count_if(order_status = 'delivered')",
            canceled_orders="count_if(order_status = 'canceled')",
            **DELIVERY_MEASURES,
        )
    )
    for aggregate in (
        aggregate for group in column_groups for aggregate in group.per_customer
    ):
        profile = join_on_customer(facts, profile, aggregate(facts))
    for aggregate in (
        aggregate for group in column_groups for aggregate in group.per_person
    ):
        profile = join_on_person(facts, profile, aggregate(facts))
    return profile.select(
        "*",
        *(
            column
            for group in column_groups
            for column in aliased_exprs(**group.formulas)
        ),
    )


def _aggregate_order_gaps(facts: CustomerFacts) -> DataFrame:
    """Sum the days since the person's previous order over each customer's orders.

    Only a person's first order of a day can have a nonzero gap, so each window partition is bounded
    to one row per calendar day. ``first_orders`` is 1 for the address of the person's earliest order.
    """
    order_days = facts.orders.groupBy(
        PERSON_KEY, *aliased_exprs(day="to_date(order_purchase_timestamp)")
    ).agg(
        *aliased_exprs(
            address="min_by(address, struct(order_purchase_timestamp, order_id))"
        )
    )
    gaps = order_days.select(
        "*",
        *aliased_exprs(
            gap=f"datediff(day, lag(day) OVER (PARTITION BY {PERSON_KEY} ORDER BY day))"
        ),
    )
    return gaps.groupBy(*CUSTOMER_KEY).agg(
        *aliased_exprs(gap_days="sum(gap)", first_orders="count_if(gap IS NULL)")
    )


def _aggregate_payments(facts: CustomerFacts) -> DataFrame:
    return facts.payments.groupBy(*CUSTOMER_KEY).agg(
        *aliased_exprs(
            total_spend=money_sum("paid"),
            payment_methods="count(DISTINCT payment_type)",
            avg_installments=safe_divide("sum(installments)", "sum(installment_rows)"),
        )
    )


def _get_primary_payment_methods(facts: CustomerFacts) -> DataFrame:
    method_counts = facts.payments.groupBy(PERSON_KEY, "payment_type").agg(
        *aliased_exprs(uses="sum(payment_rows)")
    )
    most_used_method = (
        "min_by(payment_type, struct(-uses, payment_type IS NULL, payment_type))"
    )
    return method_counts.groupBy(PERSON_KEY).agg(
        *aliased_exprs(primary_payment_method=most_used_method)
    )


def _aggregate_freight(facts: CustomerFacts) -> DataFrame:
    return facts.items.groupBy(*CUSTOMER_KEY).agg(
        *aliased_exprs(
            total_freight_cost=money_sum("freight_value"),
            freight_to_price_ratio=safe_divide("sum(freight_value)", "sum(price)"),
        )
    )


def _make_distinct_count_aggregator(
    alias: str, column: str, **extra_measures: str
) -> Callable[[CustomerFacts], DataFrame]:
    """Return an aggregator with a single distinct count, as combining several would duplicate every row per count."""
    measures = {alias: f"count(DISTINCT {column})", **extra_measures}
    return lambda facts: facts.described_items.groupBy(*CUSTOMER_KEY).agg(
        *aliased_exprs(**measures)
    )


def _get_top_categories(facts: CustomerFacts) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {PERSON_KEY} ORDER BY category_count DESC, product_category_name NULLS LAST)"
    sorted_categories = "sort_array(collect_list(struct(place, struct(product_category_name, category_count) AS entry))).entry"
    return (
        facts.described_items.filter("known_product")
        .groupBy(PERSON_KEY, "product_category_name")
        .agg(*aliased_exprs(category_count="count(*)"))
        .select("*", *aliased_exprs(place=rank_expr))
        .filter(f"place <= {TOP_CATEGORIES}")
        .groupBy(PERSON_KEY)
        .agg(*aliased_exprs(favourite_categories=sorted_categories))
    )


def _aggregate_reviews(facts: CustomerFacts) -> DataFrame:
    orders = facts.orders.select("order_id", *CUSTOMER_KEY, "order_purchase_timestamp")
    return facts.reviews.measures(orders, CUSTOMER_KEY).withColumnRenamed(
        "total_reviews", "reviews"
    )


ACTIVITY = ColumnGroup(
    per_customer=(_aggregate_order_gaps,),
    formulas={
        "customer_lifetime_days": "datediff(last_order_date, first_order_date)",
        "avg_days_between_orders": safe_divide(
            "coalesce(gap_days, 0)", "total_orders - coalesce(first_orders, 0)"
        ),
        "acquisition_year": "year(first_order_date)",
        "acquisition_quarter": "quarter(first_order_date)",
        "acquisition_month": "month(first_order_date)",
    },
)
VALUE = ColumnGroup(
    per_customer=(_aggregate_payments, _aggregate_freight),
    per_person=(_get_primary_payment_methods,),
    formulas={
        "avg_order_value": safe_divide("total_spend", "total_orders"),
        "payment_methods_count": "coalesce(payment_methods, 0)",
    },
)
PRODUCT_MIX = ColumnGroup(
    per_customer=(
        _make_distinct_count_aggregator("products", "product_id"),
        _make_distinct_count_aggregator("categories", "product_category_name"),
        _make_distinct_count_aggregator(
            "sellers", "seller_id", same_state_purchase_percent=_SAME_STATE_RATIO
        ),
    ),
    per_person=(_get_top_categories,),
    formulas={
        "unique_products_purchased": "coalesce(products, 0)",
        "unique_categories_count": "coalesce(categories, 0)",
        "unique_sellers": "coalesce(sellers, 0)",
        "top_categories": "coalesce(favourite_categories, array())",
    },
)
REVIEWS = ColumnGroup(
    per_customer=(_aggregate_reviews,),
    formulas={
        "total_reviews": "coalesce(reviews, 0)",
        "review_rate": "coalesce(reviews, 0) / total_orders",
        "customer_sentiment": SENTIMENT,
    },
)
