"""The legacy customer mart, which joined every child table to the orders before aggregating.

The join fan-out duplicated each order once per combination of the account's orders with the same purchase
timestamp (``twins``), payments, reviews, items, items of known products and the person's categories. This module
computes the fan-out without generating the rows: each per-order total is multiplied by the other five factors.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formulas import money_sum, aliased_exprs, safe_divide
from feira.operators.joins import join_summary
from feira.plans.marts.customers import (
    ACTIVITY,
    PRODUCT_MIX,
    REVIEWS,
    TOP_CATEGORIES,
    VALUE,
    assemble_customer_summary,
    build_customer_profile,
)
from feira.plans.marts.facts import (
    ADDRESS,
    CUSTOMER_KEY,
    CUSTOMER_COLUMNS,
    PAYMENT_AGGREGATES,
    CustomerFacts,
    MartFacts,
    PersonFacts,
    join_on_customer,
    join_on_person,
)
from feira.plans.relations import (
    AS_OF,
    DELAY_DAYS,
    DELIVERY_DAYS,
    ORDER_PROGRESS_COLUMNS,
    PERSON_KEY,
    resolve_run_time,
)
from feira.sources.tables import Shop, Source

_FANOUT_FACTORS = (
    "twins",
    "payment_rows",
    "review_rows",
    "item_rows",
    "known_item_rows",
    "person_categories",
)
_PURCHASE_TIME_KEY = ["customer_id", "order_purchase_timestamp"]

# Each account belongs to one person, and including the person key lets these windows reuse the bucketing.
_ACCOUNT_PARTITION = f"PARTITION BY {PERSON_KEY}, customer_id"
_PURCHASE_TIME_WINDOW = f"OVER ({_ACCOUNT_PARTITION}, order_purchase_timestamp)"

# Days from purchase to review, summed over an order's dated reviews. Uses columns from ``aggregate_raw_reviews``.
REVIEW_DAYS = (
    "(review_dates - dated_reviews * unix_date(to_date(order_purchase_timestamp)))"
)


def customer_spend_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's actual spend, inflated legacy spend and row count after join fan-out."""
    agg_exprs = aliased_exprs(
        total_spend=money_sum("paid"),
        legacy_total_spend=_fanout_sum("paid", "payment_rows"),
        legacy_rows=_fanout_count("true"),
    )
    facts = MartFacts(Shop(spark, source), shared=["placed_orders", "units"])
    audit = (
        _with_fanout_factors(facts, _join_order_totals(facts))
        .groupBy(*CUSTOMER_KEY)
        .agg(*agg_exprs)
    )
    return audit.select(
        *CUSTOMER_COLUMNS, "total_spend", "legacy_total_spend", "legacy_rows"
    )


def legacy_customer_summary(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the legacy customer mart, in which join fan-out inflates sums and counts and weights the means.

    In addition, days between orders are computed per account, customers without reviews are labelled
    'Negative', and the 'Lost' segment is reported as 'At Risk'.
    """
    facts = MartFacts.stored(Shop(spark, source), "units")
    agg_exprs = {
        "legacy_rows": _fanout_sum("1"),
        "person_categories": "greatest(max(person_categories), 1)",
        "delivered_orders": _fanout_count("order_status = 'delivered'"),
        "canceled_orders": _fanout_count("order_status = 'canceled'"),
        "on_time_orders": _fanout_count(f"{DELAY_DAYS} <= 0"),
        "avg_delivery_time": _fanout_mean(
            DELIVERY_DAYS, f"int({DELIVERY_DAYS} IS NOT NULL)"
        ),
        "avg_delivery_vs_estimated": _fanout_mean(
            DELAY_DAYS, f"int({DELAY_DAYS} IS NOT NULL)"
        ),
        "avg_days_between_orders": _fanout_mean(
            "coalesce(gap, 0)", "twins - int(gap IS NULL)", "twins"
        ),
        "total_spend": _fanout_sum("paid", "payment_rows"),
        "avg_installments": _fanout_mean(
            "installments", "installment_rows", "payment_rows"
        ),
        "total_freight_cost": _fanout_sum("freight", "item_rows"),
        "total_price": _fanout_sum("prices", "item_rows"),
        "local_items": _fanout_sum("coalesce(local_items, 0)", "item_rows"),
        "avg_review_score": _fanout_mean("points", "scores", "review_rows"),
        "avg_days_to_review": _fanout_mean(REVIEW_DAYS, "dated_reviews", "review_rows"),
        "fives": _fanout_sum("fives", "review_rows"),
        "ones": _fanout_sum("ones", "review_rows"),
    }
    null_category_expr = (
        "struct(string(NULL) AS product_category_name, bigint(NULL) AS category_count)"
    )
    categories_expr = f"IF(array_size(top_categories) > 0, top_categories, array({null_category_expr}))"
    repeat_count_expr = f"int(least(legacy_rows / person_categories, {TOP_CATEGORIES}))"
    derived_exprs = {
        "cancellation_rate": "canceled_orders / total_orders",
        "on_time_delivery_rate": "on_time_orders / total_orders",
        "avg_order_value": safe_divide("total_spend", "total_orders"),
        "freight_to_price_ratio": safe_divide("total_freight_cost", "total_price"),
        "same_state_purchase_percent": safe_divide("local_items", "unique_sellers"),
        "five_star_percent": safe_divide("fives", "total_reviews"),
        "one_star_percent": safe_divide("ones", "total_reviews"),
        "customer_sentiment": f"coalesce({REVIEWS.formulas['customer_sentiment']}, 'Negative')",
        "top_categories": (
            f"slice(flatten(transform({categories_expr}, entry -> array_repeat(entry, {repeat_count_expr}))), 1, {TOP_CATEGORIES})"
        ),
    }

    def build_fanout_profile(person_facts: PersonFacts) -> DataFrame:
        current_profile = build_customer_profile(
            person_facts, as_of, ACTIVITY, VALUE, PRODUCT_MIX, REVIEWS
        )
        orders = _with_purchase_gaps(
            person_facts, _with_fanout_factors(person_facts, person_facts.orders)
        )
        return join_on_customer(
            person_facts,
            current_profile.drop(*agg_exprs),
            orders.groupBy(*CUSTOMER_KEY).agg(*aliased_exprs(**agg_exprs)),
            "inner",
        )

    profile = reduce(
        DataFrame.unionByName,
        map(build_fanout_profile, facts.by_person(_join_order_totals(facts))),
    )
    profile = profile.withColumns(
        {name: F.expr(expr) for name, expr in derived_exprs.items()}
    )
    return assemble_customer_summary(profile, resolve_run_time(run_time)).replace(
        "Lost", "At Risk", "customer_segment"
    )


def aggregate_raw_reviews(reviews: DataFrame) -> DataFrame:
    """Aggregate review rows per order without deduplicating them."""
    return reviews.groupBy("order_id").agg(
        *aliased_exprs(
            review_rows="count(*)",
            points="sum(review_score)",
            scores="count(review_score)",
            fives="count_if(review_score = 5)",
            ones="count_if(review_score = 1)",
            comments="count(review_comment_message)",
            review_dates="sum(unix_date(to_date(review_creation_date)))",
            dated_reviews="count(review_creation_date)",
        )
    )


def _fanout_sum(total_expr: str, excluded_factor: str | None = None) -> str:
    """Return SQL that sums a per-order ``total_expr`` multiplied by every fan-out factor except ``excluded_factor``."""
    multiplier = " * ".join(
        f"CAST(greatest({factor}, 1) AS DECIMAL(19,0))"
        for factor in _FANOUT_FACTORS
        if factor != excluded_factor
    )
    return f"sum({multiplier} * ({total_expr}))"


def _fanout_count(condition: str) -> str:
    return f"CAST({_fanout_sum(f'IF({condition}, 1, 0)')} AS BIGINT)"


def _fanout_mean(
    total_expr: str, count_expr: str, excluded_factor: str | None = None
) -> str:
    return safe_divide(
        _fanout_sum(total_expr, excluded_factor),
        _fanout_sum(count_expr, excluded_factor),
    )


def _join_order_totals(facts: MartFacts) -> DataFrame:
    """Return one row per order with its payment, item and review aggregates, which are null if it has none."""
    orders = facts.placed_orders.selectExpr(
        "order_id", "customer_id", PERSON_KEY, ADDRESS, *ORDER_PROGRESS_COLUMNS
    )
    payments = (
        facts.by_order(facts.shop.payments)
        .groupBy("order_id")
        .agg(*aliased_exprs(**PAYMENT_AGGREGATES))
    )
    for totals in (
        payments,
        _aggregate_order_items(facts),
        aggregate_raw_reviews(facts.by_order(facts.shop.reviews)),
    ):
        orders = orders.join(totals, "order_id", "left")
    return orders


def _with_fanout_factors(facts: CustomerFacts, orders: DataFrame) -> DataFrame:
    """Add the two fan-out factors that depend on other orders: ``twins`` and ``person_categories``."""
    # Wrap the category in a struct so that count(DISTINCT) includes null.
    category_count_exprs = aliased_exprs(
        person_categories="count(DISTINCT struct(product_category_name))"
    )
    enriched_orders = join_on_person(
        facts,
        orders,
        facts.described_items.filter("known_product")
        .groupBy(PERSON_KEY)
        .agg(*category_count_exprs),
    )
    if facts.gathered:
        return enriched_orders.select(
            "*", *aliased_exprs(twins=f"count(*) {_PURCHASE_TIME_WINDOW}")
        )
    timestamp_ties = (
        orders.groupBy(*_PURCHASE_TIME_KEY)
        .agg(*aliased_exprs(twins="count(*)"))
        .filter("twins > 1")
    )
    return join_summary(enriched_orders, timestamp_ties, _PURCHASE_TIME_KEY).fillna(
        1, ["twins"]
    )


def _aggregate_order_items(facts: MartFacts) -> DataFrame:
    """Aggregate items per order, pre-aggregating by order and seller state before joining to orders."""
    state_agg_exprs = aliased_exprs(
        item_rows="count(*)",
        known_item_rows="count(known_product)",
        prices="sum(price)",
        freight="sum(freight_value)",
    )
    order_agg_exprs = aliased_exprs(
        item_rows="sum(item_rows)",
        known_item_rows="sum(known_item_rows)",
        prices=money_sum("prices"),
        freight=money_sum("freight"),
        local_items="sum(IF(seller_state = customer_state, item_rows, 0))",
    )
    state_totals = facts.units.groupBy("order_id", "seller_state").agg(*state_agg_exprs)
    return (
        state_totals.join(facts.placed_orders, "order_id")
        .groupBy("order_id")
        .agg(*order_agg_exprs)
    )


def _with_purchase_gaps(facts: PersonFacts, orders: DataFrame) -> DataFrame:
    """Add ``gap``: calendar days since the account's previous distinct purchase timestamp, or null for the first."""
    if facts.gathered:
        account_window = (
            f"OVER ({_ACCOUNT_PARTITION} ORDER BY order_purchase_timestamp)"
        )
        window_exprs = aliased_exprs(
            step=f"datediff(order_purchase_timestamp, lag(order_purchase_timestamp) {account_window})",
            follows=f"order_purchase_timestamp > min(order_purchase_timestamp) {account_window}",
        )
        return orders.select("*", *window_exprs).select(
            "*",
            *aliased_exprs(gap=f"IF(follows, max(step) {_PURCHASE_TIME_WINDOW}, NULL)"),
        )
    day_window = "OVER (PARTITION BY customer_id ORDER BY day)"
    first_daily_purchases = (
        facts.orders.groupBy(
            "customer_id", *aliased_exprs(day="to_date(order_purchase_timestamp)")
        )
        .agg(*aliased_exprs(order_purchase_timestamp="min(order_purchase_timestamp)"))
        .selectExpr(
            *_PURCHASE_TIME_KEY,
            "true AS opens_day",
            f"datediff(day, lag(day) {day_window}) AS day_gap",
        )
    )
    return join_summary(orders, first_daily_purchases, _PURCHASE_TIME_KEY).selectExpr(
        "*", "IF(opens_day, day_gap, 0) AS gap"
    )
