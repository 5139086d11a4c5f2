"""The order mart: one row per order with a matching customer account.

Items, payments and reviews are each aggregated to one row per order before joining, to avoid fan-out.
An order with no items, payments or reviews has nulls in the corresponding columns, including counts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import (
    label_by_threshold,
    exact_mean,
    literal,
    cast_money,
    money_sum,
    aliased_exprs,
)
from feira.operators.joins import join_summary
from feira.operators.ranking import percent_rank, compute_rank_stats, with_rank_stats
from feira.plans.marts.columns import ORDER_SUMMARY_COLUMNS
from feira.plans.marts.facts import MartFacts
from feira.plans.relations import (
    DELAY_DAYS,
    DELIVERY_DAYS,
    PERSON_KEY,
    placed_orders,
    resolve_run_time,
)
from feira.sources.scratch import materialize, resolve_output_folder, scratch_scope
from feira.sources.tables import Shop, Source
from feira.sources.versions import replace_table

# Payment methods that get an amount column of their own.
PAYMENT_METHODS = ("credit_card", "voucher", "boleto", "debit_card")

# Purchase months that belong to a shopping season.
SEASONS = {4: "easter", 11: "black_friday", 12: "christmas"}

VALUE_CATEGORY = label_by_threshold(
    "total_order_value", {"high": 300, "medium": 100}, "low"
)
SATISFACTION = label_by_threshold(
    "avg_review_score", {"satisfied": 4, "neutral": 2.5}, "dissatisfied"
)

_BASKET_EXPRS = {
    "unique_sellers": "CAST(array_size(seller_ids) AS BIGINT)",
    "gross_profit": cast_money("total_order_value - total_freight_value"),
    "seller_ids_string": "array_join(seller_ids, ',')",
    "product_categories": "IF(array_size(categories) > 0, categories, NULL)",
    "customer_seller_location_match": (
        "IF(any_known_seller, coalesce(array_contains(seller_states, customer_state), false), NULL)"
    ),
}
_REVIEW_EXPRS = {
    "days_to_review": "datediff(first_review_date, order_purchase_timestamp)",
    "customer_satisfaction_category": f"IF(total_reviews > 0, {SATISFACTION}, NULL)",
}


def order_basket(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's item counts, value, freight, sellers, categories and same-state seller flag."""
    facts = MartFacts(Shop(spark, source))
    orders = facts.placed_orders.join(aggregate_baskets(facts), "order_id").select(
        "*", *aliased_exprs(**_BASKET_EXPRS)
    )
    return orders.selectExpr(
        "order_id",
        "total_items",
        "unique_products",
        "unique_sellers",
        "total_order_value",
        "total_freight_value",
        "avg_item_price",
        "gross_profit",
        "seller_ids_string",
        "product_categories",
        "customer_seller_location_match",
    )


def order_payment_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return each paid order's instalments, payment methods and amount per method."""
    return aggregate_payments(Shop(spark, source).payments)


def order_review_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reviewed order's scores, titles, concatenated messages, days to first review and satisfaction."""
    shop = Shop(spark, source)
    reviews = aggregate_reviews(shop.reviews.distinct())
    orders = reviews.join(
        shop.orders.select("order_id", "order_purchase_timestamp"), "order_id"
    )
    return orders.select("*", *aliased_exprs(**_REVIEW_EXPRS)).drop(
        "first_review_date", "order_purchase_timestamp"
    )


def order_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's per-buyer sequence number, repeat flags and difference from the buyer's mean order value."""
    shop = Shop(spark, source)
    orders = placed_orders(shop).select(
        "order_id", PERSON_KEY, "order_purchase_timestamp"
    )
    orders = materialize(orders.join(_aggregate_order_values(shop), "order_id", "left"))
    return (
        compute_buyer_history_metrics(orders)
        .join(
            flag_repeat_seller_orders(shop.items.join(orders, "order_id")),
            "order_id",
            "left",
        )
        .selectExpr(
            "order_id",
            PERSON_KEY,
            "person_orders",
            "order_sequence_number",
            "is_repeat_order",
            "is_repeat_seller_purchase",
            "order_value_vs_customer_avg",
        )
    )


def order_state_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each order's value and delivery time within its customer's state, excluding orders without items."""
    shop = Shop(spark, source)
    orders = placed_orders(shop).selectExpr(
        "order_id", "customer_state", f"{DELIVERY_DAYS} AS delivery_days"
    )
    return compute_state_comparison(
        materialize(orders.join(_aggregate_order_values(shop), "order_id"))
    )


def order_summary(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the order mart, store it as ``order_summary`` under ``target`` and return the stored table."""
    with scratch_scope(spark):
        mart = build_order_summary(
            MartFacts(Shop(spark, source)), resolve_run_time(run_time)
        )
        return replace_table(
            mart, f"{resolve_output_folder(spark, target)}/order_summary"
        )


def build_order_summary(facts: MartFacts, run_time: datetime) -> DataFrame:
    """Build the 48-column order mart.

    Rankings read only a few columns of the materialized order facts. The wide rows stay in their
    buckets, where all sections are joined on ``order_id``.
    """
    orders = build_orders_with_baskets(facts)
    order_sellers = orders.selectExpr("*", "explode(seller_ids) AS seller_id")
    return assemble_order_summary(
        facts,
        orders,
        run_time,
        compute_buyer_history_metrics(orders).drop(PERSON_KEY),
        flag_repeat_seller_orders(order_sellers),
        aggregate_payments(facts.by_order(facts.shop.payments)),
        aggregate_reviews(facts.by_order(facts.shop.reviews).distinct()),
    )


def build_orders_with_baskets(facts: MartFacts) -> DataFrame:
    """Return orders with buyer and basket columns, materialized because every ranking reads them."""
    orders = facts.placed_orders.selectExpr("*", f"{DELIVERY_DAYS} AS delivery_days")
    return facts.stored_by_order(
        orders.join(aggregate_baskets(facts), "order_id", "left")
    )


def assemble_order_summary(
    facts: MartFacts, orders: DataFrame, run_time: datetime, *sections: DataFrame
) -> DataFrame:
    """Join ``orders`` to the history, payment and review sections, and derive the remaining columns.

    ``orders`` is the output of ``build_orders_with_baskets``.
    """
    mart = orders
    for section in (compute_state_comparison(orders).drop("customer_state"), *sections):
        mart = mart.join(facts.by_order(section), "order_id", "left")
    season_cases = " ".join(
        f"WHEN {month} THEN {literal(season)}" for month, season in SEASONS.items()
    )
    derived_columns = aliased_exprs(
        **_BASKET_EXPRS,
        **_REVIEW_EXPRS,
        actual_delivery_time_days="delivery_days",
        delivery_delay_days=DELAY_DAYS,
        is_delivered_on_time=f"{DELAY_DAYS} <= 0",
        order_value_category=VALUE_CATEGORY,
        shopping_season_category=f"CASE month(order_purchase_timestamp) {season_cases} ELSE 'regular' END",
        etl_timestamp=literal(run_time),
    )
    return mart.select("*", *derived_columns).selectExpr(*ORDER_SUMMARY_COLUMNS)


def aggregate_baskets(facts: MartFacts) -> DataFrame:
    """Aggregate items to one row per order, collecting only the arrays that the mart needs."""
    # Count products with dense_rank: a distinct count alongside collect_set would build the arrays once per product.
    product_rank_expr = (
        "dense_rank() OVER (PARTITION BY order_id ORDER BY product_id NULLS LAST)"
    )
    return (
        facts.units.select("*", *aliased_exprs(product_number=product_rank_expr))
        .groupBy("order_id")
        .agg(
            *aliased_exprs(
                total_items="count(*)",
                unique_products="max(IF(product_id IS NULL, 0L, product_number))",
                total_order_value=money_sum("price"),
                total_freight_value=money_sum("freight_value"),
                avg_item_price=exact_mean("price"),
                seller_ids="sort_array(collect_set(seller_id))",
                categories="sort_array(collect_set(product_category_name))",
                seller_states="collect_set(seller_state)",
                any_known_seller="bool_or(known_seller)",
            )
        )
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments to one row per order."""
    amount_exprs = {
        f"{method}_amount": cast_money(
            f"coalesce(sum(payment_value) FILTER (WHERE payment_type = '{method}'), 0)"
        )
        for method in PAYMENT_METHODS
    }
    return payments.groupBy("order_id").agg(
        *aliased_exprs(
            payment_installments_count="sum(payment_installments)",
            payment_types="sort_array(collect_set(payment_type))",
            total_payment_amount=money_sum("payment_value"),
            **amount_exprs,
        )
    )


def aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews to one row per order, concatenating messages from oldest to newest."""
    message_struct = "struct(review_creation_date IS NULL, review_creation_date, review_id, review_comment_message)"
    messages = f"sort_array(collect_list({message_struct}) FILTER (WHERE review_comment_message IS NOT NULL))"
    return reviews.groupBy("order_id").agg(
        *aliased_exprs(
            total_reviews="count(*)",
            avg_review_score="avg(review_score)",
            min_review_score="min(review_score)",
            max_review_score="max(review_score)",
            review_titles="sort_array(collect_set(review_comment_title))",
            review_messages=(
                f"IF(count(review_comment_message) > 0, array_join({messages}.review_comment_message, ' '), NULL)"
            ),
            first_review_date="min(review_creation_date)",
        )
    )


def compute_buyer_history_metrics(orders: DataFrame) -> DataFrame:
    """Compute each order's per-buyer sequence number and its difference from the buyer's mean order value.

    To handle skew, very long histories are ranked in hourly buckets, so even a buyer with a large share
    of all orders is spread over many tasks.
    """
    hour_bucket = "unix_date(to_date(order_purchase_timestamp)) * 24 + hour(order_purchase_timestamp)"
    return with_rank_stats(
        orders, PERSON_KEY, "order_purchase_timestamp", hour_bucket, "total_order_value"
    ).selectExpr(
        "order_id",
        PERSON_KEY,
        "group_rows AS person_orders",
        "rows_below + 1 AS order_sequence_number",
        "rows_below > 0 AS is_repeat_order",
        "total_order_value - group_mean AS order_value_vs_customer_avg",
    )


def flag_repeat_seller_orders(order_sellers: DataFrame) -> DataFrame:
    """For each order with items, flag whether the buyer purchased from one of its sellers strictly earlier."""
    rank_expr = f"rank() OVER (PARTITION BY {PERSON_KEY}, seller_id ORDER BY order_purchase_timestamp)"
    return flag_repeat_purchases(
        order_sellers, rank_expr, "order_purchase_timestamp IS NOT NULL"
    )


def flag_repeat_purchases(
    purchases: DataFrame, rank_expr: str, condition: str = "true"
) -> DataFrame:
    """For each order, flag whether any purchase matching ``condition`` is not ranked first by ``rank_expr``.

    Filtering on rank 1 lets each task drop a high-volume buyer's later purchases before the shuffle.
    """
    first_purchases = (
        purchases.filter(condition)
        .select("order_id", *aliased_exprs(place=rank_expr))
        .filter("place = 1")
    )
    return (
        purchases.groupBy("order_id")
        .agg(*aliased_exprs(deals=f"count_if({condition})"))
        .join(
            first_purchases.groupBy("order_id").agg(*aliased_exprs(firsts="count(*)")),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            *aliased_exprs(is_repeat_seller_purchase="deals > coalesce(firsts, 0)"),
        )
    )


def compute_state_comparison(orders: DataFrame) -> DataFrame:
    """Compute the value percentile and relative delivery speed of each order with items, by customer state."""
    orders = orders.filter("total_items IS NOT NULL")
    rank_stats = compute_rank_stats(
        orders, "customer_state", "total_order_value", mean_of="delivery_days"
    )
    return join_summary(
        orders, rank_stats, ["customer_state", "total_order_value"]
    ).selectExpr(
        "order_id",
        "customer_state",
        "total_order_value AS order_value",
        f"{percent_rank()} AS state_order_value_percentile",
        "delivery_days - group_mean AS delivery_speed_vs_state_avg",
    )


def _aggregate_order_values(shop: Shop) -> DataFrame:
    return shop.items.groupBy("order_id").agg(
        *aliased_exprs(total_items="count(*)", total_order_value=money_sum("price"))
    )
