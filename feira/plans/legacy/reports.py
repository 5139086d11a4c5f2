"""Legacy reports, which count payments as orders and accounts as customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formulas import (
    elapsed_days,
    literal,
    cast_money,
    money_sum,
    aliased_exprs,
)
from feira.operators.joins import join_summary
from feira.operators.ranking import top_k
from feira.plans.relations import (
    PERSON_KEY,
    aggregate_paid_amounts,
    placed_orders,
    product_categories,
)
from feira.plans.reports.customers import HOME_CITY, SPEND_SEGMENT
from feira.sources.tables import Shop, Source


def legacy_delivered_customers(
    spark: SparkSession, source: Source, k: int = 5, city: str = HOME_CITY
) -> DataFrame:
    """Return customers of the first ``k`` delivered orders by ID, not date; ``is_sp`` requires an exact city match."""
    first_orders = top_k(
        placed_orders(Shop(spark, source)).filter("order_status = 'delivered'"),
        k,
        "order_id",
    )
    city_flag = f"int(customer_city <=> {literal(city)}) AS is_sp"
    return first_orders.selectExpr(
        "position", "order_id", "customer_id", PERSON_KEY, "customer_city", city_flag
    )


def legacy_yearly_revenue(
    spark: SparkSession, source: Source, year: int = 2018
) -> DataFrame:
    """Return revenue from January 1 to the start of December 1, counting each payment as an order."""
    shop = Shop(spark, source)
    period = (
        f"BETWEEN {literal(datetime(year, 1, 1))} AND {literal(datetime(year, 12, 1))}"
    )
    orders = shop.orders.filter(f"order_purchase_timestamp {period}").join(
        aggregate_paid_amounts(shop), "order_id"
    )
    return orders.agg(
        *aliased_exprs(
            purchase_year=f"{year:d}",
            total_revenue=money_sum("paid"),
            order_count="coalesce(sum(payment_rows), 0)",
        )
    )


def legacy_top_customers_by_sales(
    spark: SparkSession, source: Source, k: int = 1000
) -> DataFrame:
    """Return the top ``k`` people by total paid, reporting average payment value as average order value."""
    shop = Shop(spark, source)
    measures = {
        "total_sales": money_sum("paid"),
        "average_order_sales": cast_money(
            f"round(try_divide({money_sum('paid')}, sum(valued_payments)), 2)"
        ),
        "first_order_date": "min(order_purchase_timestamp)",
    }
    person_sales = (
        placed_orders(shop)
        .join(aggregate_paid_amounts(shop), "order_id")
        .groupBy(PERSON_KEY)
        .agg(*aliased_exprs(**measures))
    )
    return top_k(person_sales, k, F.desc("total_sales"), PERSON_KEY).select(
        PERSON_KEY, "position", *measures
    )


def legacy_payment_methods_by_category(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return payment method usage per category, counting each item-payment pair as an order.

    Item and payment counts are pre-aggregated and multiplied to avoid join fan-out.
    """
    shop = Shop(spark, source)
    grouped_items = shop.items.join(product_categories(shop), "product_id").groupBy(
        "order_id", "product_category_name"
    )
    grouped_payments = shop.payments.join(shop.orders, "order_id", "left_semi").groupBy(
        "order_id", "payment_type"
    )
    return (
        grouped_items.agg(*aliased_exprs(units="count(*)"))
        .join(grouped_payments.agg(*aliased_exprs(payments="count(*)")), "order_id")
        .groupBy("product_category_name", "payment_type")
        .agg(*aliased_exprs(order_count="sum(units * payments)"))
        .orderBy("product_category_name", F.desc("order_count"), "payment_type")
    )


def legacy_customer_spend_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Assign spend segments per account rather than per person."""
    shop = Shop(spark, source)
    return (
        shop.orders.join(aggregate_paid_amounts(shop), "order_id")
        .groupBy("customer_id")
        .agg(*aliased_exprs(total_spent=money_sum("paid")))
        .select("*", *aliased_exprs(customer_segment=SPEND_SEGMENT))
        .orderBy(F.desc("total_spent"), "customer_id")
    )


def legacy_customer_order_span(spark: SparkSession, source: Source) -> DataFrame:
    """Return the whole days elapsed between each account's first and last order, with one row per order.

    The span is repeated for every order, which weights the overall mean toward accounts with more orders.
    """
    orders = Shop(spark, source).orders
    spans = (
        orders.groupBy("customer_id")
        .agg(
            *aliased_exprs(
                orders="count(*)",
                first_order="min(order_purchase_timestamp)",
                last_order="max(order_purchase_timestamp)",
            )
        )
        .select(
            "*",
            *aliased_exprs(
                days_between_orders=f"int({elapsed_days('last_order', 'first_order')})"
            ),
        )
    )
    weighted_mean = spans.selectExpr("sum(orders * days_between_orders) / sum(orders)")
    return (
        join_summary(
            orders.select("order_id", "customer_id"),
            spans.drop("orders"),
            ["customer_id"],
        )
        .withColumn("avg_days_between_orders", weighted_mean.scalar())
        .orderBy(F.desc("days_between_orders"), "order_id")
    )
