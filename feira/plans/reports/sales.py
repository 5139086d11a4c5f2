"""Sales reports on orders, products, sellers and revenue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formulas import literal, money_sum, aliased_exprs, safe_divide
from feira.operators.ranking import top_k
from feira.plans.relations import (
    aggregate_paid_amounts,
    placed_orders,
    product_categories,
)
from feira.sources.tables import Shop, Source

# Counters per frequent-items sketch, sized to keep the count error below 1% of a product's units.
SKETCH_COUNTERS = 500


def order_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct order statuses, including null."""
    return Shop(spark, source).orders.select("order_status").distinct()


def order_item_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order ID and product category of each order item with a matching product."""
    shop = Shop(spark, source)
    return shop.items.join(shop.products, "product_id").select(
        "order_id", "product_category_name"
    )


def yearly_revenue(spark: SparkSession, source: Source, year: int = 2018) -> DataFrame:
    """Return the total revenue and paid order count for orders placed in the given calendar year."""
    shop = Shop(spark, source)
    start = literal(datetime(year, 1, 1))
    end = literal(datetime(year + 1, 1, 1))
    orders = shop.orders.filter(
        f"order_purchase_timestamp >= {start} AND order_purchase_timestamp < {end}"
    )
    return orders.join(aggregate_paid_amounts(shop), "order_id").agg(
        *aliased_exprs(
            purchase_year=f"{year:d}",
            total_revenue=money_sum("paid"),
            order_count="count(*)",
        )
    )


def top_sellers(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` sellers by revenue, including freight. Sellers not in the sellers table are excluded."""
    shop = Shop(spark, source)
    seller_revenue = shop.items.groupBy("seller_id").agg(
        *aliased_exprs(total_revenue=money_sum("price + freight_value"))
    )
    matched_sellers = seller_revenue.join(shop.sellers, "seller_id")
    return top_k(matched_sellers, k, F.desc("total_revenue"), "seller_id").select(
        "seller_id", "position", "total_revenue"
    )


def payment_methods_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by product category and payment method, and rank the methods within each category.

    Both sides are deduplicated per order before the join to avoid fan-out between items and payments.
    """
    shop = Shop(spark, source)
    order_categories = shop.items.join(product_categories(shop), "product_id").select(
        "order_id", "product_category_name"
    )
    payment_methods = shop.payments.join(shop.orders, "order_id", "left_semi").select(
        "order_id", "payment_type"
    )
    rank_expr = (
        "rank() OVER (PARTITION BY product_category_name ORDER BY order_count DESC)"
    )
    return (
        order_categories.distinct()
        .join(payment_methods.distinct(), "order_id")
        .groupBy("product_category_name", "payment_type")
        .agg(*aliased_exprs(order_count="count(*)"))
        .select("*", *aliased_exprs(preference_rank=rank_expr))
        .orderBy("product_category_name", F.desc("order_count"), "payment_type")
    )


def product_top_seller_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each product's most frequent seller and customer state, to within 1% of its units.

    Fixed-size sketches merge in a single aggregation regardless of seller cardinality. A sketch returns no
    item only when every frequency is below its error bound, so any value is acceptable and the minimum is used.
    """
    shop = Shop(spark, source)
    items = shop.items.join(
        placed_orders(shop).select("order_id", "customer_state"), "order_id", "left"
    )

    def approx_mode_sql(column: str) -> str:
        return f"get(approx_top_k({column}, 1, {SKETCH_COUNTERS}) FILTER (WHERE {column} IS NOT NULL), 0)"

    seller_units_expr = f"coalesce({approx_mode_sql('seller_id')}.count, 1)"
    return items.groupBy("product_id").agg(
        *aliased_exprs(
            units="count(*)",
            top_seller_id=f"coalesce({approx_mode_sql('seller_id')}.item, min(seller_id))",
            top_seller_units=seller_units_expr,
            top_seller_share=safe_divide(seller_units_expr, "count(*)"),
            top_customer_state=f"coalesce({approx_mode_sql('customer_state')}.item, min(customer_state))",
        )
    )
