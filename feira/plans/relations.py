"""Relations and business definitions shared across jobs."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from feira.functions.formulas import money_sum, aliased_exprs
from feira.operators.joins import salted_join
from feira.sources.tables import Shop

# Default reference date for recency calculations.
AS_OF = date(2018, 9, 4)

PERSON_KEY = "customer_unique_id"

# Calendar days from purchase to delivery, and from the estimated date to delivery (positive means late).
DELIVERY_DAYS = "datediff(order_delivered_customer_date, order_purchase_timestamp)"
DELAY_DAYS = "datediff(order_delivered_customer_date, order_estimated_delivery_date)"

# These aggregates expect one row per order. Undelivered orders count against the on-time rate.
DELIVERY_MEASURES = {
    "avg_delivery_time": f"avg({DELIVERY_DAYS})",
    "avg_delivery_vs_estimated": f"avg({DELAY_DAYS})",
    "on_time_delivery_rate": f"count_if({DELAY_DAYS} <= 0) / count(*)",
    "cancellation_rate": "count_if(order_status = 'canceled') / count(*)",
}

# Order columns required by DELIVERY_MEASURES.
ORDER_PROGRESS_COLUMNS = (
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def resolve_run_time(run_time: datetime | None) -> datetime:
    """Return ``run_time``, defaulting to the current UTC time."""
    return run_time or datetime.now(timezone.utc).replace(tzinfo=None)


def placed_orders(shop: Shop) -> DataFrame:
    """Inner join orders to customer accounts, adding the person key and address."""
    return salted_join(shop.orders, shop.customers, ["customer_id"], ["order_id"])


def aggregate_paid_amounts(shop: Shop) -> DataFrame:
    """Return the payment count, non-null value count and total paid for each order with payments."""
    totals = aliased_exprs(
        payment_rows="count(*)",
        valued_payments="count(payment_value)",
        paid=money_sum("payment_value"),
    )
    return shop.payments.groupBy("order_id").agg(*totals)


def product_categories(shop: Shop) -> DataFrame:
    """Return each product's category. ``known_product`` separates unmatched outer join rows from null categories."""
    return shop.products.selectExpr(
        "product_id", "product_category_name", "true AS known_product"
    )


def enrich_items(
    shop: Shop, items: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a product or seller lookup to rows derived from order items, salting the join key to handle skew."""
    return salted_join(
        items, lookup, [key], ["order_id", "order_item_id"], how, counted=shop.items
    )


def deduplicate_reviews(shop: Shop, *columns: str) -> DataFrame:
    """Return distinct rows of ``review_id``, ``order_id`` and ``columns`` (names or SQL expressions)."""
    return shop.reviews.selectExpr("review_id", "order_id", *columns).distinct()
