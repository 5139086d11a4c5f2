"""DuckDB SQL for the spend fan-out audit and the legacy customer mart."""

from feira.plans.marts.customers_sql import CUSTOMER_SUMMARY_SQL
from feira.plans.marts.rfm_sql import QUINTILES, SEGMENTS
from feira.plans.relations_sql import (
    CUSTOMER_KEY,
    CUSTOMER_ORDERS,
    DELAY_DAYS,
    DELIVERY_DAYS,
    MONEY,
    ORDERS_WITH_CUSTOMERS,
)

_KNOWN_ITEMS = "(SELECT order_id, product_category_name FROM order_items JOIN shop_products USING (product_id))"
_CATEGORIES = f"""(SELECT customer_unique_id, product_category_name, count(*) AS category_count
                   FROM {ORDERS_WITH_CUSTOMERS} JOIN {_KNOWN_ITEMS} USING (order_id) GROUP BY ALL)"""


def _matches(table: str, *join_keys: str) -> str:
    join_condition = " AND ".join(f"other.{key} = placed.{key}" for key in join_keys)
    return (
        f"(SELECT greatest(count(*), 1) FROM {table} AS other WHERE {join_condition})"
    )


CUSTOMER_SPEND_FANOUT_AUDIT_SQL = f"""
SELECT {CUSTOMER_KEY}, sum(paid)::{MONEY} AS total_spend, sum(paid * others)::DECIMAL(38,2) AS legacy_total_spend,
       sum(payments * others)::BIGINT AS legacy_rows
FROM (SELECT *, (SELECT sum(payment_value) FROM order_payments WHERE order_id = placed.order_id) AS paid,
             {_matches("order_payments", "order_id")} AS payments,
             {_matches("shop_orders", "customer_id", "order_purchase_timestamp")}
             * {_matches("order_reviews", "order_id")} * {_matches("order_items", "order_id")}
             * {_matches(_KNOWN_ITEMS, "order_id")} * {_matches(_CATEGORIES, "customer_unique_id")} AS others
      FROM {ORDERS_WITH_CUSTOMERS} AS placed)
GROUP BY ALL
"""

# The mart columns affected by join fan-out.
_FANOUT_AGGREGATES = {
    "delivered_orders": "count(*) FILTER (order_status = 'delivered')",
    "canceled_orders": "count(*) FILTER (order_status = 'canceled')",
    "cancellation_rate": "canceled_orders / count(DISTINCT order_id)",
    "on_time_delivery_rate": f"count(*) FILTER ({DELAY_DAYS} <= 0) / count(DISTINCT order_id)",
    "avg_delivery_time": f"avg({DELIVERY_DAYS})",
    "avg_delivery_vs_estimated": f"avg({DELAY_DAYS})",
    "avg_days_between_orders": "avg(order_purchase_timestamp::DATE - previous::DATE)",
    "total_spend": "sum(payment_value)",
    "monetary": "total_spend",
    "avg_order_value": "total_spend::DOUBLE / count(DISTINCT order_id)",
    "avg_installments": "avg(payment_installments)",
    "total_freight_cost": "sum(freight_value)",
    "freight_to_price_ratio": "total_freight_cost::DOUBLE / nullif(sum(price), 0)::DOUBLE",
    "same_state_purchase_percent": (
        "count(*) FILTER (seller_state = customer_state) / nullif(count(DISTINCT seller_id), 0)"
    ),
    "avg_review_score": "avg(review_score)",
    "avg_days_to_review": "avg(review_creation_date::DATE - order_purchase_timestamp::DATE)",
    "five_star_percent": "count(*) FILTER (review_score = 5) / nullif(count(DISTINCT review_id), 0)",
    "one_star_percent": "count(*) FILTER (review_score = 1) / nullif(count(DISTINCT review_id), 0)",
    "customer_sentiment": "if(avg_review_score > 4, 'Positive', if(avg_review_score >= 3, 'Neutral', 'Negative'))",
    "top_categories": """list(struct_pack(product_category_name, category_count)
                              ORDER BY category_count DESC, product_category_name NULLS LAST)[:3]""",
}

# Returns every column except the run time. This query generates the full fan-out, so use it only on small tables.
LEGACY_CUSTOMER_SUMMARY_SQL = f"""
WITH twins AS (
    SELECT customer_id, order_purchase_timestamp,
           lag(order_purchase_timestamp) OVER (PARTITION BY customer_id ORDER BY order_purchase_timestamp) AS previous
    FROM shop_orders
), inflated AS (
    SELECT who, {", ".join(f"{expr} AS {name}" for name, expr in _FANOUT_AGGREGATES.items())}
    FROM {CUSTOMER_ORDERS} NATURAL JOIN twins NATURAL LEFT JOIN order_payments NATURAL LEFT JOIN order_reviews
         NATURAL LEFT JOIN order_items NATURAL LEFT JOIN shop_sellers
         NATURAL LEFT JOIN (SELECT order_id FROM {_KNOWN_ITEMS}) NATURAL LEFT JOIN {_CATEGORIES}
    GROUP BY who
), unchanged AS (
    SELECT json_array({CUSTOMER_KEY})::VARCHAR AS who,
           * EXCLUDE ({", ".join(_FANOUT_AGGREGATES)}, recency_score, frequency_score, monetary_score,
                      rfm_score, customer_segment)
    FROM ({CUSTOMER_SUMMARY_SQL})
)
SELECT * EXCLUDE (who) REPLACE (replace(customer_segment, 'Lost', 'At Risk') AS customer_segment)
FROM (SELECT *, {SEGMENTS} FROM (SELECT *, {QUINTILES} FROM unchanged JOIN inflated USING (who)))
"""
