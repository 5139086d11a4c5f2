"""The customer mart and its column groups in plain DuckDB SQL."""

from feira.plans.marts.rfm_sql import CUSTOMER_RFM_SEGMENTS_SQL
from feira.plans.relations_sql import (
    AS_OF,
    CUSTOMER_KEY,
    CUSTOMER_ORDERS,
    DELAY_DAYS,
    DELIVERY_DAYS,
    MONEY,
    ORDERS_WITH_CUSTOMERS,
)

_CUSTOMERS = f"(SELECT {CUSTOMER_KEY}, who, count(*) AS orders FROM {CUSTOMER_ORDERS} GROUP BY ALL)"

CUSTOMER_ORDER_ACTIVITY_SQL = f"""
SELECT {CUSTOMER_KEY}, count(*) AS total_orders,
       min(order_purchase_timestamp) AS first_order_date, max(order_purchase_timestamp) AS last_order_date,
       (last_order_date::DATE - first_order_date::DATE)::INT AS customer_lifetime_days,
       count(*) FILTER (order_status = 'delivered') AS delivered_orders,
       count(*) FILTER (order_status = 'canceled') AS canceled_orders,
       canceled_orders / total_orders AS cancellation_rate,
       avg(order_purchase_timestamp::DATE - previous::DATE) AS avg_days_between_orders,
       ({AS_OF} - last_order_date::DATE)::INT AS days_since_last_order,
       avg({DELIVERY_DAYS}) AS avg_delivery_time, avg({DELAY_DAYS}) AS avg_delivery_vs_estimated,
       count(*) FILTER ({DELAY_DAYS} <= 0) / total_orders AS on_time_delivery_rate,
       year(first_order_date)::INT AS acquisition_year, quarter(first_order_date)::INT AS acquisition_quarter,
       month(first_order_date)::INT AS acquisition_month
FROM (SELECT *, lag(order_purchase_timestamp)
                    OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS previous
      FROM {ORDERS_WITH_CUSTOMERS})
GROUP BY {CUSTOMER_KEY}
"""

CUSTOMER_VALUE_SQL = f"""
WITH paid AS (
    SELECT who, sum(payment_value)::{MONEY} AS total_spend, count(DISTINCT payment_type) AS methods,
           avg(payment_installments) AS avg_installments
    FROM {CUSTOMER_ORDERS} JOIN order_payments USING (order_id) GROUP BY ALL
), shipped AS (
    SELECT who, sum(freight_value)::{MONEY} AS total_freight_cost, sum(price) AS prices
    FROM {CUSTOMER_ORDERS} JOIN order_items USING (order_id) GROUP BY ALL
), habits AS (
    SELECT customer_unique_id, list(payment_type ORDER BY uses DESC, payment_type NULLS LAST)[1] AS method
    FROM (SELECT customer_unique_id, payment_type, count(*) AS uses
          FROM {ORDERS_WITH_CUSTOMERS} JOIN order_payments USING (order_id) GROUP BY ALL)
    GROUP BY ALL
)
SELECT {CUSTOMER_KEY}, total_spend, total_spend::DOUBLE / orders AS avg_order_value, total_freight_cost,
       total_freight_cost::DOUBLE / nullif(prices, 0)::DOUBLE AS freight_to_price_ratio,
       coalesce(methods, 0) AS payment_methods_count, avg_installments, method AS primary_payment_method
FROM {_CUSTOMERS} LEFT JOIN paid USING (who) LEFT JOIN shipped USING (who) LEFT JOIN habits USING (customer_unique_id)
"""

CUSTOMER_PRODUCT_MIX_SQL = f"""
WITH favourites AS (
    SELECT customer_unique_id,
           list(struct_pack(product_category_name, category_count)
                ORDER BY category_count DESC, product_category_name NULLS LAST)[:3] AS categories
    FROM (SELECT customer_unique_id, product_category_name, count(*) AS category_count
          FROM {ORDERS_WITH_CUSTOMERS} JOIN order_items USING (order_id) JOIN shop_products USING (product_id) GROUP BY ALL)
    GROUP BY ALL
)
SELECT {CUSTOMER_KEY}, count(DISTINCT product_id) AS unique_products_purchased,
       count(DISTINCT product_category_name) AS unique_categories_count,
       coalesce(any_value(categories), []) AS top_categories, count(DISTINCT seller_id) AS unique_sellers,
       count(*) FILTER (seller_state = customer_state) / nullif(count(order_item_id), 0) AS same_state_purchase_percent
FROM {ORDERS_WITH_CUSTOMERS} LEFT JOIN order_items USING (order_id) LEFT JOIN shop_products USING (product_id)
     LEFT JOIN shop_sellers USING (seller_id) LEFT JOIN favourites USING (customer_unique_id)
GROUP BY {CUSTOMER_KEY}
"""

CUSTOMER_REVIEW_BEHAVIOR_SQL = f"""
WITH reviewed AS (
    SELECT * FROM {CUSTOMER_ORDERS} JOIN order_reviews USING (order_id)
), scores AS (
    SELECT who, count(DISTINCT review_id) AS reviews, avg(review_score) AS avg_review_score,
           count(*) FILTER (review_score = 5) AS fives, count(*) FILTER (review_score = 1) AS ones
    FROM (SELECT DISTINCT who, review_id, review_score FROM reviewed) GROUP BY who
), waits AS (
    SELECT who, avg(wait) AS avg_days_to_review
    FROM (SELECT who, order_id, min(review_creation_date::DATE - order_purchase_timestamp::DATE) AS wait
          FROM reviewed GROUP BY ALL)
    GROUP BY who
)
SELECT {CUSTOMER_KEY}, coalesce(reviews, 0) AS total_reviews, avg_review_score, total_reviews / orders AS review_rate,
       fives / reviews AS five_star_percent, ones / reviews AS one_star_percent, avg_days_to_review,
       ['Negative', 'Neutral', 'Positive'][1 + (avg_review_score >= 3)::INT + (avg_review_score > 4)::INT]
           AS customer_sentiment
FROM {_CUSTOMERS} LEFT JOIN scores USING (who) LEFT JOIN waits USING (who)
"""

_SECTIONS = " ".join(
    f"JOIN (SELECT json_array({CUSTOMER_KEY})::VARCHAR AS who, * EXCLUDE ({CUSTOMER_KEY}) FROM ({section_sql})) USING (who)"
    for section_sql in (
        CUSTOMER_ORDER_ACTIVITY_SQL,
        CUSTOMER_VALUE_SQL,
        CUSTOMER_PRODUCT_MIX_SQL,
        CUSTOMER_REVIEW_BEHAVIOR_SQL,
        CUSTOMER_RFM_SEGMENTS_SQL,
    )
)

# All mart columns except etl_timestamp.
CUSTOMER_SUMMARY_SQL = f"SELECT * EXCLUDE (who, orders) FROM {_CUSTOMERS} {_SECTIONS}"
