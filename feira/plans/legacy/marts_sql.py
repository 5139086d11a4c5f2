"""The legacy order and product marts in plain DuckDB SQL, excluding the ETL timestamp and unpopulated columns."""

from feira.plans.marts.orders_sql import ORDER_SUMMARY_SQL, REVIEW_METRICS
from feira.plans.marts.products_sql import (
    PRODUCT_ATTRIBUTES,
    PRODUCT_PRICING_SQL,
    PRODUCT_SALES_SQL,
    PRODUCT_SELLER_CONCENTRATION_SQL,
    PRODUCT_SENTIMENT,
)
from feira.plans.relations_sql import ORDERS_WITH_CUSTOMERS

LEGACY_ORDER_SUMMARY_SQL = f"""
WITH units AS (
    SELECT order_id, avg(price) OVER (PARTITION BY customer_unique_id) AS unit_price,
           row_number() OVER (PARTITION BY customer_id, seller_id ORDER BY order_purchase_timestamp, order_id) AS place
    FROM {ORDERS_WITH_CUSTOMERS} JOIN order_items USING (order_id)
), unchanged AS (
    SELECT * EXCLUDE (payment_installments_count, is_repeat_order, is_repeat_seller_purchase,
                      order_value_vs_customer_avg, total_reviews, avg_review_score, min_review_score, max_review_score,
                      review_titles, review_messages, days_to_review, customer_satisfaction_category)
    FROM ({ORDER_SUMMARY_SQL})
)
SELECT * EXCLUDE (unit_price), total_order_value::DOUBLE - unit_price AS order_value_vs_customer_avg,
       count(*) OVER (PARTITION BY customer_unique_id) >= 2 AS is_repeat_order
FROM unchanged
     NATURAL LEFT JOIN (SELECT order_id, count(*) AS payment_installments_count FROM order_payments GROUP BY ALL)
     NATURAL LEFT JOIN (SELECT order_id, unit_price, max(place) > 1 AS is_repeat_seller_purchase
                        FROM units GROUP BY ALL)
     NATURAL LEFT JOIN (SELECT order_id, {REVIEW_METRICS} FROM order_reviews NATURAL JOIN shop_orders GROUP BY order_id)
"""

LEGACY_PRODUCT_SUMMARY_SQL = f"""
WITH sellers AS (
    SELECT * EXCLUDE (units) REPLACE (units / unique_sellers_count AS seller_concentration_index)
    FROM ({PRODUCT_SELLER_CONCENTRATION_SQL})
         NATURAL JOIN (SELECT product_id, count(*) AS units FROM order_items GROUP BY ALL)
), buyers AS (
    SELECT product_id, count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT customer_state) AS customer_states_count,
           first(customer_state ORDER BY state_units DESC, customer_state) AS top_customer_state
    FROM (SELECT *, count(customer_state) OVER (PARTITION BY product_id, customer_state) AS state_units
          FROM order_items NATURAL JOIN {ORDERS_WITH_CUSTOMERS})
    GROUP BY product_id
), reviews AS (
    SELECT product_id, count(*) AS total_reviews, avg(review_score) AS avg_review_score,
           avg(if(review_score = 5, 1, 0)) AS five_star_percent, avg(if(review_score = 1, 1, 0)) AS one_star_percent,
           count(review_comment_message) / count(*) AS comment_rate, {PRODUCT_SENTIMENT} AS product_sentiment,
           avg(review_creation_date::DATE - order_purchase_timestamp::DATE) AS avg_days_to_review,
           count(DISTINCT review_id) / count(DISTINCT order_id) AS review_rate
    FROM order_items NATURAL JOIN shop_orders NATURAL JOIN order_reviews GROUP BY product_id
)
SELECT * FROM {PRODUCT_ATTRIBUTES} NATURAL LEFT JOIN ({PRODUCT_SALES_SQL})
     NATURAL LEFT JOIN sellers NATURAL LEFT JOIN buyers NATURAL LEFT JOIN reviews
     NATURAL LEFT JOIN (SELECT product_id, min_price, max_price, price_per_kg FROM ({PRODUCT_PRICING_SQL}))
"""
