"""DuckDB reference SQL for the seller scorecard."""

from feira.plans.relations_sql import DELAY_DAYS, DELIVERY_DAYS, MONEY

SELLER_SCORECARD_SQL = f"""
WITH sold AS (
    SELECT * FROM (SELECT DISTINCT seller_id, order_id FROM order_items) JOIN shop_orders USING (order_id)
), sales AS (
    SELECT seller_id, count(*) AS units, sum(price + freight_value)::{MONEY} AS total_revenue
    FROM order_items GROUP BY seller_id
), service AS (
    SELECT seller_id, count(*) AS orders, count(DISTINCT customer_unique_id) AS people,
           median(order_delivered_carrier_date::DATE - order_purchase_timestamp::DATE) AS median_days_to_carrier,
           avg({DELIVERY_DAYS}) AS avg_delivery_time,
           count(*) FILTER ({DELAY_DAYS} <= 0) / count(*) AS on_time_delivery_rate,
           count(*) FILTER (order_status = 'canceled') / count(*) AS cancellation_rate
    FROM sold LEFT JOIN shop_customers USING (customer_id) GROUP BY seller_id
), feedback AS (
    SELECT seller_id, count(DISTINCT review_id) AS reviews, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, review_id, review_score FROM sold JOIN order_reviews USING (order_id))
    GROUP BY seller_id
)
SELECT seller_id, seller_state, coalesce(units, 0) AS total_units_sold, total_revenue,
       coalesce(orders, 0) AS total_orders, coalesce(people, 0) AS unique_customers, median_days_to_carrier,
       avg_delivery_time, on_time_delivery_rate, cancellation_rate, coalesce(reviews, 0) AS total_reviews,
       avg_review_score
FROM shop_sellers
LEFT JOIN sales USING (seller_id) LEFT JOIN service USING (seller_id) LEFT JOIN feedback USING (seller_id)
"""
