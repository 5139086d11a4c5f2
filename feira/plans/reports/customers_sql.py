"""DuckDB SQL equivalents of the customer reports."""

from feira.plans.relations_sql import DELAY_DAYS, MONEY, ORDERS_WITH_CUSTOMERS, REVIEWS

_IS_SP = (
    "coalesce(trim(lower(strip_accents(customer_city)), ' ') = 'sao paulo', false)::INT"
)

SPEND_SEGMENT = """CASE WHEN coalesce(total_spent, 0) < 100 THEN 'Very Low Value'
                        WHEN total_spent < 500 THEN 'Low Value'
                        WHEN total_spent < 1000 THEN 'Medium Value' ELSE 'High Value' END"""

CUSTOMER_CITY_FLAG_SQL = f"""
SELECT order_id, customer_id, customer_unique_id, customer_city, {_IS_SP} AS is_sp
FROM {ORDERS_WITH_CUSTOMERS} WHERE order_status = 'delivered'
"""

LATEST_DELIVERED_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY order_purchase_timestamp DESC, order_id)::INT AS position,
       order_id, customer_id, customer_unique_id, customer_city, {_IS_SP} AS is_sp
FROM {ORDERS_WITH_CUSTOMERS} WHERE order_status = 'delivered'
QUALIFY position <= 5
"""

TOP_CUSTOMERS_BY_SALES_SQL = f"""
SELECT customer_unique_id,
       row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_unique_id)::INT AS position,
       total_sales,
       (sign(total_sales) * ((abs(total_sales * 200)::BIGINT + orders) // (2 * orders)) * 0.01)::{MONEY}
           AS average_order_sales,
       first_order_date
FROM (SELECT customer_unique_id, sum(payment_value)::{MONEY} AS total_sales, count(DISTINCT order_id) AS orders,
             min(order_purchase_timestamp) AS first_order_date
      FROM {ORDERS_WITH_CUSTOMERS} JOIN order_payments USING (order_id) GROUP BY ALL)
QUALIFY position <= 1000
"""

ABOVE_AVERAGE_LOCATIONS_SQL = f"""
SELECT * FROM (
    SELECT customer_city, customer_state, count(*) AS order_count,
           (SELECT count(*) / count(DISTINCT customer_unique_id) FROM {ORDERS_WITH_CUSTOMERS}) AS mean_orders_per_person
    FROM {ORDERS_WITH_CUSTOMERS} GROUP BY customer_city, customer_state)
WHERE order_count > mean_orders_per_person
"""

CUSTOMER_SPEND_SEGMENTS_SQL = f"""
SELECT *, {SPEND_SEGMENT} AS customer_segment
FROM (SELECT customer_unique_id, sum(payment_value)::{MONEY} AS total_spent
      FROM {ORDERS_WITH_CUSTOMERS} JOIN order_payments USING (order_id) GROUP BY ALL)
"""

CUSTOMER_ORDER_SPAN_SQL = f"""
SELECT *, avg(days_between_orders) OVER () AS avg_days_between_orders
FROM (SELECT customer_unique_id, min(order_purchase_timestamp) AS first_order,
             max(order_purchase_timestamp) AS last_order,
             (last_order::DATE - first_order::DATE)::INT AS days_between_orders
      FROM {ORDERS_WITH_CUSTOMERS} GROUP BY customer_unique_id)
"""

FIRST_CATEGORY_PURCHASED_SQL = f"""
SELECT * FROM ({CUSTOMER_SPEND_SEGMENTS_SQL}) LEFT JOIN (
    SELECT customer_unique_id,
           first(product_category_name ORDER BY order_purchase_timestamp, order_id, product_id) AS first_category
    FROM {ORDERS_WITH_CUSTOMERS} JOIN order_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE product_category_name IS NOT NULL GROUP BY ALL
) USING (customer_unique_id)
"""

ACQUISITION_COHORT_REVENUE_SQL = f"""
WITH acquired AS (
    SELECT *, min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS since FROM {ORDERS_WITH_CUSTOMERS}
), dated AS (
    SELECT *, strftime(since, '%Y-%m') AS cohort_month,
           (12 * (year(order_purchase_timestamp) - year(since)) + month(order_purchase_timestamp) - month(since))::INT
               AS months_since
    FROM acquired
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_unique_id) AS active_people,
       active_people / cohort_size AS retention_rate, count(DISTINCT order_id) AS order_count,
       sum(payment_value)::{MONEY} AS revenue
FROM dated JOIN sizes USING (cohort_month) LEFT JOIN order_payments USING (order_id)
GROUP BY cohort_month, months_since, cohort_size
"""

LATENESS_VS_REVIEW_SENTIMENT_SQL = f"""
SELECT customer_state,
       CASE WHEN {DELAY_DAYS} > 0 THEN 'late' WHEN {DELAY_DAYS} <= 0 THEN 'on_time'
            WHEN order_delivered_customer_date IS NULL THEN 'undelivered' ELSE 'no_estimate' END AS delivery_outcome,
       count(DISTINCT order_id) AS order_count, count(review_id) AS review_count,
       avg(review_score) AS avg_review_score,
       avg((review_score < 3)::INT) AS negative_share, avg((review_score >= 4)::INT) AS positive_share
FROM {ORDERS_WITH_CUSTOMERS} LEFT JOIN {REVIEWS} USING (order_id) GROUP BY ALL
"""
