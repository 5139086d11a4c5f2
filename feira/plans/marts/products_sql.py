"""The product mart and its sections in plain DuckDB SQL."""

from feira.plans.relations_sql import (
    AS_OF,
    DELAY_DAYS,
    DELIVERY_DAYS,
    MONEY,
    ORDERS_WITH_CUSTOMERS,
)

_SOLD_ITEMS = "(SELECT * FROM order_items JOIN shop_orders USING (order_id))"
_ORDER_LINES = "(SELECT * FROM (SELECT DISTINCT product_id, order_id FROM order_items) JOIN shop_orders USING (order_id))"

PRODUCT_SALES_SQL = f"""
SELECT product_id, count(DISTINCT order_id) AS total_orders, count(*) AS total_units_sold,
       min(order_purchase_timestamp) AS first_order_date, max(order_purchase_timestamp) AS last_order_date,
       (last_order_date::DATE - first_order_date::DATE)::INT AS product_lifetime_days,
       sum(price)::{MONEY} AS total_revenue, total_revenue::DOUBLE / count(price) AS avg_price,
       sum(freight_value)::{MONEY} AS total_freight_value,
       total_units_sold / nullif(product_lifetime_days, 0) AS sales_velocity,
       total_revenue::DOUBLE / nullif(product_lifetime_days, 0) AS daily_revenue,
       ({AS_OF} - last_order_date::DATE)::INT AS days_since_last_order
FROM {_SOLD_ITEMS} GROUP BY product_id
"""

PRODUCT_DELIVERY_SQL = f"""
SELECT product_id, avg({DELIVERY_DAYS}) AS avg_delivery_time, avg({DELAY_DAYS}) AS avg_delivery_vs_estimated,
       avg(if({DELAY_DAYS} <= 0, 1, 0)) AS on_time_delivery_rate,
       avg(if(order_status = 'canceled', 1, 0)) AS cancellation_rate
FROM {_ORDER_LINES} GROUP BY product_id
"""

PRODUCT_SELLER_CONCENTRATION_SQL = """
SELECT product_id, count(*) AS unique_sellers_count, sum(share * share) AS seller_concentration_index,
       first(seller_id ORDER BY units DESC, seller_id) AS top_seller_id,
       max(units) AS top_seller_units, max(share) AS top_seller_share
FROM (SELECT product_id, seller_id, count(*) AS units, count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
      FROM order_items GROUP BY product_id, seller_id)
GROUP BY product_id
"""

PRODUCT_REACH_AND_LOYALTY_SQL = f"""
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, customer_unique_id) AS times
    FROM (SELECT DISTINCT product_id, order_id FROM order_items)
         JOIN (SELECT *, rank() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) AS place
               FROM {ORDERS_WITH_CUSTOMERS}) USING (order_id)
), leaders AS (
    SELECT product_id, first(customer_state ORDER BY people DESC, customer_state) AS leader
    FROM (SELECT product_id, customer_state, count(DISTINCT customer_unique_id) AS people
          FROM bought WHERE customer_state IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT product_id, count(DISTINCT customer_unique_id) AS unique_customers,
       count(DISTINCT customer_state) AS customer_states_count, any_value(leader) AS top_customer_state,
       count(DISTINCT customer_unique_id) FILTER (times > 1) / unique_customers AS repeat_purchase_rate,
       avg((place = 1)::INT) AS new_customer_percent
FROM bought LEFT JOIN leaders USING (product_id) GROUP BY product_id
"""

PRODUCT_SENTIMENT = "if(avg_review_score >= 4, 'positive', if(avg_review_score >= 3, 'neutral', 'negative'))"

PRODUCT_REVIEW_METRICS_SQL = f"""
WITH reviewed AS (
    SELECT * FROM {_ORDER_LINES} LEFT JOIN order_reviews USING (order_id)
), scores AS (
    SELECT product_id, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT product_id, review_id, review_score FROM reviewed) GROUP BY ALL
), waits AS (
    SELECT product_id, avg(wait) AS avg_days_to_review
    FROM (SELECT product_id, order_id, min(review_creation_date::DATE - order_purchase_timestamp::DATE) AS wait
          FROM reviewed GROUP BY ALL)
    GROUP BY ALL
)
SELECT product_id, count(DISTINCT review_id) AS total_reviews, avg_review_score,
       count(DISTINCT review_id) FILTER (review_score = 5) / nullif(total_reviews, 0) AS five_star_percent,
       count(DISTINCT review_id) FILTER (review_score = 1) / nullif(total_reviews, 0) AS one_star_percent,
       {PRODUCT_SENTIMENT} AS product_sentiment,
       total_reviews / count(DISTINCT order_id) AS review_rate, avg_days_to_review,
       count(DISTINCT review_id) FILTER (review_comment_message IS NOT NULL) / nullif(total_reviews, 0) AS comment_rate
FROM reviewed JOIN scores USING (product_id) JOIN waits USING (product_id)
GROUP BY product_id, avg_review_score, avg_days_to_review HAVING total_reviews > 0
"""

PRODUCT_PRICING_SQL = f"""
SELECT product_id, min(price) AS min_price, max(price) AS max_price,
       avg(price) / any_value(if(isfinite(product_weight_g), nullif(product_weight_g, 0), NULL)) * 1000 AS price_per_kg,
       avg(price) / nullif(any_value(category_price), 0) AS relative_category_price,
       avg(price) FILTER ({AS_OF} - order_purchase_timestamp::DATE BETWEEN 0 AND 89) / nullif(avg(price), 0) - 1
           AS recent_vs_overall_price_trend
FROM (SELECT *, avg(price) OVER (PARTITION BY product_category_name) AS category_price
      FROM order_items JOIN shop_products USING (product_id) LEFT JOIN shop_orders USING (order_id))
GROUP BY product_id
"""

PRODUCT_MONTHLY_TRENDS_SQL = f"""
WITH sold AS (
    SELECT product_id, date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS month, count(*) AS n
    FROM {_SOLD_ITEMS} GROUP BY ALL
), series AS (
    SELECT product_id, month, coalesce(n, 0) AS units,
           lag(coalesce(n, 0)) OVER (PARTITION BY product_id ORDER BY month) AS previous
    FROM (SELECT product_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
          FROM sold GROUP BY product_id) LEFT JOIN sold USING (product_id, month)
)
SELECT product_id, strftime(first(month ORDER BY units DESC, month), '%Y-%m') AS best_selling_month,
       strftime(first(month ORDER BY units, month), '%Y-%m') AS worst_selling_month,
       avg(units) AS avg_monthly_units, stddev_samp(units) AS sales_volatility,
       max(units / nullif(previous, 0) - 1) AS max_monthly_growth,
       min(units / nullif(previous, 0) - 1) AS min_monthly_growth
FROM series GROUP BY product_id
"""

PRODUCT_CATEGORY_RANKS_SQL = f"""
SELECT *, rank() OVER (category ORDER BY units DESC) AS category_sales_rank,
       rank() OVER (category ORDER BY revenue DESC) AS category_revenue_rank,
       percent_rank() OVER (category ORDER BY units) AS category_sales_percentile,
       percent_rank() OVER (category ORDER BY revenue) AS category_revenue_percentile,
       count(*) OVER category AS category_size
FROM (SELECT product_id, product_category_name, count(order_id) AS units, coalesce(sum(price), 0)::{MONEY} AS revenue
      FROM shop_products LEFT JOIN {_SOLD_ITEMS} USING (product_id) GROUP BY ALL)
WINDOW category AS (PARTITION BY product_category_name)
"""

_MEASUREMENTS = ", ".join(
    f"if(isfinite(product_{name}), product_{name}, NULL) AS product_{name}"
    for name in ("weight_g", "length_cm", "height_cm", "width_cm")
)

PRODUCT_ATTRIBUTES = f"""(
SELECT *, product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3
FROM (SELECT * REPLACE ({_MEASUREMENTS}) FROM shop_products))"""

_SECTIONS = " ".join(
    f"LEFT JOIN ({section}) USING (product_id)"
    for section in (
        PRODUCT_SALES_SQL,
        PRODUCT_MONTHLY_TRENDS_SQL,
        f"SELECT * EXCLUDE (product_category_name, units, revenue) FROM ({PRODUCT_CATEGORY_RANKS_SQL})",
        PRODUCT_SELLER_CONCENTRATION_SQL,
        PRODUCT_REACH_AND_LOYALTY_SQL,
        PRODUCT_REVIEW_METRICS_SQL,
        PRODUCT_PRICING_SQL,
        PRODUCT_DELIVERY_SQL,
    )
)

# All mart columns except etl_timestamp.
PRODUCT_SUMMARY_SQL = f"SELECT * FROM {PRODUCT_ATTRIBUTES} {_SECTIONS}"
