"""The order mart and its sections in plain DuckDB SQL."""

from feira.plans.relations_sql import (
    DELAY_DAYS,
    DELIVERY_DAYS,
    MONEY,
    ORDERS_WITH_CUSTOMERS,
    REVIEWS,
)

_ORDER_VALUES = f"(SELECT order_id, sum(price)::{MONEY} AS order_value FROM order_items GROUP BY ALL)"

ORDER_BASKET_SQL = f"""
SELECT order_id, count(*) AS total_items, count(DISTINCT product_id) AS unique_products,
       count(DISTINCT seller_id) AS unique_sellers, sum(price)::{MONEY} AS total_order_value,
       sum(freight_value)::{MONEY} AS total_freight_value, sum(price)::DOUBLE / count(price) AS avg_item_price,
       (total_order_value - total_freight_value)::{MONEY} AS gross_profit,
       array_to_string(list_sort(list_distinct(list(seller_id))), ',') AS seller_ids_string,
       nullif(list_sort(list_distinct(list(product_category_name))), []) AS product_categories,
       bool_or(coalesce(seller_state = customer_state, false)) FILTER (shop_sellers.seller_id IS NOT NULL)
           AS customer_seller_location_match
FROM {ORDERS_WITH_CUSTOMERS} JOIN order_items USING (order_id)
     LEFT JOIN shop_products USING (product_id) LEFT JOIN shop_sellers USING (seller_id)
GROUP BY order_id
"""

_AMOUNTS = ", ".join(
    f"coalesce(sum(payment_value) FILTER (payment_type = '{method}'), 0)::{MONEY} AS {method}_amount"
    for method in ("credit_card", "voucher", "boleto", "debit_card")
)

ORDER_PAYMENT_SPLIT_SQL = f"""
SELECT order_id, sum(payment_installments)::BIGINT AS payment_installments_count,
       list_sort(list_distinct(list(payment_type))) AS payment_types,
       sum(payment_value)::{MONEY} AS total_payment_amount, {_AMOUNTS}
FROM order_payments GROUP BY order_id
"""

REVIEW_METRICS = """
    count(*) AS total_reviews, avg(review_score) AS avg_review_score,
    min(review_score) AS min_review_score, max(review_score) AS max_review_score,
    list_sort(list_distinct(list(review_comment_title))) AS review_titles,
    string_agg(review_comment_message, ' ' ORDER BY review_creation_date NULLS LAST, review_id) AS review_messages,
    min(review_creation_date::DATE - order_purchase_timestamp::DATE)::INT AS days_to_review,
    if(avg_review_score >= 4, 'satisfied', if(avg_review_score >= 2.5, 'neutral', 'dissatisfied'))
        AS customer_satisfaction_category
"""

ORDER_REVIEW_METRICS_SQL = f"""
SELECT order_id, {REVIEW_METRICS} FROM {REVIEWS} JOIN shop_orders USING (order_id) GROUP BY order_id
"""

ORDER_HISTORY_SQL = f"""
WITH repeats AS (
    SELECT order_id, max(place) > 1 AS is_repeat_seller_purchase
    FROM (SELECT order_id,
                 rank() OVER (PARTITION BY customer_unique_id, seller_id ORDER BY order_purchase_timestamp) AS place
          FROM {ORDERS_WITH_CUSTOMERS} JOIN order_items USING (order_id))
    GROUP BY order_id
)
SELECT order_id, customer_unique_id, count(*) OVER person AS person_orders,
       rank() OVER (person ORDER BY order_purchase_timestamp) AS order_sequence_number,
       order_sequence_number > 1 AS is_repeat_order, is_repeat_seller_purchase,
       order_value::DOUBLE - (sum(order_value) OVER person)::DOUBLE / count(order_value) OVER person
           AS order_value_vs_customer_avg
FROM {ORDERS_WITH_CUSTOMERS} LEFT JOIN {_ORDER_VALUES} USING (order_id) LEFT JOIN repeats USING (order_id)
WINDOW person AS (PARTITION BY customer_unique_id)
"""

ORDER_STATE_COMPARISON_SQL = f"""
SELECT order_id, customer_state, order_value,
       percent_rank() OVER (state ORDER BY order_value NULLS FIRST) AS state_order_value_percentile,
       {DELIVERY_DAYS} - avg({DELIVERY_DAYS}) OVER state AS delivery_speed_vs_state_avg
FROM {ORDERS_WITH_CUSTOMERS} JOIN {_ORDER_VALUES} USING (order_id)
WINDOW state AS (PARTITION BY customer_state)
"""

# All mart columns except etl_timestamp.
ORDER_SUMMARY_SQL = f"""
SELECT * EXCLUDE (customer_id, person_orders),
       {DELIVERY_DAYS}::INT AS actual_delivery_time_days, {DELAY_DAYS}::INT AS delivery_delay_days,
       {DELAY_DAYS} <= 0 AS is_delivered_on_time,
       if(total_order_value >= 300, 'high', if(total_order_value >= 100, 'medium', 'low')) AS order_value_category,
       coalesce(MAP {{4: 'easter', 11: 'black_friday', 12: 'christmas'}}[month(order_purchase_timestamp)], 'regular')
           AS shopping_season_category
FROM {ORDERS_WITH_CUSTOMERS}
     JOIN ({ORDER_HISTORY_SQL}) USING (order_id, customer_unique_id)
     LEFT JOIN ({ORDER_BASKET_SQL}) USING (order_id)
     LEFT JOIN ({ORDER_PAYMENT_SPLIT_SQL}) USING (order_id)
     LEFT JOIN ({ORDER_REVIEW_METRICS_SQL}) USING (order_id)
     LEFT JOIN (SELECT * EXCLUDE (customer_state, order_value) FROM ({ORDER_STATE_COMPARISON_SQL})) USING (order_id)
"""
