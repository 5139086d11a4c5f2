"""The legacy reports in plain DuckDB SQL."""

from feira.plans.relations_sql import MONEY
from feira.plans.reports.customers_sql import (
    CUSTOMER_CITY_FLAG_SQL,
    SPEND_SEGMENT,
    TOP_CUSTOMERS_BY_SALES_SQL,
)

_PAYMENTS = "(SELECT * FROM order_payments JOIN shop_orders USING (order_id))"

LEGACY_DELIVERED_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY order_id)::INT AS position,
       * REPLACE ((customer_city IS NOT DISTINCT FROM 'São Paulo')::INT AS is_sp)
FROM ({CUSTOMER_CITY_FLAG_SQL}) QUALIFY position <= 5
"""

LEGACY_YEARLY_REVENUE_SQL = f"""
SELECT 2018 AS purchase_year, sum(payment_value)::{MONEY} AS total_revenue, count(*) AS order_count
FROM {_PAYMENTS} WHERE year(order_purchase_timestamp) = 2018 AND order_purchase_timestamp <= TIMESTAMP '2018-12-01'
"""

LEGACY_TOP_CUSTOMERS_BY_SALES_SQL = TOP_CUSTOMERS_BY_SALES_SQL.replace(
    "count(DISTINCT order_id)", "nullif(count(payment_value), 0)"
)

LEGACY_PAYMENT_METHODS_BY_CATEGORY_SQL = f"""
SELECT product_category_name, payment_type, count(*) AS order_count
FROM {_PAYMENTS} JOIN order_items USING (order_id) JOIN shop_products USING (product_id) GROUP BY ALL
"""

LEGACY_CUSTOMER_SPEND_SEGMENTS_SQL = f"""
SELECT *, {SPEND_SEGMENT} AS customer_segment
FROM (SELECT customer_id, sum(payment_value)::{MONEY} AS total_spent FROM {_PAYMENTS} GROUP BY ALL)
"""

LEGACY_CUSTOMER_ORDER_SPAN_SQL = """
SELECT order_id, spans.*, avg(days_between_orders) OVER () AS avg_days_between_orders
FROM shop_orders JOIN (
    SELECT customer_id, min(order_purchase_timestamp) AS first_order, max(order_purchase_timestamp) AS last_order,
           ((epoch_us(last_order) - epoch_us(first_order)) // 86400000000)::INT AS days_between_orders
    FROM shop_orders GROUP BY customer_id
) AS spans USING (customer_id)
"""
