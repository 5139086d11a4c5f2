"""DuckDB SQL equivalents of the sales reports."""

from feira.plans.relations_sql import MONEY

ORDER_STATUSES_SQL = "SELECT DISTINCT order_status FROM shop_orders"

ORDER_ITEM_CATEGORIES_SQL = """
SELECT order_id, product_category_name FROM order_items JOIN shop_products USING (product_id)
"""

YEARLY_REVENUE_SQL = f"""
SELECT 2018 AS purchase_year, sum(payment_value)::{MONEY} AS total_revenue, count(DISTINCT order_id) AS order_count
FROM shop_orders JOIN order_payments USING (order_id)
WHERE year(order_purchase_timestamp) = 2018
"""

TOP_SELLERS_SQL = f"""
SELECT seller_id, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id)::INT AS position, total_revenue
FROM (SELECT seller_id, sum(price + freight_value)::{MONEY} AS total_revenue
      FROM order_items JOIN shop_sellers USING (seller_id) GROUP BY ALL)
QUALIFY position <= 10
"""

PAYMENT_METHODS_BY_CATEGORY_SQL = """
SELECT *, rank() OVER (PARTITION BY product_category_name ORDER BY order_count DESC)::INT AS preference_rank
FROM (SELECT product_category_name, payment_type, count(DISTINCT order_id) AS order_count
      FROM shop_orders JOIN order_payments USING (order_id) JOIN order_items USING (order_id)
           JOIN shop_products USING (product_id)
      GROUP BY ALL)
"""
