"""The marts' control totals in plain DuckDB SQL, computed from the raw tables instead of the marts."""

from feira.plans.relations_sql import CUSTOMER_ORDERS, MONEY

_FREIGHT = f"SELECT sum(freight_value)::{MONEY} FROM order_items JOIN shop_orders USING (order_id)"

MART_CONTROL_TOTALS_SQL = f"""
SELECT 'order_summary' AS mart, count(*) AS row_count, 48 AS column_count,
       ({_FREIGHT} JOIN shop_customers USING (customer_id)) AS total_freight
FROM {CUSTOMER_ORDERS}
UNION ALL
SELECT 'customer_summary', count(DISTINCT who), 47, ({_FREIGHT} JOIN shop_customers USING (customer_id))
FROM {CUSTOMER_ORDERS}
UNION ALL
SELECT 'product_summary', count(*), 58, ({_FREIGHT} JOIN shop_products USING (product_id))
FROM shop_products
"""
