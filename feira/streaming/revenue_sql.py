"""DuckDB reference SQL for the revenue stream's output after all input is processed."""

from feira.plans.relations_sql import MONEY

DAILY_REVENUE_SQL = f"""
SELECT order_purchase_timestamp::DATE AS purchase_date, count(DISTINCT order_id) AS order_count,
       sum(payment_value)::{MONEY} AS total_revenue
FROM shop_orders JOIN order_payments USING (order_id) GROUP BY ALL
"""
