"""DuckDB reference SQL for RFM segmentation."""

from feira.plans.relations_sql import AS_OF, CUSTOMER_KEY, MONEY, ORDERS_WITH_CUSTOMERS

_TIE_BREAK = CUSTOMER_KEY.replace(",", " NULLS FIRST,") + " NULLS FIRST"

QUINTILES = f"""ntile(5) OVER (ORDER BY recency_days DESC, {_TIE_BREAK})::INT AS recency_score,
                ntile(5) OVER (ORDER BY frequency, {_TIE_BREAK})::INT AS frequency_score,
                ntile(5) OVER (ORDER BY monetary NULLS FIRST, {_TIE_BREAK})::INT AS monetary_score"""

SEGMENTS = """(100 * recency_score + 10 * frequency_score + monetary_score)::VARCHAR AS rfm_score,
              CASE WHEN rfm_score = '555' THEN 'Champions'
                   WHEN rfm_score IN ('554', '545', '455') THEN 'Promising'
                   WHEN recency_score = 5 THEN 'Recent Customers'
                   WHEN rfm_score = '111' THEN 'Lost'
                   WHEN frequency_score = 1 AND monetary_score = 1 THEN 'At Risk'
                   ELSE 'Other'
              END AS customer_segment"""

CUSTOMER_RFM_SEGMENTS_SQL = f"""
SELECT *, {SEGMENTS} FROM (
    SELECT *, {QUINTILES} FROM (
        SELECT {CUSTOMER_KEY}, ({AS_OF} - max(order_purchase_timestamp)::DATE)::INT AS recency_days,
               count(DISTINCT order_id) AS frequency, sum(payment_value)::{MONEY} AS monetary
        FROM {ORDERS_WITH_CUSTOMERS} LEFT JOIN order_payments USING (order_id) GROUP BY ALL))
"""
