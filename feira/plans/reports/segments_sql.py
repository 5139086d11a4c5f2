"""DuckDB SQL equivalent of the segment report."""

from feira.plans.marts.rfm_sql import CUSTOMER_RFM_SEGMENTS_SQL
from feira.plans.relations_sql import CUSTOMER_KEY, CUSTOMER_ORDERS, MONEY

SEGMENT_CATEGORY_REVENUE_SQL = f"""
WITH segments AS (SELECT json_array({CUSTOMER_KEY})::VARCHAR AS who, customer_segment FROM ({CUSTOMER_RFM_SEGMENTS_SQL}))
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY customer_segment), 0)::DOUBLE AS segment_share
FROM (SELECT customer_segment, product_category_name, product_category_name_english AS category_english,
             count(*) AS units, count(DISTINCT customer_unique_id) AS buyers, sum(price)::{MONEY} AS revenue
      FROM {CUSTOMER_ORDERS} JOIN segments USING (who) JOIN order_items USING (order_id)
           JOIN shop_products USING (product_id) LEFT JOIN category_names USING (product_category_name)
      GROUP BY ALL)
"""
