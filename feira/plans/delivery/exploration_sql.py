"""DuckDB SQL for the exploratory delivery analyses."""

from feira.plans.delivery.features_sql import DELIVERED_UNITS, DELIVERY_FEATURES_SQL

DELIVERY_DELAY_DISTRIBUTION_SQL = f"""
SELECT is_delayed, count(*) AS item_count, count(*) / sum(count(*)) OVER () AS share
FROM ({DELIVERY_FEATURES_SQL}) GROUP BY is_delayed
"""

DELIVERY_CORRELATION_MATRIX_SQL = f"""
WITH wide AS (
    SELECT row_number() OVER () AS unit,
           COLUMNS(* EXCLUDE (order_id, customer_state, product_category_name, purchase_hour, purchase_day,
                              purchase_month, purchase_year, purchase_dayofweek))::DOUBLE
    FROM ({DELIVERY_FEATURES_SQL})
         NATURAL JOIN (SELECT order_id, order_item_id, COLUMNS('_cm$|_qty$|_prefix$') FROM {DELIVERED_UNITS})
), tall AS MATERIALIZED (
    SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (unit))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pair_rows,
       if(count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1,
          corr(a.value, b.value), NULL) AS correlation
FROM tall AS a JOIN tall AS b USING (unit) GROUP BY ALL
"""

DELIVERY_TOP_CORRELATIONS_SQL = f"""
SELECT feature_a AS feature, correlation, row_number() OVER (ORDER BY correlation DESC, feature_a)::INT AS signed_rank,
       row_number() OVER (ORDER BY abs(correlation) DESC, feature_a)::INT AS absolute_rank
FROM ({DELIVERY_CORRELATION_MATRIX_SQL}) WHERE feature_b = 'actual_delivery_time' AND correlation IS NOT NULL
QUALIFY signed_rank <= 15 OR absolute_rank <= 10
"""

SLOWEST_STATES_AND_CATEGORIES_SQL = f"""
SELECT feature, feature_value,
       row_number() OVER (PARTITION BY feature ORDER BY avg_delivery_days DESC, feature_value)::INT AS position,
       avg_delivery_days, item_count, percentage
FROM (SELECT feature, feature_value, avg(actual_delivery_time) AS avg_delivery_days, count(*) AS item_count,
             100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) AS percentage
      FROM ({DELIVERY_FEATURES_SQL}) UNPIVOT (feature_value FOR feature IN (customer_state, product_category_name))
      GROUP BY feature, feature_value)
WHERE item_count > 100 QUALIFY position <= 15
"""
