"""DuckDB SQL for the delivery features."""

from feira.plans.marts.products_sql import PRODUCT_ATTRIBUTES
from feira.plans.relations_sql import ORDERS_WITH_CUSTOMERS

DELIVERED_UNITS = f"""(
SELECT * FROM order_items JOIN {ORDERS_WITH_CUSTOMERS} USING (order_id) JOIN {PRODUCT_ATTRIBUTES} USING (product_id)
              LEFT JOIN shop_sellers USING (seller_id)
WHERE order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL)"""

_days_since_purchase_sql = "(epoch_us({}) - epoch_us(bought)) / 1e6 / 86400".format

DELIVERY_FEATURES_SQL = f"""
SELECT order_id, order_item_id, customer_state, product_category_name, price, freight_value, product_weight_g,
       {_days_since_purchase_sql("order_delivered_customer_date")} AS actual_delivery_time,
       {_days_since_purchase_sql("order_estimated_delivery_date")} AS estimated_delivery_time,
       {_days_since_purchase_sql("order_delivered_carrier_date")} AS time_to_carrier,
       if(actual_delivery_time > estimated_delivery_time, 1, 0) AS is_delayed,
       hour(bought)::INT AS purchase_hour, day(bought)::INT AS purchase_day, month(bought)::INT AS purchase_month,
       year(bought)::INT AS purchase_year, (isodow(bought) - 1)::INT AS purchase_dayofweek,
       (isodow(bought) > 5)::INT AS purchase_weekend,
       abs(customer_zip_code_prefix::BIGINT - seller_zip_code_prefix) AS zip_distance,
       price::DOUBLE / if(product_weight_g = 0, 0.1, product_weight_g) AS price_per_weight,
       product_volume_cm3 AS product_volume
FROM (SELECT *, order_purchase_timestamp AS bought FROM {DELIVERED_UNITS})
"""
