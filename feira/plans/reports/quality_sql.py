"""DuckDB SQL equivalents of the data quality reports."""

from feira.sources.schemas import COMMERCE_SCHEMAS

_UNKNOWN_ORDER = "order_id NOT IN (SELECT order_id FROM shop_orders)"

_FAILING_ROWS = (
    (
        "order_unknown_customer",
        "shop_orders",
        "customer_id NOT IN (SELECT customer_id FROM shop_customers)",
    ),
    (
        "order_without_items",
        "shop_orders",
        "order_id NOT IN (SELECT order_id FROM order_items)",
    ),
    (
        "order_without_payments",
        "shop_orders",
        "order_id NOT IN (SELECT order_id FROM order_payments)",
    ),
    (
        "delivered_without_date",
        "shop_orders",
        "order_status = 'delivered' AND order_delivered_customer_date IS NULL",
    ),
    (
        "carrier_before_purchase",
        "shop_orders",
        "order_delivered_carrier_date < order_purchase_timestamp",
    ),
    (
        "delivery_before_carrier",
        "shop_orders",
        "order_delivered_customer_date < order_delivered_carrier_date",
    ),
    ("item_unknown_order", "order_items", _UNKNOWN_ORDER),
    (
        "item_unknown_product",
        "order_items",
        "product_id NOT IN (SELECT product_id FROM shop_products)",
    ),
    (
        "item_unknown_seller",
        "order_items",
        "seller_id NOT IN (SELECT seller_id FROM shop_sellers)",
    ),
    ("payment_unknown_order", "order_payments", _UNKNOWN_ORDER),
    ("review_unknown_order", "order_reviews", _UNKNOWN_ORDER),
    (
        "review_repeated",
        "(SELECT row_number() OVER (PARTITION BY review_id, order_id) n FROM order_reviews)",
        "n > 1",
    ),
)

SOURCE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{check_name}' AS check_name, count(*) AS checked_rows, count(*) FILTER ({failure_condition}) AS failed_rows FROM {table}"
    for check_name, table, failure_condition in _FAILING_ROWS
)

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
               count(*) FILTER ({column} IS NULL OR isnan({column if data_type == "double" else 0})) AS missing_rows,
               total_rows - missing_rows AS present_rows, missing_rows / nullif(total_rows, 0) AS missing_share
        FROM {table}"""
    for table, schema in COMMERCE_SCHEMAS.items()
    for column, data_type in schema.columns.items()
)
