"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules provide a reference implementation of each query in straightforward SQL, not optimized for scale.
The tests run them against the same tables and check that the results match the Spark jobs.
"""

ORDERS_WITH_CUSTOMERS = (
    "(SELECT * FROM shop_orders JOIN shop_customers USING (customer_id))"
)
REVIEWS = "(SELECT DISTINCT * FROM order_reviews)"

DELIVERY_DAYS = "(order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)"
DELAY_DAYS = (
    "(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)"
)
AS_OF = "DATE '2018-09-04'"
MONEY = "DECIMAL(18,2)"

CUSTOMER_KEY = (
    "customer_unique_id, customer_zip_code_prefix, customer_city, customer_state"
)

# Orders with ``who``, a single join key built from the four columns that identify a customer.
CUSTOMER_ORDERS = f"(SELECT *, json_array({CUSTOMER_KEY})::VARCHAR AS who FROM {ORDERS_WITH_CUSTOMERS})"


def build_split_sql(key: str) -> str:
    """Return a SQL expression that assigns ``key`` to the train or test split by hash."""
    return f"if(('0x' || md5('42:' || {key})[:8])::BIGINT % 5 = 0, 'test', 'train')"
