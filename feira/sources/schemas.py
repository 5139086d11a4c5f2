"""Schema definitions for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class TableSchema:
    """A table's column types and required (non-nullable) columns."""

    columns: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


COMMERCE_SCHEMAS = {
    "shop_customers": TableSchema(
        {
            "customer_id": "string",
            "customer_unique_id": "string",
            "customer_zip_code_prefix": "int",
            "customer_city": "string",
            "customer_state": "string",
        },
        required=("customer_id", "customer_unique_id"),
    ),
    "shop_orders": TableSchema(
        {
            "order_id": "string",
            "customer_id": "string",
            "order_status": "string",
            "order_purchase_timestamp": "timestamp_ntz",
            "order_approved_at": "timestamp_ntz",
            "order_delivered_carrier_date": "timestamp_ntz",
            "order_delivered_customer_date": "timestamp_ntz",
            "order_estimated_delivery_date": "timestamp_ntz",
        },
        required=("order_id", "customer_id", "order_purchase_timestamp"),
    ),
    "order_items": TableSchema(
        {
            "order_id": "string",
            "order_item_id": "int",
            "product_id": "string",
            "seller_id": "string",
            "price": MONEY,
            "freight_value": MONEY,
        },
        required=("order_id", "order_item_id", "product_id", "seller_id"),
    ),
    "order_payments": TableSchema(
        {
            "order_id": "string",
            "payment_type": "string",
            "payment_installments": "int",
            "payment_value": MONEY,
        },
        required=("order_id",),
    ),
    "order_reviews": TableSchema(
        {
            "review_id": "string",
            "order_id": "string",
            "review_score": "int",
            "review_comment_title": "string",
            "review_comment_message": "string",
            "review_creation_date": "timestamp_ntz",
        },
        required=("review_id", "order_id"),
    ),
    "shop_products": TableSchema(
        {
            "product_id": "string",
            "product_category_name": "string",
            "product_weight_g": "double",
            "product_length_cm": "double",
            "product_height_cm": "double",
            "product_width_cm": "double",
            "product_photos_qty": "int",
        },
        required=("product_id",),
    ),
    "shop_sellers": TableSchema(
        {
            "seller_id": "string",
            "seller_zip_code_prefix": "int",
            "seller_state": "string",
        },
        required=("seller_id",),
    ),
}

SCHEMAS = {
    **COMMERCE_SCHEMAS,
    "category_names": TableSchema(
        {"product_category_name": "string", "product_category_name_english": "string"},
        required=("product_category_name", "product_category_name_english"),
    ),
    "stop_words": TableSchema({"word": "string"}, required=("word",)),
    "csv_exports": TableSchema(
        {
            "file_id": "bigint",
            "file_name": "string",
            "dataset": "string",
            "exported_at": "timestamp_ntz",
            "content": "string",
        },
        required=("file_id", "file_name", "dataset", "exported_at"),
    ),
    "stored_pages": TableSchema(
        {
            "page_id": "bigint",
            "url": "string",
            "page_kind": "string",
            "fetched_at": "timestamp_ntz",
            "html": "string",
        },
        required=("page_id", "url", "page_kind", "fetched_at"),
    ),
}
