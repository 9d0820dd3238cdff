"""Declared schemas of the eight raw marketplace tables.

Keys are text; timestamps are zone-less (``timestamp_ntz``); money is
``decimal(12,2)`` so sums are exact to the cent whatever the row order.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "buyers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _I),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "order_lines": _schema(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    "order_payments": _schema(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
    "products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_length", _I),
        ("product_description_length", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    "sellers": _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _I),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "category_names": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
}

# Table names in load order; also the order of per-table reports.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Tables the order fact and everything derived from it read.
FACT_INPUTS: tuple[str, ...] = (
    "shop_orders",
    "buyers",
    "order_lines",
    "order_payments",
    "order_reviews",
)

# Columns that identify a row; a NULL in any of them sends the row to
# quarantine at ingest.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "buyers": ("customer_id",),
    "order_lines": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_names": ("product_category_name",),
}
