"""Fixed schemas of the nine marketplace tables.

Keys are text, money is ``decimal(10,2)``, coordinates ``decimal(10,6)``,
lifecycle times ``timestamp_ntz`` and the promised delivery day a ``date``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(10, 6)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", T.StringType()),
        ("customer_unique_id", T.StringType()),
        ("customer_zip_code", T.StringType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
    ),
    "sellers": _struct(
        ("seller_id", T.StringType()),
        ("seller_zip_code", T.StringType()),
        ("seller_city", T.StringType()),
        ("seller_state", T.StringType()),
    ),
    "product_categories": _struct(
        ("category_name_portuguese", T.StringType()),
        ("category_name_english", T.StringType()),
    ),
    "products": _struct(
        ("product_id", T.StringType()),
        ("product_category_name", T.StringType()),
        ("product_name_length", T.IntegerType()),
        ("product_description_length", T.IntegerType()),
        ("product_photos_qty", T.IntegerType()),
        ("product_weight_g", MONEY),
        ("product_length_cm", MONEY),
        ("product_height_cm", MONEY),
        ("product_width_cm", MONEY),
    ),
    "purchase_orders": _struct(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_carrier_delivery_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", T.DateType()),
    ),
    "order_items": _struct(
        ("order_id", T.StringType()),
        ("order_item_id", T.IntegerType()),
        ("product_id", T.StringType()),
        ("seller_id", T.StringType()),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _struct(
        ("order_id", T.StringType()),
        ("payment_sequential", T.IntegerType()),
        ("payment_type", T.StringType()),
        ("payment_installments", T.IntegerType()),
        ("payment_value", MONEY),
    ),
    "order_reviews": _struct(
        ("review_id", T.StringType()),
        ("order_id", T.StringType()),
        ("review_score", T.ShortType()),
        ("review_comment_title", T.StringType()),
        ("review_comment_message", T.StringType()),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code", T.StringType()),
        ("geolocation_lat", COORD),
        ("geolocation_lng", COORD),
        ("geolocation_city", T.StringType()),
        ("geolocation_state", T.StringType()),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Export headers that differ from the table columns.
SOURCE_HEADERS: dict[str, dict[str, str]] = {
    "customers": {"customer_zip_code_prefix": "customer_zip_code"},
    "sellers": {"seller_zip_code_prefix": "seller_zip_code"},
    "geolocation": {"geolocation_zip_code_prefix": "geolocation_zip_code"},
    "products": {
        "product_name_lenght": "product_name_length",
        "product_description_lenght": "product_description_length",
    },
    "purchase_orders": {"order_delivered_carrier_date": "order_carrier_delivery_date"},
    "product_categories": {
        "product_category_name": "category_name_portuguese",
        "product_category_name_english": "category_name_english",
    },
}


def source_columns(table: str) -> list[str]:
    """Column names of ``table`` as the source export spells them, in order."""
    inverse = {col: src for src, col in SOURCE_HEADERS.get(table, {}).items()}
    return [inverse.get(f.name, f.name) for f in SCHEMAS[table].fields]
