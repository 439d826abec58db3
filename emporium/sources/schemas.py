"""Declared schemas of the raw inputs, in file column order.

Column names keep the spelling of the source feeds (``lenght``).  CSV files are
bound to these schemas by position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, I, D, F, T = StringType(), IntegerType(), DoubleType(), FloatType(), TimestampType()

ORDER_HEADERS = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", T),
    ("order_approved_at", T),
    ("order_delivered_carrier_date", T),
    ("order_delivered_customer_date", T),
    ("order_estimated_delivery_date", T),
)

ORDER_ITEMS = _schema(
    ("order_id", S),
    ("order_item_id", S),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", T),
    ("price", D),
    ("freight_value", D),
)

ORDER_PAYMENTS = _schema(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", D),
)

ORDER_REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", F),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", T),
    ("review_answer_timestamp", T),
)

CUSTOMERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", I),
    ("customer_city", S),
    ("customer_state", S),
)

SELLERS = _schema(
    ("seller_id", S),
    ("seller_zip_code_prefix", S),
    ("seller_city", S),
    ("seller_state", S),
)

GEOLOCATIONS = _schema(
    ("geolocation_zip_code_prefix", I),
    ("geolocation_lat", D),
    ("geolocation_lng", D),
    ("geolocation_city", S),
    ("geolocation_state", S),
)

PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_lenght", I),
    ("product_description_lenght", I),
    ("product_photos_qty", I),
    ("product_weight_g", I),
    ("product_length_cm", I),
    ("product_height_cm", I),
    ("product_width_cm", I),
)

CATEGORY_NAMES = _schema(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

POSTINGS = _schema(
    ("unique_id", S),
    ("crawl_timestamp", S),
    ("product_url", S),
    ("product_name", S),
    ("product_category_tree", S),
    ("product_id", S),
    ("retail_price", F),
    ("discounted_price", F),
    ("image", S),
    ("is_fk_advantage_product", S),
    ("description", S),
    ("product_rating", S),
    ("overall_rating", S),
    ("brand", S),
    ("product_specifications", S),
)

MARKETING_LEADS = _schema(
    ("mql_id", S),
    ("first_contact_date", T),
    ("origin", S),
)

CLOSED_DEALS = _schema(
    ("mql_id", S),
    ("seller_id", S),
    ("business_segment", S),
    ("business_type", S),
    ("won_date", T),
)

MARKETPLACE_SCHEMAS: dict[str, StructType] = {
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "geolocations": GEOLOCATIONS,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
}

CATALOG_SCHEMAS: dict[str, StructType] = {"postings": POSTINGS}

RAW_SCHEMAS: dict[str, StructType] = {**MARKETPLACE_SCHEMAS, **CATALOG_SCHEMAS}

# Files of the marketing team; they are not part of the warehouse loads.
MARKETING_SCHEMAS: dict[str, StructType] = {"marketing_leads": MARKETING_LEADS, "closed_deals": CLOSED_DEALS}

# Inputs whose free text may hold quoted line breaks; their CSV files are read
# in multi-line mode.
MULTILINE_INPUTS = frozenset({"order_reviews", "postings"})
