"""Marketplace star schema: five dimensions and three facts.

Dimensions: customers and sellers with one coordinate pair per zip, products
with English category names, order statuses, and an instant dimension of every
second seen in orders, items and reviews.  Facts: order items, payments and
reviews, carrying the dimension keys.

Orders are de-duplicated on ``order_id`` (repeated order rows are exact
copies), which also leaves them hash-partitioned on the key every fact joins
on.  Instant ids come from one distributed ranking of all seconds; the five
order roles are attached to the de-duplicated orders once and reused by the
item and payment facts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import temporal as T
from emporium.operators.geo import locate, zip_points, zip_text_to_int
from emporium.operators.keys import RankedValues, attach_rank, attach_ranks, dense_rank_values
from emporium.session import checkpoint_dir

ORDER_ROLES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_ROLES = ("review_creation_date", "review_answer_timestamp")
ITEM_ROLES = ("shipping_limit_date",)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order; repeated order rows are exact copies."""
    return orders.dropDuplicates(["order_id"])


def distinct_customers(customers: DataFrame) -> DataFrame:
    """One row per customer; repeated customer rows are exact copies."""
    return customers.dropDuplicates(["customer_id"])


def build_dim_customers(customers: DataFrame, geolocations: DataFrame) -> DataFrame:
    """Customers with the coordinates of their zip's chosen point (NULL when unknown)."""
    base = distinct_customers(customers)
    located = locate(
        base,
        F.col("customer_zip_code_prefix"),
        zip_points(geolocations),
        "customer_location_latitude",
        "customer_location_longitude",
    )
    return located.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "customer_location_latitude",
        "customer_location_longitude",
    )


def build_dim_sellers(sellers: DataFrame, geolocations: DataFrame) -> DataFrame:
    """Sellers with the coordinates of their zip's chosen point; zip text kept as given."""
    located = locate(
        sellers.distinct(),
        zip_text_to_int("seller_zip_code_prefix"),
        zip_points(geolocations),
        "seller_location_latitude",
        "seller_location_longitude",
    )
    return located.select(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        "seller_location_latitude",
        "seller_location_longitude",
    )


def build_dim_product_category(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with their English category name; size attributes dropped."""
    names = category_names.select("product_category_name", "product_category_name_english")
    return products.select("product_id", "product_category_name").join(
        names, on="product_category_name", how="left"
    ).select("product_id", "product_category_name", "product_category_name_english")


def rank_order_status(orders: DataFrame) -> RankedValues:
    """Statuses numbered 1..n in descending text order, NULL last."""
    return dense_rank_values(orders, "order_status", descending=True)


def status_dimension(ranked: RankedValues) -> DataFrame:
    return ranked.frame.select(
        F.col("value").alias("order_status"), F.col("rank").alias("order_status_id")
    )


def instant_seconds(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every order, item and review instant truncated to the second (one column ``ts``)."""

    def seconds(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
        values = F.array(*[T.to_second(c) for c in cols])
        return df.select(F.explode(values).alias("ts"))

    return (
        seconds(orders, ORDER_ROLES)
        .unionByName(seconds(items, ITEM_ROLES))
        .unionByName(seconds(reviews, REVIEW_ROLES))
    )


def rank_instants(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> RankedValues:
    """Distinct seconds ranked ascending from 1, NULL first."""
    return dense_rank_values(instant_seconds(orders, items, reviews), "ts")


def date_dimension(ranked: RankedValues) -> DataFrame:
    """Calendar attributes of every ranked second."""
    ts = F.col("value")
    return ranked.frame.select(
        ts.alias("timestamp"),
        F.col("rank").alias("date_id"),
        F.year(ts).alias("year"),
        F.unix_seconds(ts).alias("unix_timestamp"),
        F.quarter(ts).alias("quarter"),
        T.quarter_name(ts).alias("quarter_name"),
        F.month(ts).alias("month"),
        T.month_name(ts).alias("month_name"),
        T.year_month(ts).alias("year_month"),
        T.month_start(ts).alias("year_month_start"),
        T.calendar_year_week(ts).alias("year_week"),
        T.sunday_week_start(ts).alias("week_start"),
        T.weekday_name(ts).alias("week_day_name"),
        T.weekday_type(ts).alias("week_day_type"),
        T.zone_name(ts).alias("timezone"),
        T.time_of_day(ts).alias("time_of_day"),
    )


def iso_week_dimension(ranked: RankedValues) -> DataFrame:
    """Instant ids with ISO week-based ``year_week`` and Monday ``week_start``."""
    ts = F.col("value")
    return ranked.frame.select(
        ts.alias("timestamp"),
        F.col("rank").alias("date_id"),
        T.iso_year_week(ts).alias("year_week"),
        T.iso_week_start(ts).alias("week_start"),
    )


def attach_instant_ids(
    df: DataFrame,
    roles: tuple[str, ...],
    instants: RankedValues,
    key: str | list[str] | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``<role>_id`` for each instant column: the id of its second (NULL stays NULL).

    With a unique ``key`` the roles are looked up together (one join of
    narrow rows, taken from ``source`` when given, if the instant ranking is
    too large to broadcast).
    """
    seconds = {f"__emporium_{role}_s": f"{role}_id" for role in roles}
    as_seconds = {tmp: T.to_second(role) for tmp, role in zip(seconds, roles)}
    out = df.withColumns(as_seconds)
    ranked = _non_null(instants)
    if key is not None:
        narrow = source.withColumns(as_seconds) if source is not None else None
        out = attach_ranks(out, key, seconds, ranked, source=narrow)
    else:
        for tmp, name in seconds.items():
            out = attach_rank(out, tmp, ranked, name)
    return out.drop(*seconds)


def _non_null(ranked: RankedValues) -> RankedValues:
    # A NULL instant never resolves to an id in the facts.
    return RankedValues(ranked.frame, ranked.rows, None, ranked.value_bytes)


@dataclass
class MarketplaceStar:
    """Builds the marketplace dimensions and facts from the raw inputs.

    Rankings are computed once per object and shared between the dimensions
    and the facts, so ids in facts always resolve in the dimensions built
    with them.
    """

    orders: DataFrame
    items: DataFrame
    payments: DataFrame | None = None
    reviews: DataFrame | None = None
    customers: DataFrame | None = None
    sellers: DataFrame | None = None
    geolocations: DataFrame | None = None
    products: DataFrame | None = None
    category_names: DataFrame | None = None

    @cached_property
    def status_ranks(self) -> RankedValues:
        return rank_order_status(self.orders)

    @cached_property
    def instant_ranks(self) -> RankedValues:
        return rank_instants(self.orders, self.items, self.reviews)

    # -- dimensions --------------------------------------------------------
    def dim_customers(self) -> DataFrame:
        return build_dim_customers(self.customers, self.geolocations)

    def dim_sellers(self) -> DataFrame:
        return build_dim_sellers(self.sellers, self.geolocations)

    def dim_product_category(self) -> DataFrame:
        return build_dim_product_category(self.products, self.category_names)

    def dim_order_status(self) -> DataFrame:
        return status_dimension(self.status_ranks)

    def dim_date(self) -> DataFrame:
        return date_dimension(self.instant_ranks)

    # -- facts -------------------------------------------------------------
    @cached_property
    def _orders_with_status(self) -> DataFrame:
        return self.orders.where(F.col("order_status").isNotNull())

    @cached_property
    def known_orders(self) -> DataFrame:
        """Distinct orders with a status, and that status's id."""
        base = distinct_orders(self._orders_with_status)
        return attach_rank(base, "order_status", self.status_ranks, "order_status_id")

    @cached_property
    def keyed_orders(self) -> DataFrame:
        """Distinct orders with a status, its id and the five order instant ids.

        The instant ids are attached while the orders are still partitioned
        by ``order_id`` (from de-duplication); the status id, a lookup into a
        handful of values, comes last.
        """
        base = distinct_orders(self._orders_with_status)
        keyed = attach_instant_ids(
            base, ORDER_ROLES, self.instant_ranks, key="order_id", source=self._orders_with_status
        )
        keyed = attach_rank(keyed, "order_status", self.status_ranks, "order_status_id")
        return keyed.select(
            "order_id",
            "customer_id",
            "order_status_id",
            *[f"{r}_id" for r in ORDER_ROLES],
            "order_status",
            *ORDER_ROLES,
        )

    def save_keyed_orders(self) -> None:
        """Save the keyed orders once, for a load that builds several facts and reports from them."""
        checkpoint_dir(self.orders.sparkSession)
        self.keyed_orders = self.known_orders = self.keyed_orders.checkpoint(eager=True)

    def fact_orders(self) -> DataFrame:
        items = self.items.where(F.col("shipping_limit_date").isNotNull())
        joined = items.join(self.keyed_orders.drop(*ORDER_ROLES), on="order_id", how="inner")
        keyed = attach_instant_ids(joined, ITEM_ROLES, self.instant_ranks)
        return keyed.select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "customer_id",
            "order_status_id",
            "shipping_limit_date_id",
            *[f"{r}_id" for r in ORDER_ROLES],
            "price",
            "freight_value",
        )

    def fact_payments(self) -> DataFrame:
        joined = self.payments.join(self.keyed_orders, on="order_id", how="inner")
        return joined.select(
            "order_id",
            "customer_id",
            "order_status_id",
            *[f"{r}_id" for r in ORDER_ROLES],
            "payment_sequential",
            "payment_type",
            "payment_installments",
            "payment_value",
        )

    def fact_reviews(self) -> DataFrame:
        reviews = self.reviews.where(
            F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
        )
        orders = self.known_orders.select("order_id", "customer_id", "order_status_id")
        joined = reviews.join(orders, on="order_id", how="inner")
        # (review_id, order_id) identifies a review row; looking both instants up
        # together keeps the long review texts out of the lookup shuffles.
        keyed = attach_instant_ids(joined, REVIEW_ROLES, self.instant_ranks, key=["review_id", "order_id"])
        return keyed.select(
            "review_id",
            "order_id",
            "customer_id",
            "order_status_id",
            "review_creation_date_id",
            "review_answer_timestamp_id",
            F.col("review_score").cast("double").alias("review_score"),
            "review_comment_title",
            "review_comment_message",
        )
