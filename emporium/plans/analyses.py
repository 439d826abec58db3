"""Business analyses of the marketplace inputs, by purchase time and customer place.

*Geo join*: distinct orders, joined to distinct customers on ``customer_id``
and to one point per zip prefix (the point with the greatest latitude, then
longitude).  Reducing the points first keeps each order once.  The
``fan_out`` sales variant counts each item once per point of its zip (every
geolocation row of the zip weighs in), using per-(zip, state) point counts
as weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import temporal as T
from emporium.functions.geo import state_region
from emporium.functions.money import UNITS, round_units, rounded_ratio, units
from emporium.functions.text import fold_accents
from emporium.operators.geo import ZIP, zip_points
from emporium.operators.measures import count_by, top_k
from emporium.plans.marketplace import distinct_customers, distinct_orders

PURCHASE = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


def geo_orders(orders: DataFrame, customers: DataFrame, geolocations: DataFrame) -> DataFrame:
    """Orders with the state and city of their customer's zip point."""
    points = zip_points(geolocations).select(
        F.col(ZIP).alias("customer_zip_code_prefix"), "geolocation_state", "geolocation_city"
    )
    cust = distinct_customers(customers).select("customer_id", "customer_zip_code_prefix")
    located = cust.join(points, on="customer_zip_code_prefix", how="inner")
    return distinct_orders(orders).join(located, on="customer_id", how="inner")


# -- order counts ----------------------------------------------------------
def orders_by_status(orders: DataFrame) -> DataFrame:
    return count_by(distinct_orders(orders), ["order_status"], "total_orders").orderBy(
        F.col("total_orders").desc(), F.col("order_status").asc_nulls_last()
    )


def orders_with_calendar(orders: DataFrame) -> DataFrame:
    return distinct_orders(orders).withColumns(
        {
            "year": T.year_text(PURCHASE),
            "year_month": T.year_month_text(PURCHASE),
            "day_of_week": T.weekday_name(PURCHASE),
            "time_of_day": T.time_of_day(PURCHASE),
        }
    )


def orders_by_month(orders: DataFrame) -> DataFrame:
    month = T.year_month_text(PURCHASE).alias("year_month")
    return count_by(distinct_orders(orders), [month], "total_orders").orderBy("year_month")


def orders_by_year(orders: DataFrame) -> DataFrame:
    year = T.year_text(PURCHASE).alias("year")
    return count_by(distinct_orders(orders), [year], "total_orders").orderBy("year")


def orders_by_month_region(orders: DataFrame, customers: DataFrame, geolocations: DataFrame) -> DataFrame:
    rows = geo_orders(orders, customers, geolocations)
    keys = [T.year_month_text(PURCHASE).alias("year_month"), state_region("geolocation_state").alias("region")]
    return count_by(rows, keys, "total_orders")


def orders_by_month_state(orders: DataFrame, customers: DataFrame, geolocations: DataFrame) -> DataFrame:
    rows = geo_orders(orders, customers, geolocations)
    keys = [T.year_month_text(PURCHASE).alias("year_month"), F.col("geolocation_state")]
    return count_by(rows, keys, "total_orders")


def orders_by_month_city(orders: DataFrame, customers: DataFrame, geolocations: DataFrame) -> DataFrame:
    rows = geo_orders(orders, customers, geolocations)
    keys = [
        T.year_month_text(PURCHASE).alias("year_month"),
        fold_accents("geolocation_city").alias("geolocation_city"),
    ]
    return count_by(rows, keys, "total_orders")


def cities_with_most_orders(orders: DataFrame, customers: DataFrame, geolocations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities of the customers' zip points with the most orders; accents don't tell cities apart."""
    city = fold_accents("geolocation_city").alias("geolocation_city")
    counts = count_by(geo_orders(orders, customers, geolocations), [city], "total_orders")
    return top_k(counts, "total_orders", k, highest=True, tie_key="geolocation_city")


def orders_by_weekday_time_of_day(orders: DataFrame) -> DataFrame:
    """Orders per purchase weekday and time-of-day bucket."""
    keys = [
        T.weekday_name(PURCHASE).alias("day_of_week"),
        F.dayofweek(PURCHASE).alias("day_number"),
        T.time_of_day(PURCHASE).alias("time_of_day"),
    ]
    return count_by(distinct_orders(orders), keys, "total_orders")


def orders_with_many_sellers(items: DataFrame, min_sellers: int = 4) -> DataFrame:
    """Orders whose item rows come from at least ``min_sellers`` distinct sellers."""
    return items.groupBy("order_id").agg(
        F.count_distinct("seller_id").alias("sellers"), F.count(F.lit(1)).alias("items")
    ).where(F.col("sellers") >= min_sellers)


def undelivered_orders(orders: DataFrame) -> DataFrame:
    # Repeated order rows are copies, so filtering before de-duplication is exact
    # and keeps the de-duplication shuffle to the matching orders.
    return distinct_orders(orders.where(F.col(DELIVERED).isNull()))


def customer_regions(customers: DataFrame) -> DataFrame:
    return distinct_customers(customers).select(
        "customer_id",
        "customer_state",
        state_region("customer_state").alias("region"),
        fold_accents("customer_city").alias("customer_city_folded"),
    )


# -- sales and freight -------------------------------------------------------
def _sold(orders: DataFrame, items: DataFrame) -> DataFrame:
    return distinct_orders(orders).select("order_id", PURCHASE).join(
        items.select("order_id", "price"), on="order_id", how="inner"
    )


def sales_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    return _sold(orders, items).groupBy(T.year_month_text(PURCHASE).alias("year_month")).agg(
        round_units(F.sum(units("price"))).alias("total_amount_sold")
    )


def sales_by_year(orders: DataFrame, items: DataFrame) -> DataFrame:
    return _sold(orders, items).groupBy(T.year_text(PURCHASE).alias("year")).agg(
        round_units(F.sum(units("price"))).alias("total_amount_sold")
    )


def _geo_items(orders, items, customers, geolocations) -> DataFrame:
    located = geo_orders(orders, customers, geolocations).select("order_id", "geolocation_state")
    return items.select("order_id", "price", "freight_value").join(located, on="order_id", how="inner")


def _fanned_items(orders, items, customers, geolocations) -> DataFrame:
    """Items with ``weight``: how many geolocation rows of each state share their zip.

    Counting the points per (zip, state) first gives the same sums as joining
    every point, without emitting one row per (item, point) pair.
    """
    points = geolocations.groupBy(F.col(ZIP).alias("customer_zip_code_prefix"), "geolocation_state").agg(
        F.count(F.lit(1)).alias("weight")
    )
    cust = distinct_customers(customers).select("customer_id", "customer_zip_code_prefix")
    located = cust.join(points, on="customer_zip_code_prefix", how="inner")
    orders_located = distinct_orders(orders).select("order_id", "customer_id").join(located, on="customer_id")
    return items.select("order_id", "price").join(orders_located, on="order_id", how="inner")


def sales_by_state(orders, items, customers, geolocations, *, fan_out: bool = False) -> DataFrame:
    """Sum and mean item price per state of the customer's zip point.

    With ``fan_out`` every geolocation row of the zip counts, so an item is
    counted once per point of its zip.
    """
    if fan_out:
        rows = _fanned_items(orders, items, customers, geolocations)
        total = F.sum(units("price") * F.col("weight"))
        n = F.sum("weight")
    else:
        rows = _geo_items(orders, items, customers, geolocations)
        total = F.sum(units("price"))
        n = F.count("price")
    return rows.groupBy(F.col("geolocation_state").alias("state")).agg(
        round_units(total).alias("total_price"),
        rounded_ratio(total, n * UNITS).alias("average_price"),
    )


def freight_average(items: DataFrame) -> DataFrame:
    return items.agg(F.avg("freight_value").alias("average_freight_paid"))


def _freight_by_state(orders, items, customers, geolocations) -> DataFrame:
    rows = _geo_items(orders, items, customers, geolocations)
    # Exact cent total over one division, so the ranking does not depend on summation order.
    mean = F.sum(units("freight_value")).cast("double") / (F.count("freight_value") * UNITS).cast("double")
    return rows.groupBy("geolocation_state").agg(mean.alias("average_freight_paid"))


def freight_highest_states(orders, items, customers, geolocations, k: int = 5) -> DataFrame:
    return top_k(_freight_by_state(orders, items, customers, geolocations), "average_freight_paid", k,
                 highest=True, tie_key="geolocation_state")


def freight_lowest_states(orders, items, customers, geolocations, k: int = 5) -> DataFrame:
    return top_k(_freight_by_state(orders, items, customers, geolocations), "average_freight_paid", k,
                 highest=False, tie_key="geolocation_state")


# -- delivery time and delay -------------------------------------------------
def delivery_time_average(orders: DataFrame) -> DataFrame:
    days = T.day_difference(DELIVERED, PURCHASE)
    delivered = distinct_orders(orders.where(F.col(DELIVERED).isNotNull()))
    return delivered.agg(F.avg(days).cast("double").alias("avg_time_to_deliver"))


def _delivery_by_state(orders, customers, geolocations) -> DataFrame:
    days = T.day_difference(DELIVERED, PURCHASE)
    rows = geo_orders(orders.where(F.col(DELIVERED).isNotNull()), customers, geolocations)
    return rows.groupBy("geolocation_state").agg(
        rounded_ratio(F.sum(days), F.count(days)).alias("avg_time_to_deliver")
    ).where(F.col("avg_time_to_deliver").isNotNull())


def delivery_fastest_states(orders, customers, geolocations, k: int = 5) -> DataFrame:
    return top_k(_delivery_by_state(orders, customers, geolocations), "avg_time_to_deliver", k,
                 highest=False, tie_key="geolocation_state")


def delivery_slowest_states(orders, customers, geolocations, k: int = 5) -> DataFrame:
    return top_k(_delivery_by_state(orders, customers, geolocations), "avg_time_to_deliver", k,
                 highest=True, tie_key="geolocation_state")


def _delay() -> F.Column:
    return T.day_difference(DELIVERED, ESTIMATED)


def delay_average(orders: DataFrame) -> DataFrame:
    late = distinct_orders(orders.where(_delay() > 0)).withColumn("_delay", _delay())
    return late.agg(F.avg("_delay").cast("double").alias("avg_days_delay"))


def _delay_by_state(orders, customers, geolocations) -> DataFrame:
    late = geo_orders(orders.where(_delay() > 0), customers, geolocations).withColumn("_delay", _delay())
    return late.groupBy("geolocation_state").agg(
        rounded_ratio(F.sum("_delay"), F.count("_delay")).alias("avg_days_delay")
    )


def delay_highest_states(orders, customers, geolocations, k: int = 5) -> DataFrame:
    return top_k(_delay_by_state(orders, customers, geolocations), "avg_days_delay", k,
                 highest=True, tie_key="geolocation_state")


def delay_lowest_states(orders, customers, geolocations, k: int = 5) -> DataFrame:
    return top_k(_delay_by_state(orders, customers, geolocations), "avg_days_delay", k,
                 highest=False, tie_key="geolocation_state")


# -- payments and items ------------------------------------------------------
def payments_by_type(payments: DataFrame) -> DataFrame:
    return count_by(payments, ["payment_type"], "total_orders").orderBy(
        F.col("total_orders").desc(), F.col("payment_type").asc_nulls_last()
    )


def payments_by_installments(payments: DataFrame) -> DataFrame:
    return count_by(payments, ["payment_installments"], "total_orders").orderBy(
        F.col("total_orders").desc(), F.col("payment_installments").asc_nulls_last()
    )


def payments_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    rows = distinct_orders(orders).select("order_id", PURCHASE).join(
        payments.select("order_id", "payment_value"), on="order_id", how="inner"
    )
    return rows.groupBy(T.year_month_text(PURCHASE).alias("year_month")).agg(
        round_units(F.sum(units("payment_value"))).alias("total_payment")
    ).orderBy(F.col("year_month").desc())


def payments_by_type_and_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows and their exact total per payment type and purchase month."""
    rows = distinct_orders(orders).select("order_id", PURCHASE).join(
        payments.select("order_id", "payment_type", "payment_value"), on="order_id", how="inner"
    )
    return rows.groupBy(T.year_month_text(PURCHASE).alias("year_month"), "payment_type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        round_units(F.sum(units("payment_value"))).alias("total_payment"),
    )


def seller_delivery_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: item rows, exact sales, mean delivery days and the share of late deliveries.

    Items join their distinct order; days are calendar days from purchase to
    customer delivery, and an item is late when delivery falls on a later day
    than the estimate.  Means and shares count delivered items only, rounded
    half up to 2 decimals (the share in percent).
    """
    order_side = distinct_orders(orders).select("order_id", PURCHASE, DELIVERED, ESTIMATED)
    rows = items.select("order_id", "seller_id", "price").join(order_side, on="order_id", how="inner")
    days = T.day_difference(DELIVERED, PURCHASE)
    late = F.when(F.col(DELIVERED).isNotNull(), (_delay() > 0).cast("long"))
    grouped = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(units("price")).alias("_price"),
        F.sum(days).alias("_days"),
        F.count(days).alias("_delivered"),
        F.sum(late).alias("_late"),
    )
    return grouped.select(
        "seller_id",
        "items",
        round_units(F.col("_price")).alias("total_price"),
        rounded_ratio(F.col("_days"), F.col("_delivered")).alias("avg_days_to_deliver"),
        rounded_ratio(F.col("_late") * 100, F.col("_delivered")).alias("late_share_pct"),
    )


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review rows and mean score per delivery-delay bucket of the reviewed order.

    Delay is calendar days from the estimated to the delivered date; buckets
    are early (< 0), on time (0), 1-3, 4-7 and 8+ days late.  Undelivered
    orders are left out.  The mean covers non-NULL scores, rounded half up to
    2 decimals.
    """
    delivered = distinct_orders(orders.where(F.col(DELIVERED).isNotNull())).select(
        "order_id", _delay().alias("_delay")
    )
    rows = reviews.select("order_id", "review_score").join(delivered, on="order_id", how="inner")
    d = F.col("_delay")
    bucket = (
        F.when(d < 0, F.lit("early"))
        .when(d == 0, F.lit("on time"))
        .when(d <= 3, F.lit("1-3 days late"))
        .when(d <= 7, F.lit("4-7 days late"))
        .otherwise(F.lit("8+ days late"))
    )
    return rows.groupBy(bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("reviews"),
        rounded_ratio(F.sum(units("review_score")), F.count("review_score") * UNITS).alias("avg_review_score"),
    )


def split_payment_orders(payments: DataFrame, min_rows: int = 3) -> DataFrame:
    return count_by(payments, ["order_id"], "cnt").where(F.col("cnt") >= min_rows)


def items_per_order(items: DataFrame) -> DataFrame:
    return count_by(items, ["order_id"], "total_orders").orderBy(
        F.col("total_orders").desc(), F.col("order_id").asc_nulls_last()
    )


def order_lookup(orders: DataFrame, items: DataFrame, payments: DataFrame, order_id: str) -> DataFrame:
    """One order's header, item and payment rows; the id is matched exactly."""
    key = F.col("order_id") == F.lit(order_id)
    header = orders.where(key).select(
        F.lit("header").alias("source"), "order_id", F.lit(None).cast("string").alias("line"),
        F.lit(None).cast("double").alias("amount"), F.col("order_status").alias("status"),
    )
    item = items.where(key).select(
        F.lit("item").alias("source"), "order_id", F.col("order_item_id").alias("line"),
        F.col("price").alias("amount"), F.lit(None).cast("string").alias("status"),
    )
    payment = payments.where(key).select(
        F.lit("payment").alias("source"), "order_id", F.col("payment_sequential").cast("string").alias("line"),
        F.col("payment_value").alias("amount"), F.lit(None).cast("string").alias("status"),
    )
    return header.unionByName(item).unionByName(payment)
