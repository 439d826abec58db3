"""Shipping lanes: how far, how dear and how slow the way is from sellers to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.temporal import day_difference
from emporium.operators.geo import distance_km
from emporium.plans.marketplace import build_dim_customers, build_dim_sellers, distinct_orders

CUSTOMER = ("customer_location_latitude", "customer_location_longitude")
SELLER = ("seller_location_latitude", "seller_location_longitude")


def shipped_items(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, geolocations: DataFrame
) -> DataFrame:
    """Items with a known order, customer and seller, their ``distance`` in km and ``days`` to delivery.

    Orders get their customer's place and delivery days before the items join
    them, so the larger table is shuffled once per key.
    """
    days = day_difference("order_delivered_customer_date", "order_purchase_timestamp").alias("days")
    buyers = build_dim_customers(customers, geolocations).select("customer_id", "customer_state", *CUSTOMER)
    placed = distinct_orders(orders).select("order_id", "customer_id", days).join(buyers, "customer_id").drop("customer_id")
    sold = items.select("order_id", "seller_id", "freight_value").join(placed, "order_id")
    shops = build_dim_sellers(sellers, geolocations).select("seller_id", "seller_state", *SELLER)
    return sold.join(shops, "seller_id").withColumn("distance", distance_km(*SELLER, *CUSTOMER))


def shipping_lanes(shipped: DataFrame) -> DataFrame:
    """Items, mean distance, freight and delivery days per seller state and customer state.

    ``shipped`` is the result of ``shipped_items``; means are per item.
    """
    return shipped.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("distance").alias("located_items"),
        F.avg("distance").alias("avg_distance_km"),
        F.avg("freight_value").alias("avg_freight"),
        F.avg("days").alias("avg_days_to_deliver"),
    )
