"""From marketing leads to selling sellers: how channels and kinds of business convert.

Leads and deals that are repeated in the files count once.  Sales are those of
a deal's seller in the order items, whatever their date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import precise_sum, to_money
from emporium.functions.temporal import day_difference, month_start
from emporium.plans.marketplace import distinct_orders

UNKNOWN = "Unknown"
PARTS = 16  # a large seller's orders are dealt into this many parts


def _named(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(UNKNOWN)).alias(col)


def distinct_leads(rows: DataFrame) -> DataFrame:
    """One row per lead; rows that repeat an ``mql_id`` are copies.  Holds for leads and for deals."""
    return rows.dropDuplicates(["mql_id"])


def leads_with_deals(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """All leads with the deal that each was won by, and ``signed``, false for those who left."""
    won = distinct_leads(deals).withColumn("signed", F.lit(True))
    return distinct_leads(leads).join(won, "mql_id", "left").withColumn("signed", F.coalesce("signed", F.lit(False)))


def lead_to_deal_funnel(leads: DataFrame, items: DataFrame) -> DataFrame:
    """Leads, deals, selling sellers and revenue per channel and month of first contact.

    ``leads`` is the result of ``leads_with_deals``.  A missing channel counts
    as 'Unknown'.  Deals are first put together per group and seller, so that
    each seller's sales count once in a group.
    """
    group = (_named("origin"), F.date_format("first_contact_date", "yyyyMM").alias("contact_month"))
    days = F.when(F.col("signed"), day_difference("won_date", "first_contact_date"))
    per_seller = leads.groupBy(*group, "seller_id").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("signed").alias("deals"), F.sum(days).alias("days")
    )
    sales = items.groupBy("seller_id").agg(precise_sum("price").alias("sales"), F.lit(1).alias("sells"))
    found = per_seller.join(sales, "seller_id", "left").groupBy("origin", "contact_month").agg(
        F.sum("leads").alias("leads"),
        F.sum("deals").alias("deals"),
        F.sum("days").alias("days"),
        F.count("sells").alias("selling_sellers"),
        F.sum("sales").alias("sales"),
    )
    return found.select(
        "origin",
        "contact_month",
        "leads",
        "deals",
        (F.col("deals") / F.col("leads")).alias("conversion_rate"),
        F.try_divide("days", "deals").alias("avg_days_to_close"),
        "selling_sellers",
        to_money(F.col("sales")).alias("revenue"),
    )


def deal_funnel_by_business(deals: DataFrame, items: DataFrame) -> DataFrame:
    """Deals, selling sellers, their orders and revenue per business type and per business segment.

    Both groupings come from one pass over the deals and one over the items.  A
    seller's items are added up per order first, and sellers meet their orders
    in ``PARTS`` parts, so that a seller with a large share of all items is
    spread over as many tasks.
    """
    groups = F.array(*[
        F.struct(F.lit(c).alias("grouped_by"), _named(c).alias("group_name")) for c in ("business_type", "business_segment")
    ])
    per_seller = distinct_leads(deals).select("seller_id", F.inline(groups)).groupBy("grouped_by", "group_name", "seller_id")
    per_seller = per_seller.agg(F.count(F.lit(1)).alias("deals"))
    totals = per_seller.groupBy("grouped_by", "group_name").agg(F.sum("deals").alias("deals"))
    part = F.pmod(F.xxhash64("order_id"), F.lit(PARTS)).alias("part")
    per_order = items.groupBy("seller_id", "order_id", part).agg(precise_sum("price").alias("sales"))
    parts = per_seller.drop("deals").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)).cast("array<bigint>")))
    # An order with several sellers of a group counts once in it.
    sold = parts.join(per_order, ["seller_id", "part"]).groupBy("grouped_by", "group_name", "order_id").agg(
        F.sum("sales").alias("sales")
    )
    orders = sold.groupBy("grouped_by", "group_name").agg(F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("sales"))
    selling = per_seller.join(items.select("seller_id").distinct(), "seller_id", "left_semi")
    selling = selling.groupBy("grouped_by", "group_name").agg(F.count(F.lit(1)).alias("selling_sellers"))
    found = totals.join(orders, ["grouped_by", "group_name"], "left").join(selling, ["grouped_by", "group_name"], "left")
    return found.select(
        "grouped_by",
        "group_name",
        "deals",
        F.coalesce("selling_sellers", F.lit(0)).cast("long").alias("selling_sellers"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        to_money(F.col("sales")).alias("revenue"),
    )


def signed_seller_revenue_by_month(leads: DataFrame, deals: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Month by month, leads, deals, closing time, conversion and what all signed sellers have earned so far.

    Every calendar month between the first and the last event has a row.  Leads
    count in the month of first contact, deals in that of signing and sales in
    that of purchase; a seller's sales count before the deal too.  Only monthly
    totals are put in order, so the running totals stay small.
    """
    contacts = distinct_leads(leads).select("mql_id", "first_contact_date")
    won = distinct_leads(deals).join(contacts.withColumn("known", F.lit(True)), "mql_id", "left")
    sold = items.join(deals.select("seller_id").distinct(), "seller_id", "left_semi").select("order_id", "price")
    sold = sold.join(distinct_orders(orders).select("order_id", "order_purchase_timestamp"), "order_id")
    one = F.lit(1)
    parts = [
        contacts.groupBy(month_start("first_contact_date").alias("month")).agg(F.count(one).alias("leads")),
        won.groupBy(month_start("won_date").alias("month")).agg(
            F.count(one).alias("deals"),
            F.count("known").alias("led"),
            F.sum(day_difference("won_date", "first_contact_date")).alias("days"),
        ),
        sold.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
            F.count(one).alias("sales"), precise_sum("price").alias("revenue")
        ),
    ]
    events = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    events = events.where("month IS NOT NULL")
    span = events.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    totals = ("leads", "deals", "led", "days", "sales", "revenue")
    monthly = events.unionByName(calendar, allowMissingColumns=True).groupBy("month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals]
    )
    so_far = Window.orderBy("month")
    return monthly.select(
        F.date_format("month", "yyyyMM").alias("year_month"),
        "leads",
        "deals",
        F.try_divide("days", "led").alias("avg_days_to_close"),
        F.try_divide(F.sum("led").over(so_far), F.sum("leads").over(so_far)).alias("conversion_rate"),
        "sales",
        to_money(F.col("revenue")).alias("revenue"),
        to_money(F.sum("revenue").over(so_far)).alias("accumulated_revenue"),
    )
