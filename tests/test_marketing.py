"""Funnels and file profiles on a few invented leads and deals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.functions.money import round_units, units
from emporium.plans.marketing import deal_funnel_by_business, lead_to_deal_funnel, leads_with_deals
from emporium.sources.schemas import CLOSED_DEALS, MARKETING_LEADS


def day(n):
    return dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


LEADS = [("l1", day(0), None), ("l1", day(0), None), ("l2", day(3), "Unknown"), ("l3", day(4), "mail"), ("l4", day(40), "mail")]
DEALS = [
    ("l1", "s1", None, "shop", day(2)), ("l1", "s1", None, "shop", day(2)), ("l2", "s1", "toys", "shop", day(2)),
    ("l4", "s2", "toys", None, day(41)), ("gone", "s3", "toys", "shop", day(1)),
]
ITEMS = [("o1", "s1", 0.125), ("o1", "s1", 0.125), ("o1", "s3", 1.0), ("o2", "s1", 0.125), ("o3", "s1", 0.125), ("o4", "other", 9.0)]


def frames(spark):
    items = spark.createDataFrame(ITEMS, "order_id string, seller_id string, price double")
    return spark.createDataFrame(LEADS, MARKETING_LEADS), spark.createDataFrame(DEALS, CLOSED_DEALS), items


def test_funnel_by_channel(spark):
    leads, deals, items = frames(spark)
    stored = leads_with_deals(leads, deals)
    assert {r.mql_id: r.signed for r in stored.collect()} == {"l1": True, "l2": True, "l3": False, "l4": True}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in lead_to_deal_funnel(stored, items).collect()}
    # Both deals of the first group have one seller, whose sales of four eighths count once.
    assert got == {
        ("Unknown", "201801"): (2, 2, 1.0, 0.5, 1, Decimal("0.50")),
        ("mail", "201801"): (1, 0, 0.0, None, 0, Decimal("0.00")),
        ("mail", "201802"): (1, 1, 1.0, 1.0, 0, Decimal("0.00")),
    }


def test_funnel_by_business(spark):
    _, deals, items = frames(spark)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in deal_funnel_by_business(deals, items).collect()}
    assert got == {
        ("business_type", "shop"): (3, 2, 3, Decimal("1.50")),
        ("business_type", "Unknown"): (1, 0, 0, Decimal("0.00")),
        ("business_segment", "Unknown"): (1, 1, 3, Decimal("0.50")),
        ("business_segment", "toys"): (3, 2, 3, Decimal("1.50")),
    }


def test_sums_are_rounded_once(spark):
    """Four items at an eighth cost a half, not four rounded eighths."""
    items = spark.createDataFrame([("o", 0.125)] * 4, "order_id string, price double")
    assert items.agg(round_units(F.sum(units("price"))).alias("total")).first().total == 0.5
