"""Marketplace dimensions, facts and reports on small invented rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from emporium.plans import reports
from emporium.plans.marketplace import MarketplaceStar, build_dim_customers, build_dim_sellers
from emporium.sources.schemas import (
    CUSTOMERS, GEOLOCATIONS, ORDER_HEADERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, SELLERS,
)

D = dt.datetime


def _geo(spark):
    rows = [
        (1001, -23.5, -46.6, "são paulo", "SP"),
        (1001, -23.4, -46.9, "sao paulo", "SP"),
        (1001, -23.4, -46.7, "sao paulo", "SP"),
        (2002, -22.9, -43.2, "rio de janeiro", "RJ"),
    ]
    return spark.createDataFrame(rows, GEOLOCATIONS)


def test_dim_customers_one_point_per_zip_and_no_fan_out(spark):
    customers = spark.createDataFrame(
        [("c1", "u1", 1001, "sao paulo", "SP"), ("c1", "u1", 1001, "sao paulo", "SP"),
         ("c2", "u2", 3003, "x", "MG"), ("c3", "u3", None, "y", "MG")],
        CUSTOMERS,
    )
    got = {r.customer_id: r for r in build_dim_customers(customers, _geo(spark)).collect()}
    assert len(got) == 3
    assert (got["c1"].customer_location_latitude, got["c1"].customer_location_longitude) == (-23.4, -46.7)
    assert got["c2"].customer_location_latitude is None and got["c3"].customer_location_longitude is None


def test_dim_sellers_reads_zip_text(spark):
    sellers = spark.createDataFrame(
        [("s1", "01001", "a", "SP"), ("s2", " 2002 ", "b", "RJ"), ("s3", "0100-1", "c", "SP"), ("s4", None, "d", "SP")],
        SELLERS,
    )
    got = {r.seller_id: r for r in build_dim_sellers(sellers, _geo(spark)).collect()}
    assert got["s1"].seller_zip_code_prefix == "01001" and got["s1"].seller_location_latitude == -23.4
    assert got["s2"].seller_location_latitude == -22.9
    assert got["s3"].seller_location_latitude is None and got["s4"].seller_location_latitude is None


def _orders(spark):
    rows = [
        ("o1", "c1", "delivered", D(2017, 10, 12, 9, 1, 9), D(2017, 10, 12, 10), D(2017, 10, 14), D(2017, 10, 20, 15),
         D(2017, 10, 18)),
        ("o1", "c1", "delivered", D(2017, 10, 12, 9, 1, 9), D(2017, 10, 12, 10), D(2017, 10, 14), D(2017, 10, 20, 15),
         D(2017, 10, 18)),
        ("o2", "c1", "shipped", D(2017, 10, 12, 9, 1, 9, 500000), None, D(2017, 10, 13), None, D(2017, 10, 30)),
        ("o3", "c2", "invoiced", D(2018, 1, 1, 0, 0, 30), None, None, None, D(2018, 1, 20)),
        ("o4", "c2", None, D(2018, 1, 2), None, None, None, D(2018, 1, 20)),
    ]
    return spark.createDataFrame(rows, ORDER_HEADERS)


def _items(spark):
    rows = [
        ("o1", "1", "p1", "s1", D(2017, 10, 15), 10.10, 1.05),
        ("o1", "1", "p1", "s1", D(2017, 10, 15), 10.10, 1.05),
        ("o1", "2", "p2", "s1", None, 5.00, 0.0),
        ("o2", "1", "p1", "s2", D(2017, 10, 16), 7.25, 2.00),
        ("o9", "1", "p1", "s2", D(2017, 10, 16), 99.0, 9.0),
        ("o4", "1", "p3", "s2", D(2018, 1, 3), 1.0, 1.0),
    ]
    return spark.createDataFrame(rows, ORDER_ITEMS)


def _reviews(spark):
    rows = [
        ("r1", "o1", 5.0, "", "ótimo\nproduto", D(2017, 10, 21), D(2017, 10, 22, 3)),
        ("r1", "o2", 4.0, None, "", D(2017, 10, 21), None),
        ("r2", "o3", None, None, None, D(2018, 1, 5), D(2018, 1, 6)),
    ]
    return spark.createDataFrame(rows, ORDER_REVIEWS)


def _star(spark):
    payments = spark.createDataFrame(
        [("o1", 1, "credit_card", 2, 20.20), ("o2", 1, "voucher", 1, 5.0), ("o2", 2, "voucher", 1, 2.25),
         ("o2", 2, "voucher", 1, 2.25), ("o8", 1, "boleto", 1, 3.0)],
        ORDER_PAYMENTS,
    )
    return MarketplaceStar(orders=_orders(spark), items=_items(spark), payments=payments, reviews=_reviews(spark))


def test_status_ids_descend_by_name_null_last(spark):
    got = {r.order_status: r.order_status_id for r in _star(spark).dim_order_status().collect()}
    assert got == {"shipped": 1, "invoiced": 2, "delivered": 3, None: 4}


def test_dim_date_seconds_null_first(spark):
    dim = _star(spark).dim_date()
    rows = dim.orderBy("date_id").collect()
    assert rows[0].timestamp is None and rows[0].date_id == 1 and rows[0].week_day_type == "weekday"
    assert rows[0].time_of_day is None and rows[0].year is None
    seconds = [r.timestamp for r in rows[1:]]
    assert seconds == sorted(seconds) and len(seconds) == len(set(seconds))
    first = rows[1]
    assert first.timestamp == D(2017, 10, 12, 9, 1, 9)  # two instants in one second share a row
    assert (first.quarter_name, first.month_name, first.year_month, first.year_week) == ("Q4", "Oct", 201710, 201741)
    assert (first.week_start, first.week_day_name, first.timezone, first.time_of_day) == (
        dt.date(2017, 10, 9), "Thu", "UTC", "Morning")
    assert first.unix_timestamp == int(D(2017, 10, 12, 9, 1, 9, tzinfo=dt.timezone.utc).timestamp())


def test_fact_grains_and_keys(spark):
    star = _star(spark)
    facts = star.fact_orders().collect()
    # o1's repeated item stays twice; NULL shipping limit, orphan o9 and NULL-status o4 drop.
    assert sorted((r.order_id, r.order_item_id) for r in facts) == [("o1", "1"), ("o1", "1"), ("o2", "1")]
    ids = {r.timestamp: r.date_id for r in star.dim_date().collect()}
    o2 = [r for r in facts if r.order_id == "o2"][0]
    assert o2.order_purchase_timestamp_id == ids[D(2017, 10, 12, 9, 1, 9)]
    assert o2.order_approved_at_id is None and o2.order_delivered_customer_date_id is None
    payments = star.fact_payments().collect()
    assert sorted((r.order_id, r.payment_sequential) for r in payments) == [("o1", 1), ("o2", 1), ("o2", 2), ("o2", 2)]
    reviews = star.fact_reviews().collect()
    assert sorted((r.review_id, r.order_id) for r in reviews) == [("r1", "o1"), ("r2", "o3")]
    reviews = sorted(reviews, key=lambda r: r.review_id)
    assert reviews[0].review_comment_message == "ótimo\nproduto" and reviews[0].review_comment_title == ""


def test_report_totals_reconcile_with_fact(spark):
    customers = spark.createDataFrame(
        [("c1", "u1", 1001, "sao paulo", "SP"), ("c2", "u2", 2002, "rio", "RJ")], CUSTOMERS
    )
    star = _star(spark)
    report = reports.order_performance_report(_orders(spark), _items(spark), customers)
    fact_total = star.fact_orders().agg(F.sum("price")).first()[0]
    assert abs(report.agg(F.sum("total_amount")).first()[0] - fact_total) < 1e-9
    delivered = [r for r in report.collect() if r.year == 2017]
    assert len(delivered) == 1
    r = delivered[0]
    assert (r.total_orders, r.total_amount, r.avg_freight) == (1, 20.2, 1.05)
    assert (r.avg_days_delivery_delay, r.avg_days_to_deliver, r.time_of_day) == (2.0, 8.0, "Afternoon")
    undelivered = [r for r in report.collect() if r.year is None]
    assert undelivered[0].avg_days_to_deliver is None and undelivered[0].total_orders == 1


def test_fact_ids_do_not_depend_on_lookup_strategy(spark, sf001, monkeypatch):
    from emporium import queries
    from emporium.operators import keys

    def facts():
        return [
            sorted((tuple(r) for r in q(spark, sf001).collect()), key=repr)
            for q in (queries.fact_orders, queries.fact_payments, queries.fact_reviews)
        ]

    baseline = facts()
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 0)
    assert facts() == baseline
