"""Forecasts and delivery risks on the test tables and on small invented rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from emporium import queries
from emporium.plans.demand import category_demand_forecast
from emporium.sources.schemas import ORDER_HEADERS, ORDER_ITEMS, PRODUCTS


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_risk_tells_more_than_the_share_of_late_orders(spark, data_root, folder):
    rows = queries.late_delivery_risk(spark, f"{data_root}/{folder}").collect()
    known = [(min(max(r.late_probability, 1e-6), 1 - 1e-6), r.is_late) for r in rows if r.is_late is not None]
    assert len({r.order_id for r in rows}) == len(rows) and all(0 <= r.late_probability <= 1 for r in rows)
    share = sum(late for _, late in known) / len(known)
    common = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    loss = -sum(math.log(p if late else 1 - p) for p, late in known) / len(known)
    assert loss < 0.9 * common


def test_risk_without_anything_to_learn(spark, data_root):
    rows = queries.late_delivery_risk(spark, f"{data_root}/sf0.001", cutoff="2001-01-01 00:00:00").collect()
    assert rows and all(0 <= r.late_probability <= 1 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, data_root, folder):
    rows = queries.category_demand_forecast(spark, f"{data_root}/{folder}").collect()
    assert all(r.items_forecast >= 0 for r in rows)
    tested = [r for r in rows if r.items_sold is not None]
    assert 2 * len(tested) == len(rows)
    first = min(r.week_start for r in rows)
    raw = queries._raw(spark, f"{data_root}/{folder}")
    sales = queries.demand.weekly_sales(raw.order_headers, raw.order_items, raw.products)
    last = {r.category: r["items"] for r in sales.where(sales.week == first - dt.timedelta(days=7)).collect()}
    error = sum(abs(r.items_sold - r.items_forecast) for r in tested)
    assert error < sum(abs(r.items_sold - last.get(r.category, 0)) for r in tested)


def test_forecast_weeks_of_a_small_table(spark):
    monday = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    weeks = {"a": [0, 1, 2, 3, 4, 5, 5, 7], "b": [7]}  # week 7 is the current one
    orders = [(f"{p}{i}", None, None, monday + dt.timedelta(days=7 * w, hours=i), *[None] * 4) for p in weeks for i, w in enumerate(weeks[p])]
    items = [(o[0], "1", o[0][0], "s", None, 1.0, 1.0) for o in orders]
    products = [("a", "toys", *[None] * 7)]
    got = category_demand_forecast(
        spark.createDataFrame(orders, ORDER_HEADERS), spark.createDataFrame(items, ORDER_ITEMS), spark.createDataFrame(products, PRODUCTS)
    )
    by = {}
    for r in got.orderBy("category", "week_start").collect():
        by.setdefault(r.category, []).append((r.items_sold, r.items_forecast))
    assert by["toys"] == [(1, 1.0), (1, 1.0), (2, 1.0), (0, 1.0)] + [(None, 1.0)] * 4
    assert by["unknown"] == [(0, 0.0)] * 4 + [(None, 0.0)] * 4
    empty = [spark.createDataFrame([], s) for s in (ORDER_HEADERS, ORDER_ITEMS, PRODUCTS)]
    assert category_demand_forecast(*empty).collect() == []
