"""The live report equals the report of the newest orders, whatever way the batches come (invented orders)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from emporium.plans.live_report import LiveOrderReport
from emporium.plans.reports import order_performance_report
from emporium.sources.schemas import CUSTOMERS, ORDER_HEADERS, ORDER_ITEMS
from emporium.sources.tables import Warehouse

START = dt.datetime(2018, 1, 1, 9, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def inputs(spark):
    draw = random.Random(8)
    placed, ended, items = [], [], []
    for i in range(60):
        bought = START + dt.timedelta(days=draw.randrange(60))
        arrives = bought + dt.timedelta(days=draw.randrange(1, 40))
        due = bought + dt.timedelta(days=20)
        placed.append((f"o{i}", f"c{i % 7}", "created", bought, None, None, None, due))
        status, arrived = draw.choice([("delivered", arrives), ("canceled", None), (None, arrives)])
        ended.append((f"o{i}", f"c{i % 7}", status, bought, bought, bought, arrived, due))
        for n in range(i % 4):  # every fourth order has no items
            items.append((f"o{i}", str(n), "p", "s", None if n == 2 else due, 10.1 * n, None if n == 1 else 2.5))
    items += items[:3]
    people = [(f"c{i}", f"b{i}", i, "x" if i % 2 else None, "SP") for i in range(6)]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    first = frame(placed[:40], ORDER_HEADERS), frame([r for r in items if int(r[0][1:]) < 40], ORDER_ITEMS)
    second = frame(placed[40:] + ended[:30], ORDER_HEADERS), frame([r for r in items if int(r[0][1:]) >= 40], ORDER_ITEMS)
    whole = frame(ended[:30] + placed[30:], ORDER_HEADERS), frame(items, ORDER_ITEMS)
    return first, second, whole, frame(people, CUSTOMERS)


def rows_of(report):
    return sorted(map(repr, map(tuple, report.collect())))


def expected(inputs):
    (orders, items), customers = inputs[2:]
    return rows_of(order_performance_report(orders, items, customers))


def test_batches_repeated_and_out_of_order(spark, scratch_dir, inputs):
    first, second, _, customers = inputs
    report = LiveOrderReport(Warehouse(spark, "live_repeated", scratch_dir))
    for number, batch in [(1, first), (1, first), (2, second), (1, first), (2, second)]:
        report.load(number, *batch, customers)
    assert rows_of(report.read()) == expected(inputs)
    late = LiveOrderReport(Warehouse(spark, "live_late", scratch_dir))
    late.load(2, *second, customers)
    assert rows_of(late.load(1, *first, customers)) == expected(inputs)


def test_stopped_load_can_be_repeated(spark, scratch_dir, inputs, monkeypatch):
    first, second, _, customers = inputs
    report = LiveOrderReport(Warehouse(spark, "live_stopped", scratch_dir))
    report.load(1, *first, customers)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "upsert", stop)
        with pytest.raises(KeyboardInterrupt):
            report.load(2, *second, customers)
    assert rows_of(report.load(2, *second, customers)) == expected(inputs)
