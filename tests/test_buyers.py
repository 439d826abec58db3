"""Address history and repeat buyers against plain Python, on invented purchases."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from emporium.plans.buyers import AddressHistory, customer_address_history, repeat_buyers_by_month
from emporium.sources.schemas import CUSTOMERS, ORDER_HEADERS
from emporium.sources.tables import Warehouse

START = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def purchases():
    """(buyer, time, customer, address); one buyer has half of them, some share an instant."""
    draw = random.Random(6)
    addresses = [(1, "a", "SP"), (None, "a", "SP"), (None, "A", "SP"), (2, "", "RJ")]
    rows = []
    for i in range(300):
        buyer = "hot" if i % 2 else f"b{draw.randrange(60)}"
        at = START + dt.timedelta(days=draw.randrange(500), microseconds=draw.randrange(2))
        rows.append((buyer, at, f"c{draw.random()}", draw.choice(addresses[: 2 + i % 3])))
    return rows


@pytest.fixture(scope="module")
def tables(spark, purchases):
    orders = [(f"o{c}", c, None, at, None, None, None, None) for _, at, c, _ in purchases]
    people = [(c, buyer, *address) for buyer, _, c, address in purchases]
    orders += orders[:20] + [("lost", "nobody", "created", START, None, None, None, None)]
    return spark.createDataFrame(orders, ORDER_HEADERS), spark.createDataFrame(people + people[:9], CUSTOMERS)


def plain_history(purchases):
    versions = []
    for buyer, rows in itertools.groupby(sorted(purchases, key=lambda r: r[:3]), key=lambda r: r[0]):
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda r: r[3])]
        starts = [run[0][1].replace(tzinfo=None) for run in runs]
        for i, run in enumerate(runs):
            last = i + 1 == len(runs)
            versions.append((buyer, i + 1, *run[0][3], starts[i], None if last else starts[i + 1], last))
    return versions


def rows_of(history):
    """Versions in order, their times as UTC text, so that the machine's zone does not matter."""
    times = {c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") for c in ("valid_from", "valid_to")}
    return [tuple(r) for r in history.withColumns(times).orderBy("customer_unique_id", "version").collect()]


def expected(purchases):
    text = lambda t: t and t.isoformat(" ", "microseconds")
    return [(*v[:5], text(v[5]), text(v[6]), v[7]) for v in sorted(plain_history(purchases), key=lambda v: v[:2])]


def test_history_matches_plain_python(tables, purchases):
    assert rows_of(customer_address_history(*tables)) == expected(purchases)


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_in_any_order_and_repeated_give_the_same_history(spark, scratch_dir, tables, purchases, seed):
    orders, customers = tables
    history = AddressHistory(Warehouse(spark, f"history_{seed}", scratch_dir))
    batches = [orders.where(F.pmod(F.xxhash64("order_id", F.lit(seed)), F.lit(4)) == i) for i in range(4)]
    random.Random(seed).shuffle(batches)
    for batch in [*batches, batches[1], batches[0].limit(0)]:
        stored = history.load(batch, customers)
    assert rows_of(stored) == rows_of(history.read()) == expected(purchases)


def test_late_order_splits_a_version(spark, scratch_dir):
    history = AddressHistory(Warehouse(spark, "late_order", scratch_dir))
    people = spark.createDataFrame([("c1", "b", 1, "x", "SP"), ("c2", "b", 2, "y", "SP"), ("c3", "b", 1, "x", "SP")], CUSTOMERS)

    def order(number):
        at = START + dt.timedelta(days=40 * number)
        return spark.createDataFrame([(f"o{number}", f"c{number}", None, at, None, None, None, None)], ORDER_HEADERS)

    assert [r.version for r in history.load(order(1).union(order(3)), people).collect()] == [1]
    got = history.load(order(2), people).orderBy("version").collect()
    assert [(r.version, r.customer_city, r.is_current) for r in got] == [(1, "x", False), (2, "y", False), (3, "x", True)]
    assert [a.valid_to == b.valid_from for a, b in zip(got, got[1:])] == [True, True]


def test_repeat_buyers_match_plain_python(tables, purchases):
    seen, first, again = set(), {}, {}
    for buyer, at, *_ in sorted(purchases, key=lambda r: r[1]):
        month = f"{at:%Y%m}"
        again.setdefault(month, set())
        if buyer in seen:
            again[month].add(buyer)
        else:
            first[month] = first.get(month, 0) + 1
        seen.add(buyer)
    got = {r.year_month: (r.first_time_buyers, r.repeat_buyers) for r in repeat_buyers_by_month(*tables).collect()}
    assert got == {m: (first.get(m, 0), len(again[m])) for m in again}
    assert sum(n for n, _ in got.values()) == len(seen)
