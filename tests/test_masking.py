"""Masked copies on invented customers: joins survive, and no kept address is shared by fewer than five buyers."""

from __future__ import annotations

import hashlib
import hmac
import random
from types import SimpleNamespace

import pytest

from emporium.plans.masking import coarsen_addresses, pseudonyms, store_masked_copies
from emporium.sources.schemas import CUSTOMERS, ORDER_HEADERS, ORDER_REVIEWS
from emporium.sources.tables import Warehouse

SECRET = b"made up for this test only"


def plain_coarsened(people):
    """The rule step by step: whole address, then city and state, then state."""
    rest, found = list(people), []
    for lost in range(3):
        buyers = {}
        for p in rest:
            buyers.setdefault(p[2 + lost :], set()).add(p[1])
        found += [(*p[:2], *[None] * lost, *p[2 + lost :]) for p in rest if len(buyers[p[2 + lost :]]) >= 5]
        rest = [p for p in rest if len(buyers[p[2 + lost :]]) < 5]
    return sorted(found + [(*p[:2], None, None, None) for p in rest], key=repr)


def people():
    draw = random.Random(3)
    places = [(z, c, s) for s in ("SP", "RJ", None) for c in ("a", "A", "", None) for z in (1, 2, 3, None)]
    weights = [1 + 20 * (i % 7 == 0) for i in range(len(places))]
    return [(f"c{i}", f"b{draw.randrange(90)}", *draw.choices(places, weights)[0]) for i in range(220)]


def test_addresses_are_kept_as_far_as_five_buyers_share_them(spark):
    rows = people()
    got = coarsen_addresses(spark.createDataFrame(rows, CUSTOMERS)).collect()
    assert sorted(map(tuple, got), key=repr) == plain_coarsened(rows)
    assert coarsen_addresses(spark.createDataFrame([], CUSTOMERS)).collect() == []


def test_pseudonyms_are_keyed_hashes(spark):
    ids = spark.createDataFrame([("a",), ("é",), ("",), (None,)], "id string")
    masked = ids.select("id", pseudonyms(SECRET)("id").alias("p"))
    expected = {i: hmac.new(SECRET, i.encode(), hashlib.sha256).hexdigest() for i in ("a", "é", "")}
    assert {r.id: r.p for r in masked.collect()} == expected | {None: None}
    assert SECRET.decode() not in masked._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonyms(b"short")


def test_copies_join_as_the_originals_do(spark, scratch_dir):
    rows = people()
    orders = [(f"o{i}", f"c{i % 230}", "created", None, None, None, None, None) for i in range(300)]
    reviews = [(f"r{i}", f"o{i}", 5.0, "title", "text", None, None) for i in range(0, 400, 3)]
    raw = SimpleNamespace(
        customers=spark.createDataFrame(rows + rows[:5], CUSTOMERS),
        order_headers=spark.createDataFrame(orders + orders[:2], ORDER_HEADERS),
        order_reviews=spark.createDataFrame(reviews, ORDER_REVIEWS),
    )
    warehouse = Warehouse(spark, "masked_test", scratch_dir)
    customers = store_masked_copies(raw, warehouse, SECRET)
    masked = {t: warehouse.read(t) for t in ("order_headers", "order_reviews")}
    assert customers.count() == len(rows) and masked["order_headers"].count() == len(orders) + 2
    assert customers.select("customer_unique_id").distinct().count() == len({p[1] for p in rows})

    def joined(people, orders, reviews):
        return people.join(orders, "customer_id").count(), orders.join(reviews, "order_id").count()

    originals = joined(raw.customers.distinct(), raw.order_headers, raw.order_reviews)
    assert joined(customers, masked["order_headers"], masked["order_reviews"]) == originals
    texts = masked["order_reviews"].select("review_comment_title", "review_comment_message").distinct().collect()
    assert [tuple(r) for r in texts] == [(None, None)]
