"""Products bought together against plain Python, on invented orders."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from emporium.operators import skew
from emporium.plans.baskets import products_bought_together


def items(spark, lines):
    return spark.createDataFrame(lines, "order_id string, product_id string")


@pytest.mark.parametrize("common_share", [0.0, 0.01, 2.0])
def test_pairs_match_plain_python(spark, monkeypatch, common_share):
    """One product is in every order; all, some or no products count as common ones."""
    monkeypatch.setattr(skew, "COMMON_SHARE", common_share)
    draw = random.Random(9)
    orders = {f"o{i}": {"everywhere", *(f"p{draw.randrange(40)}" for _ in range(draw.randrange(4)))} for i in range(200)}
    lines = [(o, p) for o, products in orders.items() for p in products for _ in range(draw.randint(1, 2))]
    singles, pairs = Counter(), Counter()
    for products in orders.values():
        singles.update(products)
        pairs.update(combinations(sorted(products), 2))
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in products_bought_together(items(spark, lines)).collect()}
    assert set(got) == set(pairs)
    for (a, b), row in got.items():
        n = pairs[a, b]
        assert row == pytest.approx((n, singles[a], singles[b], n * len(orders) / (singles[a] * singles[b])))


def test_no_pairs(spark):
    assert products_bought_together(items(spark, [("o", "p"), ("o", "p"), ("q", "r")])).count() == 0
    assert products_bought_together(items(spark, []).where(F.lit(False))).count() == 0


def test_common_keys_meet_nothing_in_the_shuffle(spark):
    """A product of every order joins by broadcast, whatever the other product is called."""
    rows = spark.createDataFrame([("hot", f"p{i}") for i in range(50)] + [("p1", "hot"), ("none", "p1")], "k string, o string")
    weights = spark.createDataFrame([("hot", 10**9)] + [(f"p{i}", i) for i in range(50)], "value string, weight long")
    got = skew.attach_weight(rows, "k", weights, F.lit(10**9), "w", spread="o").collect()
    assert Counter((r.k, r.w) for r in got) == Counter({("hot", 10**9): 50, ("p1", 1): 1, ("none", None): 1})
