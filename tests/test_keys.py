"""Distributed dense ranks and row ids agree with a brute-force ranking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from emporium.operators import keys
from emporium.operators.keys import attach_rank, dense_rank_by_kind, dense_rank_values, with_row_index


def _values(n=400, seed=3):
    rng = random.Random(seed)
    words = ["", " a", "A", "a", "b", "ß", "é", "zz", "Ω"] + [f"w{rng.randint(0, 150)}" for _ in range(n)]
    out = [rng.choice(words) for _ in range(n)] + [None] * 30
    rng.shuffle(out)
    return out


def _brute(values, descending=False):
    distinct = sorted({v for v in values if v is not None}, key=lambda s: s.encode("utf-8"), reverse=descending)
    has_null = any(v is None for v in values)
    order = ([None] if has_null and not descending else []) + distinct + ([None] if has_null and descending else [])
    return {v: i + 1 for i, v in enumerate(order)}


@pytest.mark.parametrize("descending", [False, True])
def test_dense_rank_matches_brute_force(spark, descending):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    ranked = dense_rank_values(df, "v", descending=descending, partitions=5)
    got = {r.value: r.rank for r in ranked.frame.collect()}
    want = _brute(values, descending)
    assert got == want
    assert ranked.rows == len(want)
    assert ranked.null_rank == want[None]


def test_attach_rank_broadcast_and_shuffle_agree(spark, monkeypatch):
    values = _values()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").repartition(6)
    ranked = dense_rank_values(df, "v")
    small = {r.i: r.r for r in attach_rank(df, "v", ranked, "r").collect()}
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 0)
    large = {r.i: r.r for r in attach_rank(df, "v", ranked, "r").collect()}
    want = _brute(values)
    assert small == large == {i: want[v] for i, v in enumerate(values)}


def test_rank_by_kind_ranks_each_kind_apart(spark):
    rows = [("b", "x"), ("a", "y"), ("a", None), ("b", "a"), ("a", "y"), ("b", None), ("a", "b")]
    ranked = dense_rank_by_kind(spark.createDataFrame(rows, "k string, v string"), "k", "v", partitions=3)
    assert {r.value: r.rank for r in ranked["a"].values.collect()} == {None: 1, "b": 2, "y": 3}
    assert {r.value: r.rank for r in ranked["b"].values.collect()} == {None: 1, "a": 2, "x": 3}
    assert ranked["a"].null_rank == 1 and ranked["b"].rows == 3


def test_rank_of_arrays_orders_prefix_first(spark):
    rows = [([("a", "1")],), ([("a", "1"), ("b", None)],), ([(None, "z")],), (None,), ([("a", "1")],)]
    df = spark.createDataFrame(rows, "p array<struct<key:string,value:string>>")
    got = sorted((r.rank, r.value) for r in dense_rank_values(df, "p").frame.collect())
    assert [r for r, _ in got] == [1, 2, 3, 4]
    assert got[0][1] is None
    assert got[1][1][0].key is None
    assert len(got[2][1]) == 1 and len(got[3][1]) == 2


def test_row_index_is_dense_and_unique(spark):
    df = spark.range(0, 1000, numPartitions=9).withColumn("x", F.col("id") % 13).drop("id")
    indexed, n = with_row_index(df, "rid")
    ids = [r.rid for r in indexed.collect()]
    assert n == 1000 and sorted(ids) == list(range(1000))
    again = sorted(r.rid for r in indexed.collect())
    assert again == list(range(1000))


def test_row_index_with_broadcast_offsets(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_INLINE_OFFSETS", 2)
    df = spark.range(0, 500, numPartitions=7).withColumn("x", F.col("id") % 5).drop("id")
    indexed, n = with_row_index(df, "rid", start=10)
    assert n == 500 and sorted(r.rid for r in indexed.collect()) == list(range(10, 510))
