"""Table sinks and CSV scans: write, read back, merge and replay."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from emporium.sources.csv import read_string_csv, read_typed_csv, write_csv
from emporium.sources.schemas import ORDER_REVIEWS
from emporium.sources.tables import Warehouse


def test_publish_replaces_tables_and_counts_rows(spark, scratch_dir):
    wh = Warehouse(spark, "sink_test", scratch_dir)
    first = {r.table_name: r.row_count for r in wh.publish({"a": spark.range(3), "b": spark.range(5)}).collect()}
    assert first == {"a": 3, "b": 5}
    again = {r.table_name: r.row_count for r in wh.publish({"a": spark.range(4)}).collect()}
    assert again == {"a": 4} and wh.read("b").count() == 5


def test_upsert_merges_replays_and_moves_partitions(spark, scratch_dir):
    wh = Warehouse(spark, "upsert_test", scratch_dir)
    base = spark.createDataFrame([("k1", "open", 1), ("k2", "open", 2), ("k3", "done", 3)], "k string, s string, v int")
    batch = spark.createDataFrame([("k2", "done", 20), ("k4", "open", 40)], "k string, s string, v int")
    wh.upsert("t", base, ["k"], ["s"])
    assert sorted(r.partition for r in spark.sql("SHOW PARTITIONS upsert_test.t").collect()) == ["s=done", "s=open"]
    once = sorted(tuple(r) for r in wh.upsert("t", batch, ["k"], ["s"]).select("k", "s", "v").collect())
    twice = sorted(tuple(r) for r in wh.upsert("t", batch, ["k"], ["s"]).select("k", "s", "v").collect())
    assert once == twice == [("k1", "open", 1), ("k2", "done", 20), ("k3", "done", 3), ("k4", "open", 40)]
    repeated = spark.createDataFrame([("k5", "open", 1), ("k5", "done", 2)], "k string, s string, v int")
    with pytest.raises(ValueError):
        wh.upsert("t", repeated, ["k"], ["s"])


def test_typed_csv_keeps_quoted_newlines_and_nulls_bad_fields(spark, scratch_dir):
    path = f"{scratch_dir}/reviews.csv"
    # Invented review rows for the test, with a quoted line break and a doubled quote.
    text = (
        "review_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp\n"
        'r1,o1,5,,"linha 1\nlinha ""2""",2018-01-01 00:00:00,2018-01-02 10:11:12.123456\n'
        "r2,o2,five,t,,2018-01-03 00:00:00,\n"
    )
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_typed_csv(spark, path, ORDER_REVIEWS, multiline=True).orderBy("review_id").collect()
    assert len(rows) == 2
    assert rows[0].review_comment_message == 'linha 1\nlinha "2"' and rows[0].review_comment_title is None
    assert rows[0].review_answer_timestamp == dt.datetime(2018, 1, 2, 10, 11, 12, 123456)
    assert rows[1].review_score is None and rows[1].review_answer_timestamp is None


def test_warehouse_names_are_checked(spark, scratch_dir):
    with pytest.raises(ValueError):
        Warehouse(spark, "bad name", scratch_dir)


def test_partition_aware_upsert_touches_only_affected_partitions(spark, scratch_dir):
    wh = Warehouse(spark, "upsert_parts", scratch_dir)
    base = spark.createDataFrame(
        [("k1", "it's", 1), ("k2", "a b", 2), ("k3", None, 3), ("k4", "x/y", 4), ("k5", "solo", 5)],
        "k string, s string, v int",
    )
    wh.upsert("t", base, ["k"], ["s"])
    before = {r.partition for r in spark.sql("SHOW PARTITIONS upsert_parts.t").collect()}
    assert len(before) == 5
    batch = spark.createDataFrame(
        [("k1", None, 10), ("k5", "a b", 50), ("k6", "new", 6)], "k string, s string, v int"
    )
    once = [tuple(r) for r in wh.upsert("t", batch, ["k"], ["s"]).select("k", "s", "v").collect()]
    twice = [tuple(r) for r in wh.upsert("t", batch, ["k"], ["s"]).select("k", "s", "v").collect()]
    want = [("k1", None, 10), ("k2", "a b", 2), ("k3", None, 3), ("k4", "x/y", 4), ("k5", "a b", 50), ("k6", "new", 6)]
    key = lambda t: tuple("" if x is None else str(x) for x in t)
    assert sorted(once, key=key) == sorted(twice, key=key) == sorted(want, key=key)
    after = {r.partition for r in spark.sql("SHOW PARTITIONS upsert_parts.t").collect()}
    assert len(after) == 4  # "it's" and "solo" emptied and dropped, "new" added


def test_partition_texts_that_look_like_numbers_stay_text(spark, scratch_dir):
    wh = Warehouse(spark, "digits_test", scratch_dir)
    kind = "k string, p string, v int"
    base = spark.createDataFrame([("a", "01", 1), ("b", "10", 2), ("c", "201801", 3)], kind)
    wh.upsert("t", base, ["k"], ["p"])
    got = wh.upsert("t", spark.createDataFrame([("b", "10", 20), ("d", "01", 4)], kind), ["k"], ["p"])
    want = [("a", "01", 1), ("b", "10", 20), ("c", "201801", 3), ("d", "01", 4)]
    assert sorted(tuple(r) for r in got.select("k", "p", "v").collect()) == want


def test_overwrite_takes_new_columns(spark, scratch_dir):
    wh = Warehouse(spark, "columns_test", scratch_dir)
    wh.overwrite("t", spark.createDataFrame([(1, "x")], "a int, b string"))
    wh.overwrite("t", spark.createDataFrame([(2.5, 7)], "c double, d int"))
    assert [r.asDict() for r in wh.read("t").collect()] == [{"c": 2.5, "d": 7}]


def test_failed_load_removes_its_own_folders_only(spark, scratch_dir):
    wh = Warehouse(spark, "failed_test", scratch_dir)
    wh.publish({"good": spark.range(2)}, run_id="run-first")
    broken = spark.range(1).selectExpr("raise_error('stop') AS x")
    with pytest.raises(Exception, match="stop"):
        wh.publish({"good": spark.range(5), "bad": broken}, run_id="run-second")
    assert wh.read("good").count() == 2
    assert not list(Path(scratch_dir).rglob("run-second")) and list(Path(scratch_dir).rglob("run-first"))


def test_written_csv_keeps_spaces_at_the_ends(spark, scratch_dir):
    rows = [(" a ", "b"), ("\tc", " ")]
    write_csv(spark.createDataFrame(rows, "x string, y string"), f"{scratch_dir}/spaces")
    back = read_string_csv(spark, f"{scratch_dir}/spaces")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_merge_needs_as_many_catalog_statements_for_many_partitions(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, "many_parts", scratch_dir)
    kind = "k int, p string, v int"
    wh.upsert("t", spark.createDataFrame([(i, f"p{i % 40}", 0) for i in range(80)], kind), ["k"], ["p"])
    counts = []
    for size in (1, 40):
        statements = []
        plain = type(spark).sql
        monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or plain(self, text, *a, **k))
        batch = spark.createDataFrame([(i, f"p{i}", size) for i in range(size)], kind)
        got = {r.k: r.v for r in wh.upsert("t", batch, ["k"], ["p"]).collect()}
        monkeypatch.undo()
        assert got == {i: size if i < size else 0 for i in range(80)}
        counts.append(len(statements))
    assert counts[0] == counts[1]


@pytest.mark.parametrize("stop_at", ["DROP", "ADD", "UNSET"])
def test_stopped_merge_is_completed_later(spark, scratch_dir, monkeypatch, stop_at):
    """The batch empties one partition, moves a row and adds a partition; the stop is made for the test."""
    wh = Warehouse(spark, f"stopped_{stop_at.lower()}", scratch_dir)
    kind = "k string, p string, v int"
    wh.upsert("t", spark.createDataFrame([("a", "x", 1), ("b", "y", 2), ("c", "y", 3), ("d", None, 4)], kind), ["k"], ["p"])
    plain = type(spark).sql

    def stopping(self, text, *args, **kwargs):
        if f" {stop_at} " in text:
            raise KeyboardInterrupt
        return plain(self, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopping)
    with pytest.raises(KeyboardInterrupt):
        wh.upsert("t", spark.createDataFrame([("a", "y", 10), ("e", "z", 5)], kind), ["k"], ["p"])
    monkeypatch.undo()
    got = Warehouse(spark, wh.database, scratch_dir).read("t").select("k", "p", "v").collect()
    want = [("a", "y", 10), ("b", "y", 2), ("c", "y", 3), ("d", None, 4), ("e", "z", 5)]
    assert sorted(tuple(r) for r in got) == want
