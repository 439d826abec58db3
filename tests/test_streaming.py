"""Item streams survive a restart: exactly-once landing and stable running totals."""

from __future__ import annotations

import datetime as dt

import pytest
from decimal import Decimal

from emporium.sources.schemas import ORDER_ITEMS
from emporium.streaming.items import (
    compact_seller_totals,
    current_seller_totals,
    land_item_files,
    read_landed_items,
    seller_totals,
    seller_totals_stream,
)


def _items(spark, rows):
    return spark.createDataFrame(rows, ORDER_ITEMS)


ROWS = [
    ("o1", "1", "p1", "s1", dt.datetime(2018, 1, 1), 10.10, 1.01),
    ("o1", "1", "p1", "s1", dt.datetime(2018, 1, 1), 10.10, 1.01),
    ("o2", "1", "p2", "s2", None, 0.2, 0.1),
    ("o3", "1", "p2", "s1", dt.datetime(2018, 1, 2), 0.1, 0.0),
    ("o4", "2", "p3", "s3", dt.datetime(2018, 1, 3), 99.99, 5.55),
]


def test_landing_restart_lands_each_row_once(spark, scratch_dir):
    source, target, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _items(spark, ROWS[:2]).write.parquet(f"{source}/a")
    land_item_files(spark, f"{source}/*", target, ckpt).awaitTermination()
    _items(spark, ROWS[2:]).write.parquet(f"{source}/b")
    land_item_files(spark, f"{source}/*", target, ckpt).awaitTermination()
    land_item_files(spark, f"{source}/*", target, ckpt).awaitTermination()
    landed = sorted((tuple(r) for r in read_landed_items(spark, target).collect()), key=repr)
    assert landed == sorted((tuple(r) for r in _items(spark, ROWS).collect()), key=repr)


def test_seller_totals_stream_matches_batch_totals(spark, scratch_dir):
    source, log, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/log", f"{scratch_dir}/ckpt"
    _items(spark, ROWS[:3]).write.parquet(f"{source}/a")
    seller_totals_stream(spark, f"{source}/*", log, ckpt).awaitTermination()
    _items(spark, ROWS[3:]).write.parquet(f"{source}/b")
    seller_totals_stream(spark, f"{source}/*", log, ckpt).awaitTermination()
    streamed = {r.seller_id: (r.items, r.total_price, r.total_freight) for r in current_seller_totals(spark, log).collect()}
    batch = {r.seller_id: (r.items, r.total_price, r.total_freight) for r in seller_totals(_items(spark, ROWS)).collect()}
    assert streamed == batch
    assert streamed["s1"] == (3, Decimal("20.30"), Decimal("2.02"))


def test_compaction_keeps_current_totals(spark, scratch_dir):
    source, log, ckpt, snaps = (f"{scratch_dir}/{n}" for n in ("in", "log", "ckpt", "snap"))
    _items(spark, ROWS[:3]).write.parquet(f"{source}/a")
    seller_totals_stream(spark, f"{source}/*", log, ckpt).awaitTermination()
    compact_seller_totals(spark, log, snaps)
    _items(spark, ROWS[3:]).write.parquet(f"{source}/b")
    seller_totals_stream(spark, f"{source}/*", log, ckpt).awaitTermination()
    plain = {tuple(r) for r in current_seller_totals(spark, log).collect()}
    with_snapshot = {tuple(r) for r in current_seller_totals(spark, log, snaps).collect()}
    compact_seller_totals(spark, log, snaps)
    after_second = {tuple(r) for r in current_seller_totals(spark, log, snaps).collect()}
    assert plain == with_snapshot == after_second


def test_stopped_compaction_can_be_repeated(spark, scratch_dir, monkeypatch):
    source, log, ckpt, snaps = (f"{scratch_dir}/{n}" for n in ("in", "log", "ckpt", "snap"))
    _items(spark, ROWS).write.parquet(f"{source}/a")
    seller_totals_stream(spark, f"{source}/*", log, ckpt).awaitTermination()

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:  # the snapshot is written, its mark is not
        broken.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(KeyboardInterrupt):
            compact_seller_totals(spark, log, snaps)
    plain = {tuple(r) for r in current_seller_totals(spark, log).collect()}
    assert compact_seller_totals(spark, log, snaps) == 0
    assert {tuple(r) for r in current_seller_totals(spark, log, snaps).collect()} == plain and len(plain) == 3
