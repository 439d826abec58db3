"""Rows left out of the facts: every raw row is either loaded or set aside."""

from __future__ import annotations

import pytest

from emporium import queries
from emporium.plans.rejects import FACT_INPUTS, check_account, loaded_rows, store_rejects
from emporium.sources.raw import RawTables
from emporium.sources.tables import Warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facts_and_rejects_add_up(spark, data_root, scratch_dir, folder):
    raw = RawTables(spark, f"{data_root}/{folder}")
    warehouse = Warehouse(spark, "rejects_test", scratch_dir)
    rejected = {r.fact_table: r["count"] for r in store_rejects(raw, warehouse).groupBy("fact_table").count().collect()}
    for fact, given in FACT_INPUTS.items():
        rows = raw.table(given.table)
        loaded = getattr(queries, fact)(spark, raw.root).count()
        assert loaded == loaded_rows(rows, raw.order_headers, given.times).count()
        assert loaded + rejected.get(fact, 0) == rows.count()
        stored = warehouse.read(f"rejected_{given.table}")
        assert stored.columns == [*rows.columns, "reason"] and stored.count() == rejected.get(fact, 0)


def test_missing_rows_are_reported(spark):
    counts = spark.createDataFrame([("f", "raw", 5), ("f", "loaded", 3), ("f", "rejected", 1)], "fact string, part string, n long")
    with pytest.raises(ValueError, match="3 loaded and 1 rejected rows of 5"):
        check_account(counts)
