"""The command line runs a query and refuses unknown names."""

from __future__ import annotations

import pytest

from emporium.__main__ import _query_names, main


def test_query_command_writes_result(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/orders_by_year"
    assert main(["query", "orders_by_year", "--source", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3
    assert "fact_orders" in _query_names() and "order_lookup" not in _query_names()


def test_unknown_names_fail(sf001):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--source", sf001, "--output", "/nonexistent"])
    with pytest.raises(KeyError):
        main(["marketplace", "--source", sf001, "--table", "no_such_table"])
