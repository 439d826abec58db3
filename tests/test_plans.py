"""Plan-level checks: no Python evaluation, and ids independent of partitioning."""

from __future__ import annotations

import inspect

import pytest

from emporium import queries

# Entry points that write tables or need an extra argument are checked elsewhere.
SKIP = {"marketplace_warehouse_refresh", "catalog_warehouse_refresh", "order_lookup"}
MORE = {"masked_customer_copy": [b"a secret made up for this test"]}
NAMES = sorted(
    n for n, f in inspect.getmembers(queries, inspect.isfunction)
    if f.__module__ == queries.__name__ and not n.startswith("_") and n not in SKIP
)


def test_no_query_evaluates_python(spark, sf001):
    for name in NAMES:
        plan = getattr(queries, name)(spark, sf001, *MORE.get(name, ()))._jdf.queryExecution().executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
            assert node not in plan, (name, node)


@pytest.mark.parametrize(
    "name",
    ["dim_date", "fact_orders", "category_levels", "specification_attributes", "dim_brand", "category_bridge"],
)
def test_ids_do_not_depend_on_partitioning(spark, sf001, name):
    baseline = sorted(map(tuple, getattr(queries, name)(spark, sf001).collect()), key=repr)
    old = (spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = sorted(map(tuple, getattr(queries, name)(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old[0])
        spark.conf.set("spark.sql.shuffle.partitions", old[1])
    assert again == baseline
