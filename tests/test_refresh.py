"""Warehouse loads: every table stored, reruns repeat, failed loads leave the last version."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium import queries
from emporium.plans.refresh import CATALOG_TABLES, MARKETPLACE_TABLES, catalog_refresh, marketplace_refresh
from emporium.sources.tables import Warehouse


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_marketplace_refresh_stores_every_table_and_repeats(spark, sf001, scratch_dir):
    first = _counts(marketplace_refresh(spark, sf001, root=scratch_dir, database="mkt_test"))
    assert list(first) == list(MARKETPLACE_TABLES)
    for name in ("dim_customers", "fact_orders", "order_performance_report"):
        assert first[name] == getattr(queries, name)(spark, sf001).count()
    assert _counts(marketplace_refresh(spark, sf001, root=scratch_dir, database="mkt_test")) == first
    wh = Warehouse(spark, "mkt_test", scratch_dir)
    dates = wh.read("dim_date").select("date_id")
    unresolved = wh.read("fact_orders").join(dates, F.col("shipping_limit_date_id") == F.col("date_id"), "left_anti")
    assert unresolved.count() == 0


def test_single_table_on_request_and_unknown_names(spark, sf001, scratch_dir):
    got = _counts(marketplace_refresh(spark, sf001, tables=["fact_orders", "dim_date"], root=scratch_dir, database="one_test"))
    assert list(got) == ["dim_date", "fact_orders"]
    with pytest.raises(KeyError):
        marketplace_refresh(spark, sf001, tables=["no_such_table"], root=scratch_dir, database="one_test")


def test_failed_load_keeps_previous_tables(spark, scratch_dir):
    wh = Warehouse(spark, "fail_test", scratch_dir)
    wh.publish({"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        wh.publish({"a": spark.range(100), "b": broken})
    assert (wh.read("a").count(), wh.read("b").count()) == (3, 4)


def test_catalog_refresh_keys_resolve(spark, sf001, scratch_dir):
    counts = _counts(catalog_refresh(spark, sf001, root=scratch_dir, database="cat_test"))
    assert list(counts) == list(CATALOG_TABLES)
    wh = Warehouse(spark, "cat_test", scratch_dir)
    fact = wh.read("fact_product_posting")
    ids = sorted(r.id for r in fact.select("id").collect())
    assert ids == list(range(counts["fact_product_posting"]))
    for key, dim, dim_key in (
        ("brand_id", "dim_brand", "brand_id"),
        ("main_category_id", "dim_main_category", "main_category_id"),
        ("category_id", "dim_category", "category_id"),
        ("sub_category_id", "dim_sub_category", "sub_category_id"),
        ("specification_id", "dim_specification", "specification_id"),
        ("crawl_date_id", "dim_crawl_date", "id"),
    ):
        keys = wh.read(dim).select(F.col(dim_key).alias(key))
        assert keys.count() == keys.distinct().count(), dim
        assert fact.join(keys, key, "left_anti").count() == 0, dim
    assert _counts(catalog_refresh(spark, sf001, root=scratch_dir, database="cat_test")) == counts
