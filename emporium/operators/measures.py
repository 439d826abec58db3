"""Grouped measures and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str) -> DataFrame:
    """Row count per group; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, measure: str, k: int, *, highest: bool, tie_key: str) -> DataFrame:
    """The ``k`` rows with the highest (or lowest) ``measure``; ``tie_key`` breaks ties.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by
    a merge of at most ``k`` rows per partition, so no full sort happens.
    """
    order = F.col(measure).desc_nulls_last() if highest else F.col(measure).asc_nulls_last()
    return df.orderBy(order, F.col(tie_key).asc_nulls_last()).limit(k)
