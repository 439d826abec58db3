"""Gapless numbers within groups that may be far larger than one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 200_000


def number_within(frame: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 in an order drawn from the column ``order``.

    ``order`` holds well-spread 64-bit values (a hash).  Each group is cut by it
    into blocks of about BLOCK_ROWS rows; only the block sizes are added up, and
    each block is sorted by itself, so no task gets a whole large group.
    There must be few groups, some ten thousand at most: their sizes are broadcast.
    ``frame`` is read twice and must give the same rows both times.
    """
    sizes = frame.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    sizes = sizes.select(key, F.ceil(F.col("__rows") / BLOCK_ROWS).alias("__blocks"))
    blocked = frame.join(F.broadcast(sizes), key).withColumn("__block", F.pmod(order, "__blocks"))
    counts = blocked.groupBy(key, "__block").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(key, "__block", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    rank = F.row_number().over(Window.partitionBy(key, "__block").orderBy(order)) - 1
    return (
        blocked.withColumn("__in_block", rank)
        .join(starts, [key, "__block"])
        .withColumn(name, (F.col("__start") + F.col("__in_block")).cast("long"))
        .drop("__blocks", "__block", "__start", "__in_block")
    )
