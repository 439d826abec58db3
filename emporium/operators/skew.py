"""Lookups by keys of which a few may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is common if it has at least this share of the weight, so there are 10,000 common keys at most.
COMMON_SHARE = 1e-4


def attach_weight(df: DataFrame, key: str, weights: DataFrame, total: Column, name: str, *, spread: str) -> DataFrame:
    """Add ``name``, the weight of ``df[key]`` in ``weights`` (unique ``value``, ``weight``).

    ``total`` is the sum of all weights.  Common keys are looked up in a
    broadcast of bounded size; their rows then pass the shuffle join for the
    other keys spread by the column ``spread``, where they meet nothing.  So no
    key fills a task, however many rows it has.  Keys without a weight give NULL.
    """
    common = F.col("weight") >= total * COMMON_SHARE
    frequent = weights.where(common).select(F.col("value").alias(key), F.col("weight").alias("__common"))
    others = weights.where(~common).select(
        F.col("value").alias("__key"), F.lit(True).alias("__rare"), F.col("weight").alias("__weight")
    )
    found = df.join(F.broadcast(frequent), key, "left").withColumn("__rare", F.col("__common").isNull())
    found = found.withColumn("__key", F.when(F.col("__rare"), F.col(key)).otherwise(F.col(spread)))
    return (
        found.join(others, ["__key", "__rare"], "left")
        .withColumn(name, F.coalesce("__common", "__weight"))
        .drop("__key", "__rare", "__common", "__weight")
    )
