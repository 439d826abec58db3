"""A uniform shuffle into shards of exact sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.native import save
from emporium.llm.numbering import number_within


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Draw how many rows each partition sends to each shard.

    Row by row from the multivariate hypergeometric distribution: exactly the
    counts that a uniform shuffle of all rows would give.  Rows add up to the
    partitions' sizes, columns to shard sizes at most one apart.
    """
    total = sum(partition_rows)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    random = np.random.default_rng(seed)
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for p, rows in enumerate(partition_rows):
        if room.sum() < 10**9:
            matrix[p] = random.multivariate_hypergeometric(room, rows, method="marginals")
        else:
            matrix[p] = _large_draw(random, room, rows)
        room -= matrix[p]
    return matrix


def _large_draw(random: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """The same draw for totals of 10**9 or more, numpy's limit: one shard after the other."""
    drawn, others = np.zeros_like(room), int(room.sum())
    for shard, places in enumerate(room.tolist()):
        others -= places
        drawn[shard] = hypergeometric(random, places, others, rows)
        rows -= int(drawn[shard])
    return drawn


def hypergeometric(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows fall on ``good`` of ``good + bad`` places; for totals of any size.

    Inverts the distribution around its mode.  Probabilities come from the exact
    ratio of neighbours, and the window leaves out less than doubles can tell.
    """
    total = good + bad
    least, most = max(0, draws - bad), min(draws, good)
    if least == most:
        return least
    mode = (draws + 1) * (good + 1) // (total + 2)
    spread = (draws * (good / total) * (bad / total) * ((total - draws) / max(total - 1, 1))) ** 0.5
    reach = int(12 * spread) + 50
    first, last = max(least, mode - reach), min(most, mode + reach)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((good - k) / (k + 1) * ((draws - k) / (bad - draws + k + 1)))
    heights = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(heights - heights.max()))
    return first + int(np.searchsorted(sums, random.random() * sums[-1], side="right"))


def shuffle_into_shards(documents: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Give every row a ``shard`` and a gapless ``slot`` in it, uniformly at random.

    The rows are saved once, so that partitions stay as they are if a task runs
    again.  A drawn matrix says how many rows of each partition go to each
    shard; within the partition a random order decides which.  In the shard the
    rows are put in a second random order.  Shard sizes differ by one row at
    most, whatever the rows hold; repeated and NULL rows count like others.  The
    driver sees one count per partition.

    Keeps the columns of ``documents``; columns named shard or slot are replaced.
    """
    rows = documents.drop("shard", "slot")
    placed = save(
        rows.withColumn("__row", F.monotonically_increasing_id())
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__draw", F.xxhash64(F.lit(seed), "__row")),
        "shuffle-rows",
    )
    sizes = placed.groupBy("__part").agg(F.count(F.lit(1))).orderBy("__part").collect()
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    spark = documents.sparkSession
    shares = spark.createDataFrame(
        [(part, [int(x) for x in np.cumsum(row)]) for (part, _), row in zip(sizes, matrix, strict=True)],
        "__part int, __ends array<long>",
    )
    ranked = number_within(placed, "__part", "__draw", "__rank").join(shares, "__part")
    shard = F.size(F.filter("__ends", lambda end: end <= F.col("__rank")))
    dealt = save(
        ranked.withColumn("shard", shard).withColumn("__draw", F.xxhash64(F.lit(seed + 1), "__row"))
        .drop("__part", "__row", "__rank", "__ends"),
        "shuffle-shards",
    )
    return number_within(dealt, "shard", "__draw", "slot").select(*rows.columns, "shard", "slot")
