"""Merkle manifest of a dataset: a hash tree per group of rows, and one over the groups.

A row's place in its tree is the rank of its id in the group's bitmap, so rows
are never sorted: bitmaps are merged from 64-bit words, and a directory of
counts gives the number of ids before each word.  Nodes then meet in arrays by
place, six levels of the tree at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.native import let, save
from emporium.operators.keys import attach_rank, dense_rank_values

RUN = 3
LEVELS = 6
BLOCK = RUN**LEVELS
DIRECTORY_BITS = 20
LEAST = -(1 << 63)


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and the value, or ``-`` if null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def count_before(counts: DataFrame, bits: int) -> DataFrame:
    """Add ``before`` to (tree, node, n): the sum of n over the tree's smaller nodes.

    Nodes are summed within runs of 2**20, and the runs in the same way, so no
    task gets more than a million narrow rows of a tree.
    """
    last = bits <= DIRECTORY_BITS
    up = F.shiftright("node", DIRECTORY_BITS)
    earlier = Window.partitionBy("tree", *([] if last else [up])).orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if last:
        return within
    runs = count_before(counts.groupBy("tree", up.alias("node")).agg(F.sum("n").alias("n")), bits - DIRECTORY_BITS)
    runs = runs.select("tree", F.col("node").alias("__up"), F.col("before").alias("__runs"))
    return (
        within.withColumn("__up", up)
        .join(runs, ["tree", "__up"])
        .withColumn("before", F.col("before") + F.col("__runs"))
        .drop("__up", "__runs")
    )


def rank_in_bitmap(rows: DataFrame) -> DataFrame:
    """Add ``position``, the rank of ``id`` in its ``tree``, and ``total``, the tree's row count.

    Rows that repeat an id follow each other by ``node``; only the words of 64
    ids that hold such rows are sorted.
    """
    rows = rows.withColumn("word", F.shiftright("id", 6))
    bit = F.col("id").bitwiseAND(F.lit(63)).cast("int")

    def shifted(value: int, by: Column) -> Column:
        return F.call_function("shiftleft", F.lit(value).cast("long"), by)

    words = save(
        rows.groupBy("tree", F.col("word").alias("node")).agg(
            F.bit_or(shifted(1, bit)).alias("bits"), F.count(F.lit(1)).alias("n")
        ),
        "bitmaps",
    )
    totals = words.groupBy("tree").agg(F.sum("n").alias("total"))
    directory = save(
        count_before(words, 58).join(totals, "tree").withColumnRenamed("node", "word"), "bitmap-directory"
    )
    found = rows.join(directory, ["tree", "word"])
    unique = F.col("n") == F.bit_count("bits")
    smaller = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1, bit))))
    ties = Window.partitionBy("tree", "word").orderBy("id", "node")
    placed = found.where(unique).withColumn("place", smaller.cast("long")).unionByName(
        found.where(~unique).withColumn("place", (F.row_number().over(ties) - 1).cast("long"))
    )
    return placed.withColumn("position", F.col("before") + F.col("place")).drop("word", "bits", "n", "before", "place")


def tree_levels(nodes: Column, total: Column) -> Column:
    """All levels over up to BLOCK neighbouring nodes: the nodes, their parents, and so on to a single one.

    ``total`` is the number of nodes in the whole tree: a short last block is
    hashed as often as its neighbours.
    """

    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.ceil(F.size(level) / RUN).cast("int") - 1)
        return F.transform(runs, lambda r: F.sha2(F.array_join(F.slice(level, r * RUN + 1, RUN), ""), 256))

    steps = F.filter(F.array(*[F.lit(RUN**i).cast("long") for i in range(LEVELS)]), lambda width: width < total)
    return F.aggregate(
        steps, F.array(nodes), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1))))
    )


def path_up(levels: Column, place: Column) -> Column:
    """Siblings to the left and right of a node's ancestors, level by level, below the top one."""
    widths = F.array(*[F.lit(RUN**i) for i in range(LEVELS)])

    def siblings(level: Column, height: Column) -> Column:
        at = F.floor(place / F.get(widths, height)).cast("int")
        slot = at % RUN
        return F.struct(
            F.array_join(F.slice(level, at - slot + 1, slot), "").alias("left"),
            F.array_join(F.slice(level, at + 2, RUN - 1 - slot), "").alias("right"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), siblings)


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash (tree, position, total, node, row) up to one node per tree.

    Positions are gapless from 0 in every tree.  Returns the saved blocks of
    neighbours, lowest first, and the tops (tree, node).
    """
    stages: list[DataFrame] = []
    while not stages or (stages[-1].agg(F.max("total")).first()[0] or 0) > BLOCK:
        item = F.struct((F.col("position") % BLOCK).cast("int").alias("place"), "node", "row")
        blocks = save(
            nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(
                F.max("total").alias("total"), F.array_sort(F.collect_list(item)).alias("items")
            ),
            "hash-tree",
        )
        stages.append(blocks)
        top = F.element_at(tree_levels(F.col("items.node"), F.col("total")), -1)[0]
        nodes = blocks.withColumn("node", top).select(
            "tree",
            "node",
            F.col("block").alias("position"),
            F.ceil(F.col("total") / BLOCK).alias("total"),
            F.struct("block").alias("row"),
        )
    return stages, nodes.select("tree", "node")


def descend(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Give the rows of the lowest stage their path up, from the (tree, path, top) of each tree.

    Paths are handed down from block to block, so every join has an evenly
    spread key, however large a tree is.
    """
    above = tops.select("tree", F.lit(0).cast("long").alias("block"), F.col("path").alias("above"), "top")
    for number, blocks in reversed(list(enumerate(stages))):
        proofs = let(
            tree_levels(F.col("items.node"), F.col("total")),
            lambda levels: F.transform(
                "items", lambda item, i: F.struct(item["row"].alias("row"), item["node"].alias("node"), path_up(levels, i).alias("path"))
            ),
        )
        found = blocks.join(above, ["tree", "block"]).select("tree", "above", "top", F.inline(proofs))
        found = found.select("tree", "row", "node", F.concat("path", "above").alias("path"), "top")
        if number:
            above = found.select("tree", "row.block", F.col("path").alias("above"), "top")
    return found


def fold(node: Column, path: Column) -> Column:
    """The top that a node and its path lead to."""
    return F.aggregate(path, node, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def build_manifest(rows: DataFrame, group: str, key: str, digest: Column, **others: Column) -> DataFrame:
    """Hash trees over all rows: one per ``group`` in the order of ``key``, and one over their tops.

    Every three neighbours are hashed together until one node is left.  Groups
    are ordered by name, null first.  ``key`` holds integers; null counts as the
    smallest one.  Rows that repeat a key are kept, ordered by digest.

    Returns per row the key, the group, ``leaf`` (its digest), ``subroot`` and
    ``root`` (the tops of both trees), ``path`` (the siblings on the way, for
    ``fold``) and the columns of ``others``.  An empty table gives no rows.
    """
    named = rows.select(
        F.col(group).cast("string").alias("group"),
        F.col(key).cast("long").alias("key"),
        digest.alias("node"),
        F.struct(F.lit(0).alias("none"), *[c.alias(n) for n, c in others.items()]).alias("others"),
    )
    groups = dense_rank_values(rows, F.col(group).cast("string"))
    leaves = save(
        attach_rank(named, "group", groups, "tree").select(
            "tree", F.coalesce("key", F.lit(LEAST)).alias("id"), "node", F.struct("group", "key", "others").alias("row")
        ),
        "leaves",
    )
    trees, subroots = grow(rank_in_bitmap(leaves).drop("id"))
    forest, roots = grow(
        subroots.select(
            F.lit(0).alias("tree"),
            (F.col("tree") - 1).cast("long").alias("position"),
            F.lit(groups.rows).cast("long").alias("total"),
            "node",
            F.struct("tree").alias("row"),
        )
    )
    none = F.array().cast("array<struct<left: string, right: string>>")
    above = descend(forest, roots.select("tree", none.alias("path"), F.col("node").alias("top")))
    tops = above.select("row.tree", "path", F.struct(F.col("node").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return descend(trees, tops).select(
        F.col("row.key").alias(key),
        F.col("row.group").alias(group),
        F.col("node").alias("leaf"),
        "top.subroot",
        "top.root",
        "path",
        *[F.col("row.others")[n].alias(n) for n in others],
    )
