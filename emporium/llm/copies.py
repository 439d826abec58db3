"""Groups of near-copies, so that statistics over documents count each text once.

Built-in functions only, and estimates instead of exact checks: good enough to
count by, while ``near_duplicates`` decides which documents go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.native import ascii_lower, let, release, save, split_words, text_key

SKETCH = 64
KEYS = 4


def least_shingles(text: Column, words: int, size: int) -> Column:
    """The ``size`` smallest hashes of the text's ``words``-word shingles, in order; none for short texts."""

    def hashes(found: Column) -> Column:
        starts = F.when(F.size(found) >= words, F.sequence(F.lit(0), F.size(found) - words)).otherwise(
            F.array().cast("array<int>")
        )
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(words)]))

    each = F.transform(split_words(ascii_lower(text)), lambda word: F.xxhash64(word))
    return F.slice(F.sort_array(F.array_distinct(let(each, hashes))), 1, size)


def sketch_similarity(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two sets by their smallest elements: the share that both hold of the smallest of all."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), least)) / F.size(least)


def near_copy_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose ``words``-word shingles are about ``percent`` % alike.

    Equal texts are one node.  Texts that share one of their KEYS smallest
    hashes are compared with the first such text only, so the work grows with
    the number of texts, however many copies there are; groups follow from
    these links.  Texts too short for a shingle, NULL and empty ones stay alone.

    Returns (text_hash, group) for texts with near-copies.
    """
    texts = documents.select(text_key("text").alias("node"), "text").dropDuplicates(["node"])
    sketches = save(
        texts.select("node", least_shingles(F.col("text"), words, SKETCH).alias("least")).where(F.size("least") > 0), "least-hashes"
    )
    members = sketches.select("node", F.explode(F.slice("least", 1, KEYS)).alias("key"))
    first = members.groupBy("key").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    pairs = members.join(first, "key").where("node <> first").select("node", "first").distinct()
    links = pairs.join(sketches, "node").join(sketches.toDF("first", "other"), "first").where(
        100 * sketch_similarity(F.col("least"), F.col("other")) >= percent
    )
    links = save(links.select(F.col("node").alias("a"), F.col("first").alias("b")), "copy-links")
    release(sketches)
    groups = connected_components(links)
    return groups.select(F.col("node").alias("text_hash"), F.col("component").alias("group"))
