"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.native import save


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of undirected links (a, b) with their smallest reachable node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one it knows, then its smaller ones.  The links
    end as stars around each component's smallest node.  Both steps only group
    and join narrow rows; each pass is saved on shared storage, and the driver
    sees one checksum per pass.

    Returns (node, component) for nodes other than the smallest of each component.
    """
    links = save(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = (
            both.join(least, "node").where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        ).distinct()
        larger = save(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = save(
            smaller.select("a", F.col("least").alias("b"))
            .union(smaller.where("b <> least").select("b", "least"))
            .distinct(),
            "links",
        )
