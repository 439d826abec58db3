"""Near-duplicate documents by fast similarity sketches, banding and exact checks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.hashing import mix, shingle_sets, slices
from emporium.llm.native import release, save

EMPTY = np.uint64(2**64 - 1)
BLOCK_NODES = 400
BLOCK_SHINGLES = 1_000_000
COLUMNS = 4096


def similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set; equal ones estimate the Jaccard similarity.

    Round r throws every element into a hashed bin with a hashed value that is
    larger than any of an earlier round, and each bin keeps its least value.  A
    set is done after the round that fills its last bin.  From round ``size`` on,
    all elements fall into bin r - size, so every bin is full after 2 * size
    rounds however small the set is.  Empty sets keep empty bins.
    """
    sketch = np.full(len(sets) * size, EMPTY)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    for r in range(2 * size):
        if not len(items):
            break
        value = mix(items ^ mix(np.array([r + 1], np.uint64)))
        place = ((value >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32) if r < size else np.uint64(r - size)
        np.minimum.at(
            sketch, owner * size + np.asarray(place, np.int64), (np.uint64(r) << np.uint64(32)) | (value & np.uint64(2**32 - 1))
        )
        here = np.unique(owner) if r else np.arange(len(sets))
        open_sets = np.zeros(len(sets), bool)
        open_sets[here] = (sketch.reshape(-1, size)[here] == EMPTY).any(axis=1)
        left = open_sets[owner]
        if not left.all():
            items, owner = items[left], owner[left]
    return sketch.reshape(-1, size)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` coordinates; the band's number is part of it."""
    bands = sketches.reshape(len(sketches), -1, rows)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return keys


def _sketch_documents(documents: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands); equal sets have equal 128-bit keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for first, run in slices(texts):
                sets = list(shingle_sets(run, words))
                keys = band_keys(similarity_sketches(sets, bands * rows), rows).view(np.int64)
                offsets = np.arange(len(run) + 1, dtype=np.int32) * bands
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(first, len(run)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "bands"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"
    )


def _shingles(documents: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in slices(batch.column(1).to_pylist()):
                found = list(shingle_sets(run, words))
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                flat = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(run)), pa.ListArray.from_arrays(pa.array(offsets), flat)],
                    names=["id", "shingles"],
                )

    return documents.select("doc_id", "text").mapInArrow(sets, "id bigint, shingles array<bigint>")


def _alike(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are ``percent`` % alike."""
    needed = save(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "needed")
    sets = save(_shingles(documents.join(needed, "doc_id", "left_semi"), words), "shingles")
    one, other = sets.toDF("a", "a_set"), sets.toDF("b", "b_set")
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    links = save(pairs.join(one, "a").join(other, "b").where(100 * common >= percent * union).select("a", "b"), "alike")
    release(sets)
    return links


def alike_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it reaches over pairs that are ``percent`` % alike.

    Counts the common elements of all pairs as products of 0/1 matrices, some
    thousand elements at a time.
    """
    sizes = np.array([len(s) for s in sets])
    _, item, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), uses[item] > 1
    item, owner = (np.cumsum(uses > 1) - 1)[item[shared]], owner[shared]
    order = np.argsort(item, kind="stable")
    item, owner = item[order], owner[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(item[-1]) + 1 if len(item) else 0, COLUMNS):
        here = slice(*np.searchsorted(item, [first, first + COLUMNS]))
        held = np.zeros((len(sets), min(COLUMNS, int(item[-1]) + 1 - first)), np.float32)
        held[owner[here], item[here] - first] = 1
        common += held @ held.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    label = np.full(len(sets), -1)
    for i in range(len(sets)):
        edge = np.array([i]) if label[i] < 0 else np.empty(0, int)
        while len(edge):
            label[edge] = i
            edge = np.flatnonzero(linked[edge].any(axis=0) & (label < 0))
    return label


def _links_between_blocks(labelled: DataFrame, homes: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between nodes that share a bucket but are in different components.

    ``labelled`` has (bucket, node, n, component, main), ``main`` being the bucket's
    largest component.  Nodes whose homes have the same home are dealt into blocks of
    at most about BLOCK_NODES nodes and BLOCK_SHINGLES shingles; those in the main
    component of all their buckets get blocks of their own, which need not meet
    each other.  All blocks of one such area meet, so its many common buckets are not
    joined one by one; nodes of different areas meet where they share a bucket.  A
    task compares the nodes of two blocks and returns no more links than it has nodes.
    """
    nodes = labelled.groupBy("node").agg(
        F.first("n").alias("n"), F.first("component").alias("component"),
        F.max(F.col("component") != F.col("main")).alias("apart"),
    )
    nodes = nodes.join(homes, "node").join(homes.toDF("home", "area"), "home")
    groups = nodes.groupBy("area", "apart").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_NODES, F.sum("n") / BLOCK_SHINGLES)).alias("blocks")
    )
    dealt = nodes.join(groups, ["area", "apart"]).select(
        "node", "component", "area", F.xxhash64("area", "apart", F.pmod(F.xxhash64("node"), "blocks")).alias("block")
    )
    dealt = save(dealt, "blocks")

    def meet(placed: DataFrame, place: Column) -> DataFrame:
        """Each node with the blocks that hold another component at the same place."""
        placed = placed.withColumn("place", place)
        others = placed.groupBy("place", F.col("block").alias("other"), F.col("area").alias("other_area")).agg(
            F.min("component").alias("low"), F.max("component").alias("high")
        )
        return placed.join(others, "place").where("component <> low OR component <> high")

    inside = meet(dealt, F.col("area"))
    across = meet(labelled.select("bucket", "node").join(dealt, "node"), F.col("bucket")).where("area <> other_area")
    meetings = inside.union(across.select(inside.columns)).select(
        "node", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    ).distinct()
    meetings = save(meetings, "meetings")
    needed = save(meetings.select(F.col("node").alias("doc_id")).distinct(), "needed")
    sets = _shingles(documents.join(needed, "doc_id", "left_semi"), words).withColumnRenamed("id", "node")

    def compare(group: pa.Table) -> pa.Table:
        group = group.select(["node", "shingles"]).combine_chunks()
        sets = [s.values.to_numpy() for s in group["shingles"]]
        node = group["node"].to_numpy()
        first = alike_groups(sets, percent)
        linked = first != np.arange(len(sets))
        return pa.table({"a": node[linked], "b": node[first[linked]]})

    return save(meetings.join(sets, "node").groupBy("one", "two").applyInArrow(compare, "a bigint, b bigint"), "alike")


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, bands: int = 40, rows: int = 6
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are ``percent`` % alike.

    Documents with equal sets are one node.  Nodes that share a band's key are
    candidates; with 40 bands of 6 coordinates a pair at 80 % is missed with a
    chance of 5 in a million.  A bucket is never expanded into all its pairs.
    Each node is first compared with the smallest node of its largest bucket, its
    home.  Buckets whose members are connected by then are done.  In the others,
    blocks of nodes are compared with each other, a pair of blocks per task.  So
    every candidate pair is connected or checked.

    Returns (doc_id, n_shingles, component_id, kept): the smallest id that can be
    reached, and whether it is the document's own.  NULL, empty and blank texts
    have no shingles and stay alone.  Rows need distinct ids; rows without an id
    are left out.
    """
    documents = documents.where("doc_id IS NOT NULL")
    sketches = save(_sketch_documents(documents, words, bands, rows), "sketches")
    nodes = save(
        sketches.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"), F.first("n_shingles").alias("n")),
        "nodes",
    )
    members = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("size"))
    members = save(members.join(buckets.where("size > 1"), "bucket"), "buckets")
    homes = save(members.groupBy("node").agg(F.max_by("leader", F.struct("size", -F.col("leader"))).alias("home")), "homes")
    links = _alike(homes.where("node <> home").toDF("a", "b"), documents, words, percent)

    # What is left: pairs of a bucket whose nodes are not connected yet.
    labelled = members.select("bucket", "node", "n").join(connected_components(links), "node", "left")
    labelled = labelled.select("bucket", "node", "n", F.coalesce("component", "node").alias("component"))
    parts = labelled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    mixed = parts.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("parts"), F.max_by("component", F.struct("size", "component")).alias("main")
    ).where("parts > 1")
    labelled = save(labelled.join(mixed, "bucket"), "mixed-buckets")
    second = _links_between_blocks(labelled, homes, documents, words, percent)
    components = connected_components(links.union(second))

    grouped = nodes.join(components, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id")
    )
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(grouped, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                .otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document, that with the smallest id, of each group.

    Documents without an id take part under a key made from their text, above
    all ids, and equal ones among them count once.  NULL, empty and blank texts
    are alike to nothing and stay.
    """
    # Keys are below 2**62 apart from each other and above the ids of documents.
    key = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    nameless = documents.where("doc_id IS NULL").dropDuplicates(["text"]).withColumn("__key", key)
    named = documents.where("doc_id IS NOT NULL").withColumn("__key", F.col("doc_id").cast("long")).unionByName(nameless)
    kept = near_duplicates(named.select(F.col("__key").alias("doc_id"), "text"), words, percent).where("kept")
    return named.join(kept.select(F.col("doc_id").alias("__key")), "__key", "left_semi").select(*documents.columns)
