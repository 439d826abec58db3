"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.native import ascii_lower, release, save, strip_white, text_key

BITS = 64


def split_lines(text: Column) -> Column:
    """Lines between line feeds; a NULL or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What lines are compared by: no white space at the ends, A-Z lower-cased."""
    return ascii_lower(strip_white(line))


def held_by_groups(holders: DataFrame, copies: DataFrame, least: int) -> DataFrame:
    """Lines that documents of at least ``least`` groups of near-copies hold.

    ``holders`` has (line, doc_id, text_hash); ``copies`` gives the group of texts,
    (text_hash, group), or of documents, (doc_id, component_id).  A document that
    is in no group counts by its text.  Returns (line).
    """
    key = "text_hash" if "text_hash" in copies.columns else "doc_id"
    group = "group" if key == "text_hash" else "component_id"
    groups = copies.groupBy(F.col(key).alias("_key")).agg(F.min(group).alias("group"))
    return (
        holders.join(groups, F.col(key) == F.col("_key"), "left")
        .select("line", F.coalesce("group", "text_hash").alias("group")).distinct()
        .groupBy("line").agg(F.count(F.lit(1)).alias("groups"))
        .where(F.col("groups") >= least)
        .select("line")
    )


def dropped_line_bitmaps(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1, copies: DataFrame | None = None
) -> DataFrame:
    """Which lines of each document are repeated ones, as a compressed bitmap.

    The lines' 64-bit hashes are range-partitioned together with document and
    position, so a line that a third of all documents hold spreads over many
    partitions.  In that order the first occurrence per document is picked out
    and counted; only hashes, positions and bitmaps are shuffled, never text.

    Returns (doc_id, text_hash, dropped): ``dropped`` maps a word number to the
    64 bits of its lines, 1 for a line to drop; words without a dropped line,
    and documents without one, are left out.
    """
    keyed = F.transform(split_lines(F.col("text")), lambda line: F.struct(
        F.xxhash64(line_key(line)).alias("hash"), (F.length(line_key(line)) >= min_chars).alias("counts")))
    hashed = documents.select(F.col("doc_id"), text_key("text").alias("text_hash"), keyed.alias("lines"))
    lines = hashed.select("doc_id", "text_hash", F.posexplode("lines").alias("position", "line")).where(
        "line.counts"
    ).select(F.col("line.hash").alias("line_hash"), "doc_id", "text_hash", "position")
    # Range partitioning reads its input twice, so texts are hashed into a table first.
    lines = save(lines, "line-hashes")
    order = ["line_hash", "doc_id", "text_hash", "position"]
    sorted_lines = save(lines.repartitionByRange(*order[:3]).sortWithinPartitions(*order), "lines")
    release(lines)
    first = sorted_lines.groupBy(*order[:3]).agg(F.min("position").alias("position"))
    counts = first.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents)
    common = save(counts.select("line_hash"), "common-lines")
    if copies is not None:
        holders = sorted_lines.join(common, "line_hash").select(F.col("line_hash").alias("line"), "doc_id", "text_hash")
        common = save(held_by_groups(holders, copies, min_documents).toDF("line_hash"), "common-lines")
    return line_bitmaps(sorted_lines.join(common, "line_hash"))


def line_bitmaps(dropped: DataFrame) -> DataFrame:
    """Gather (doc_id, text_hash, position) rows into one bitmap per document."""
    return (
        dropped.groupBy("doc_id", "text_hash", F.expr(f"position div {BITS}").cast("int").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, position % {BITS})")).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def remove_shared_lines(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1, copies: DataFrame | None = None
) -> DataFrame:
    """Drop every line whose key at least ``min_documents`` documents hold.

    Returns the documents with ``text`` rebuilt from the lines that stay, and
    ``n_lines`` (before) and ``n_dropped``; input columns of those two names are
    replaced.  A NULL text is one empty line and stays NULL if nothing is
    dropped.  Keys shorter than ``min_chars`` code points never count.  Exact
    repeats of a row count as one document; rows without an id are told apart
    by their text.  An empty table gives an empty table.

    With ``copies``, the groups that ``near_duplicates`` or ``near_copy_groups``
    finds, each group counts as one document.  So lines that only near-copies share stay, for a later step
    that keeps one of them.
    """
    return drop_lines(documents, dropped_line_bitmaps(documents, min_documents, min_chars, copies))


def drop_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Rebuild each text without the lines of its bitmap; see remove_shared_lines."""
    bitmaps = bitmaps.select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("dropped").alias("__dropped")
    )
    joined = documents.join(
        bitmaps,
        documents["doc_id"].eqNullSafe(bitmaps["__id"]) & (text_key("text") == bitmaps["__hash"]),
        "left",
    )
    word = F.col("__dropped")

    def stays(_line: Column, position: Column) -> Column:
        bits = F.coalesce(F.element_at(word, F.floor(position / BITS).cast("int")), F.lit(0))
        return F.getbit(bits, position % BITS) == 0

    lines = split_lines(F.col("text"))
    kept = F.when(word.isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    n_dropped = F.when(word.isNull(), F.lit(0)).otherwise(
        F.aggregate(F.map_values(word), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    )
    return joined.withColumns(
        {"n_lines": F.size(lines).cast("long"), "n_dropped": n_dropped.cast("long"), "text": kept}
    ).drop("__id", "__hash", "__dropped")
