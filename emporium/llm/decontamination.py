"""Removal of benchmark passages from training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.native import ascii_lower, let, save, text_key

#: Everything that is no word character: ASCII other than digits and letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def item_words(text: Column) -> Column:
    """Lower-cased (A-Z) words of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), f"{SEPARATOR}+"), "")


def _starts(words: Column, length: int, step: int = 1) -> Column:
    """Positions at which ``length`` words start, every ``step`` words."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _probes(words: Column, length: int, size: int, step: int = 1) -> Column:
    """Hashes of ``size`` words each, for windows of ``length`` words."""
    return F.transform(
        _starts(words, size, step),
        lambda start: F.xxhash64(F.lit(length), *[F.get(words, start + i) for i in range(size)]),
    )


def _occurrences(words: Column, length: int) -> Column:
    return F.transform(
        _starts(words, length), lambda start: F.struct(start.alias("start"), F.lit(length).alias("length"))
    )


def _probe_shape(length: int) -> tuple[int, int]:
    """Words per probe and step between probes for windows of ``length`` words.

    Any occurrence of the window holds a whole probe that starts at a multiple
    of the step, as size + step - 1 <= length.
    """
    size = (length + 1) // 2
    return size, length - size + 1


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """One row per distinct window: (length, window, items).

    An item with fewer than ``window`` words is one window by itself; an item
    without words has none.
    """
    words = benchmark.select("item_id", item_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    return (
        words.select(
            "item_id", "words", length.alias("length"),
            F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"),
        )
        .groupBy("length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )


def find_benchmark_words(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document lie inside a benchmark window.

    A first scan looks up a hash of every few words in the benchmark's hash set,
    a broadcast as long as the set is below the session's broadcast threshold.
    Only documents with a hit are read again, and there every window is compared
    word by word.

    Returns one row per distinct (doc_id, text): doc_id, text_hash, n_words,
    ``hits`` (sorted positions of the words hit, from 0) and ``items`` (ids of
    the items found, as sorted strings).  NULL texts have no words; an empty
    benchmark hits nothing.
    """
    windows = save(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = [row[0] for row in windows.select("length").distinct().collect()]  # at most `window` values
    shapes = [(n, *_probe_shape(n)) for n in sorted(lengths)]

    texts = documents.select("doc_id", "text", text_key("text").alias("text_hash"))
    profile = texts.select("doc_id", "text_hash", item_words(F.col("text")).alias("words"))
    none = F.array().cast("array<bigint>")
    probes = let(
        F.col("words"),
        lambda words: F.concat(none, *[_probes(words, n, size, step) for n, size, step in shapes]),
    )
    known = none
    for n, size, _ in shapes:
        known = F.when(F.col("length") == n, _probes(F.col("window"), n, size)).otherwise(known)
    probe_set = save(windows.select(F.explode(known).alias("probe")).distinct(), "benchmark-probes")
    scanned = save(
        profile.select(
            "doc_id", "text_hash", F.size("words").alias("n_words"), F.explode_outer(probes).alias("probe")
        )
        .join(probe_set.withColumn("found", F.lit(True)), "probe", "left")
        .groupBy("doc_id", "text_hash")
        .agg(F.max("n_words").cast("long").alias("n_words"), F.bool_or("found").alias("suspect")),
        "benchmark-scan",
    )
    # A table of its own, whose size Spark knows: texts are not shuffled to meet a few suspects.
    suspects = save(
        scanned.where("suspect").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), "suspects"
    )
    occurrences = F.concat(
        F.array().cast("array<struct<start:int,length:int>>"),
        *[_occurrences(F.col("words"), n) for n, _, _ in shapes],
    )
    found = (
        profile.join(
            suspects, profile["doc_id"].eqNullSafe(suspects["_id"]) & (profile["text_hash"] == suspects["_hash"]), "left_semi"
        )
        .select("doc_id", "text_hash", "words", F.explode(occurrences).alias("at"))
        .select("doc_id", "text_hash", "at", F.col("at.length").alias("length"),
                F.slice("words", F.col("at.start") + 1, F.col("at.length")).alias("window"))
        .join(windows, ["length", "window"])
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("at").alias("at"), F.collect_set("items").alias("items"))
        .select(
            F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
            F.sort_array(F.array_distinct(F.flatten(F.transform(
                "at", lambda a: F.sequence(a["start"], a["start"] + a["length"] - 1))))).alias("hits"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )
    return scanned.join(
        found, scanned["doc_id"].eqNullSafe(found["_id"]) & (scanned["text_hash"] == found["_hash"]), "left"
    ).select(
        "doc_id", "text_hash", "n_words",
        F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, whole_documents: bool = True
) -> DataFrame:
    """Remove contaminated documents, or only the words that were hit.

    Keeps the columns of ``documents``.  With ``whole_documents=False`` each hit
    word goes together with the separators before it, and the rest of the text
    stays as it is.
    """
    hits = find_benchmark_words(documents, benchmark, window).where(F.size("hits") > 0).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("hits").alias("__hits")
    )
    hits = save(hits.drop("__hits") if whole_documents else hits, "benchmark-hits")
    same = documents["doc_id"].eqNullSafe(hits["__id"]) & (text_key("text") == hits["__hash"])
    if whole_documents:
        return documents.join(hits, same, "left_anti")
    # A last piece without a word holds the separators at the end of the text.
    pieces = F.regexp_extract_all("text", F.lit(f"({SEPARATOR}*{WORD}+|{SEPARATOR}+$)"), F.lit(1))
    hit = F.map_from_arrays("__hits", F.array_repeat(F.lit(True), F.size("__hits")))
    cleaned = let(hit, lambda hit: F.array_join(
        F.filter(pieces, lambda _piece, i: F.element_at(hit, i).isNull()), ""))
    return documents.join(hits, same, "left").withColumn(
        "text", F.when(F.col("__hits").isNull(), F.col("text")).otherwise(cleaned)
    ).drop("__id", "__hash", "__hits")
