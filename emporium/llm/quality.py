"""Quality rules over whole documents, with a cross-document line frequency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.lines import drop_lines, held_by_groups, line_bitmaps, line_key, split_lines
from emporium.llm.native import let, save, split_words, strip_white, text_key

SYMBOLS = "[#*$%&|<>]"


def _repeated_words(words: Column, window: int = 3) -> Column:
    """Words covered by windows that occur at least twice in the text."""
    starts = F.when(F.size(words) >= window, F.sequence(F.lit(0), F.size(words) - window)).otherwise(
        F.array().cast("array<int>")
    )
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ranked, lambda r: F.filter(r, lambda x, k: F.coalesce(
            (F.get(r, k - 1)["h"] == x["h"]) | (F.get(r, k + 1)["h"] == x["h"]),
            F.get(r, k - 1)["h"] == x["h"], F.get(r, k + 1)["h"] == x["h"], F.lit(False))))
        places = F.flatten(F.transform(twice, lambda x: F.array(*[x["i"] + k for k in range(window)])))
        return F.size(F.array_distinct(places))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts per document: words, their characters, symbols, repeated lines and words.

    Keeps doc_id and adds text_hash and ``base_failed``: under 50 words, or more
    than half of the words in three-word windows that the text repeats.
    """
    lines = F.filter(split_lines(F.col("text")), lambda line: strip_white(line) != "")
    measured = documents.select("doc_id", "text", text_key("text").alias("text_hash")).select(
        "doc_id",
        "text_hash",
        let(
            split_words(F.col("text")),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
            ),
        ).alias("of_words"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    return measured.select("doc_id", "text_hash", "of_words.*", "n_symbols", "n_dup_lines").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )


def boilerplate_lines(documents: DataFrame, max_documents: int = 20, copies: DataFrame | None = None) -> DataFrame:
    """Lines that too many documents of one host (``source``) hold.

    A normalised line is above the limit when more than ``max_documents``
    different texts of the host hold it, whatever else these have in common:
    a site's template counts in full however much of a document it is.  Exact
    copies of one text count once.  With ``copies``, the groups that
    ``near_duplicates`` or ``near_copy_groups`` finds, each group counts once, so that a text with many
    edited copies is not lost before a later step keeps one of them.

    Returns (doc_id, text_hash, position, n_words), one row per such line.
    Documents without a source form one host.
    """
    host = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = save(
        documents.select(
            "doc_id",
            text_key("text").alias("text_hash"),
            host.alias("host"),
            F.posexplode(F.transform(split_lines(F.col("text")), lambda line: F.struct(
                F.xxhash64(line_key(line)).alias("line"), F.size(split_words(line)).alias("n_words")))).alias("position", "at"),
        )
        .where("at.n_words > 0")
        .select("doc_id", "text_hash", "position", "at.n_words", F.xxhash64("host", "at.line").alias("line")),
        "host-lines",
    )
    above = save(
        rows.select("line", "text_hash").distinct()
        .groupBy("line").agg(F.count(F.lit(1)).alias("texts"))
        .where(F.col("texts") > max_documents)
        .select("line"),
        "boilerplate",
    )
    if copies is not None:
        above = save(held_by_groups(rows.join(above, "line"), copies, max_documents + 1), "boilerplate")
    return rows.join(above, "line").select("doc_id", "text_hash", "position", "n_words")


def judge_documents(documents: DataFrame, boilerplate: DataFrame, max_removed_percent: int = 80) -> DataFrame:
    """Measures and verdict per document.

    ``kept`` is false for documents that fail the base rules or are depleted:
    more than ``max_removed_percent`` of their words stand in boilerplate lines.
    NULL and empty texts have no words and fail.  Exact repeats of a row give
    one row each.
    """
    removed = boilerplate.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "position").agg(
        F.max("n_words").alias("n_words")
    ).groupBy("_id", "_hash").agg(F.sum("n_words").alias("n_removed_words"))
    measures = text_measures(documents)
    return measures.join(
        removed, measures["doc_id"].eqNullSafe(removed["_id"]) & (measures["text_hash"] == removed["_hash"]), "left"
    ).drop("_id", "_hash").withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)).cast("long")).withColumn(
        "kept",
        ~F.col("base_failed") & (100 * F.col("n_removed_words") <= max_removed_percent * F.col("n_words")),
    )


def apply_quality_rules(
    documents: DataFrame, max_documents: int = 20, max_removed_percent: int = 80, copies: DataFrame | None = None
) -> DataFrame:
    """Keep good documents, without their boilerplate lines.

    Keeps the columns of ``documents``; a repeated row stays repeated.  For
    ``copies`` see boilerplate_lines.
    """
    boilerplate = save(boilerplate_lines(documents, max_documents, copies), "boilerplate-places")
    verdicts = judge_documents(documents, boilerplate, max_removed_percent).where("kept").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")
    ).distinct()
    kept = documents.join(
        verdicts, documents["doc_id"].eqNullSafe(verdicts["__id"]) & (text_key("text") == verdicts["__hash"]), "left_semi"
    )
    return drop_lines(kept, line_bitmaps(boilerplate)).select(*documents.columns)
