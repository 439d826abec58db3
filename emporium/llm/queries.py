"""Entry points over the corpus tables: ``(spark, source) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    decontamination, language_model, lines, manifest, near_duplicates, packing, quality, repeats, sharding, toxicity,
    urls, warc, whitening,
)
from emporium.session import checkpoint_dir


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Per document: words inside benchmark windows, and the items found."""
    found = decontamination.find_benchmark_words(read(spark, source, "documents"), read(spark, source, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def shared_line_removal(spark: SparkSession, source: str) -> DataFrame:
    """Per document: lines dropped because ten or more documents hold them."""
    kept = lines.remove_shared_lines(read(spark, source, "documents"), min_documents=10, min_chars=1)
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Per document: text measures, base rules and the verdict on depleted documents."""
    documents = read(spark, source, "documents")
    judged = quality.judge_documents(documents, quality.boilerplate_lines(documents))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_removed_words",
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its group of documents that share 80 % of their word pairs."""
    return near_duplicates.near_duplicates(read(spark, source, "documents"), words=2, percent=80)


def shuffled_shards(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its place in a uniform shuffle into eight shards of equal counts."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Per piece of a document: its place in training sequences of 4,096 tokens.

    ``tokenizers`` is the folder of the vocabulary files, by default that named
    by the environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = packing.token_pieces(read(spark, source, "documents"), f"{folder}/word_bpe_49k.json")
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(digests)


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and list the records."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex[:12]}"
    warc.write_pages(read(spark, source, "pages"), path, date="2024-01-01T00:00:00Z")

    def page(column: str) -> Column:
        return F.regexp_extract(column, "^urn:x-page:(-?[0-9]+)$", 1).try_cast("long")

    return warc.resolve_revisits(warc.read_archives(spark, path)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Per document: what is left without 400-byte strings that occur elsewhere."""
    kept = repeats.remove_repeats(read(spark, source, "documents"), length=400)
    return kept.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its log10 probability; a tenth of the documents is held out of the training."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return language_model.score_documents(read(spark, source, "documents"), learn).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def toxic_documents(spark: SparkSession, source: str) -> DataFrame:
    """Per document: how toxic it is; a quarter of the documents is held out of the training."""
    documents = read(spark, source, "documents")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = toxicity.fit_toxicity(*toxicity.labelled_sample(documents, read(spark, source, "labels").where(part != 2)))
    return toxicity.score_toxicity(documents, model).select("doc_id", (part == 2).alias("held_out"), "score", "predicted")


URL_RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Per embedding and component: its coordinate on the 32 leading components, scaled to variance 1.

    ``deviation`` is null where the exact value is beyond 64 bits.
    """
    found = whitening.whiten(read(spark, source, "embeddings"), components=32)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def judged_urls(spark: SparkSession, source: str) -> DataFrame:
    """Per page: whether its URL is allowed, by rule or by how it reads."""
    return urls.judge_urls(read(spark, source, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )


def document_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its place in the hash tree of all, checked on a copy whose line feeds are lost in every other text."""
    documents = read(spark, source, "documents")

    def digest(text: Column) -> Column:
        return manifest.row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text])

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(altered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    built = manifest.build_manifest(documents, "source", "doc_id", digest(F.col("text")), copy=digest(text))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return built.withColumn("folded_root", manifest.fold(F.col("copy"), F.col("path"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
