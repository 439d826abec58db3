"""Prepare documents for training: five stages, each written before the next one reads it.

Rejects poor documents, drops lines that many documents share, keeps one of each
group of near-duplicates, removes documents with benchmark passages, and packs
the rest into training sequences.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from emporium.llm import copies, decontamination, lines, near_duplicates, packing, quality
from emporium.llm.native import collect_saved, release
from emporium.session import checkpoint_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_saved: list[DataFrame] = []


def tidy(stage: Stage) -> Stage:
    """Delete the working tables of the stage before: its result is written once the next one starts."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        while _saved:
            release(_saved.pop())
        with collect_saved(_saved):
            return stage(spark, docs, sf_dir)

    return run_stage


@tidy
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject poor documents and cut boilerplate.

    Near-copies count as one document here and in the next stage; the third
    keeps one of each group.
    """
    return quality.apply_quality_rules(docs, copies=copies.near_copy_groups(docs))


@tidy
def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more different documents hold."""
    found = lines.remove_shared_lines(docs, min_documents=10, copies=copies.near_copy_groups(docs))
    return found.select(*docs.columns)


@tidy
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, words=5, percent=80)


@tidy
def benchmark_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark."""
    return decontamination.remove_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@tidy
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of at most 4,096 token ids, two bytes each, with their place in a sequence."""
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return packing.pack_pieces(packing.token_pieces(docs, vocabulary, id_bytes=2))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", benchmark_removal),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is a Parquet table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
