"""Column expressions and saved tables that the corpus operators share."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it several times in ``body``.

    A lambda variable is bound once; a plain expression that a lambda refers
    to would be evaluated again for every element.
    """
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    pure = F.length(text) == F.octet_length(text)
    return F.when(pure, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def strip_white(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_words(text: Column) -> Column:
    """Words between runs of ASCII white space; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN), "")


def text_key(*columns: str) -> Column:
    """A 64-bit fingerprint that tells rows of one id with different texts apart."""
    return F.xxhash64(*columns)


_open_jobs: list[list[DataFrame]] = []


@contextmanager
def collect_saved(tables: list[DataFrame]) -> Iterator[None]:
    """Note all tables that are saved meanwhile in ``tables``, for their later release."""
    _open_jobs.append(tables)
    try:
        yield
    finally:
        _open_jobs.remove(tables)


def save(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame once below the session's checkpoint folder and read it back.

    This cuts the lineage on storage that every executor reaches, so a lost
    executor costs no recomputation, and it gives the planner the exact size:
    a join broadcasts the table only below spark.sql.autoBroadcastJoinThreshold.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    frame.write.parquet(path)
    saved = spark.read.schema(frame.schema).parquet(path)
    saved.saved_path = path
    for tables in _open_jobs:
        tables.append(saved)
    return saved


def release(saved: DataFrame) -> None:
    """Delete a table that ``save`` has written and that nothing reads any more."""
    path = saved.sparkSession._jvm.org.apache.hadoop.fs.Path(saved.saved_path)
    path.getFileSystem(saved.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
