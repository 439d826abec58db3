"""Delimited-text scans.

Typed scans bind columns by position to a declared schema: a field that does
not parse as its type becomes NULL (Spark's PERMISSIVE mode).  Files that may
hold quoted line breaks are read in multi-line mode, which Spark cannot split
inside one file, so such inputs should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Accepts whole seconds and up to microsecond fractions.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV into ``schema`` by column position, skipping the header line.

    Quotes are ``"`` and a quote inside a quoted field is doubled; an empty
    unquoted field is NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with names from the header and each column's type inferred from its values.

    Inference costs one extra pass over the file; whole numbers in 32-bit
    range become ``int``, other numbers ``double``, anything else ``string``.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def read_string_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with names from the header and every column kept as its text."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header-first CSV that ``read_typed_csv`` reads back unchanged.

    NULL is an empty unquoted field and an empty string is ``""``, so the two
    survive the round trip as far as the reader allows.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
