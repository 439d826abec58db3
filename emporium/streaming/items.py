"""Order items read as a stream of arriving files.

``land_item_files`` appends each new file's rows to a Parquet table folder.
The file sink records every committed micro-batch in the table's own log and
the query's checkpoint records which files were read, so a restart resumes
where the last commit ended and every source row lands exactly once.

``seller_totals_stream`` keeps running per-seller totals in the streaming
state store (partial aggregation happens before the shuffle, so one very large
seller is combined map-side).  Each micro-batch emits the sellers it changed,
tagged with the batch id, to a changelog folder.  A batch replayed after a
restart starts from the state saved for the previous batch and reads the same
files, so it appends the same totals again; since the current totals are the
entry of the latest batch per seller, such repeats never change the result.
``compact_seller_totals`` folds the changelog into snapshots so that reading
the current totals does not grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.functions.money import MONEY
from emporium.sources.schemas import ORDER_ITEMS
from emporium.sources.tables import new_run_id

# The last batch that a snapshot covers, and its folder; marks without one name ``upto=<batch>``.
MARKS = "upto long, folder string"


def item_stream(spark: SparkSession, source: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of order items under ``source`` as a stream with the declared schema."""
    reader = spark.readStream.schema(ORDER_ITEMS).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def land_item_files(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start landing new item files from ``source`` into the Parquet folder ``target``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running.
    """
    writer = (
        item_stream(spark, source, files_per_batch=files_per_batch)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_landed_items(spark: SparkSession, target: str) -> DataFrame:
    """Rows committed by the landing stream (the file sink's log hides partial writes)."""
    return spark.read.schema(ORDER_ITEMS).parquet(target)


def seller_totals(items: DataFrame) -> DataFrame:
    """Items, exact price total and exact freight total per seller (batch or stream)."""
    return items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("price").cast(MONEY)).cast(MONEY).alias("total_price"),
        F.sum(F.col("freight_value").cast(MONEY)).cast(MONEY).alias("total_freight"),
    )


def seller_totals_stream(
    spark: SparkSession,
    source: str,
    changelog: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the running per-seller totals over item files arriving under ``source``."""

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        (
            updates.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("append")
            .parquet(changelog)
        )

    writer = (
        seller_totals(item_stream(spark, source, files_per_batch=files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest(log: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("items", "total_price", "total_freight", "batch_id"), F.col("batch_id")).alias("t")
    return log.groupBy("seller_id").agg(latest).select(
        "seller_id",
        F.col("t.items").cast("long").alias("items"),
        F.col("t.total_price").cast(MONEY).alias("total_price"),
        F.col("t.total_freight").cast(MONEY).alias("total_freight"),
        F.col("t.batch_id").alias("batch_id"),
    )


def _snapshot_batch(spark: SparkSession, snapshots: str | None) -> tuple[DataFrame | None, int]:
    """The newest complete snapshot under ``snapshots`` and the last batch it covers."""
    if not snapshots:
        return None, -1
    try:
        marks = spark.read.schema(MARKS).parquet(f"{snapshots}/_marks")
    except AnalysisException:
        return None, -1
    newest = marks.agg(F.max(F.struct("upto", "folder")).alias("mark")).first()["mark"]
    if newest is None:
        return None, -1
    return spark.read.parquet(f"{snapshots}/{newest['folder'] or 'upto=%d' % newest['upto']}"), newest["upto"]


def current_seller_totals(spark: SparkSession, changelog: str, snapshots: str | None = None) -> DataFrame:
    """Latest totals per seller: the newest snapshot plus changelog entries after it."""
    snapshot, upto = _snapshot_batch(spark, snapshots)
    log = spark.read.parquet(changelog).where(F.col("batch_id") > upto)
    rows = log if snapshot is None else snapshot.unionByName(log)
    return _latest(rows).drop("batch_id")


def compact_seller_totals(spark: SparkSession, changelog: str, snapshots: str) -> int:
    """Fold the changelog into a new snapshot of the latest totals per seller.

    Each run writes a folder of its own; a small mark written after it names the
    folder and makes it visible, so a reader never picks a partial snapshot and
    a stopped run can be repeated.  Later readers skip changelog entries up to
    that batch.  Returns the last batch covered.
    """
    snapshot, upto = _snapshot_batch(spark, snapshots)
    log = spark.read.parquet(changelog).where(F.col("batch_id") > upto)
    newest = log.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return upto
    rows = log.where(F.col("batch_id") <= newest)
    rows = rows if snapshot is None else snapshot.unionByName(rows)
    folder = new_run_id()
    _latest(rows).write.mode("errorifexists").parquet(f"{snapshots}/{folder}")
    spark.createDataFrame([(int(newest), folder)], MARKS).write.mode("append").parquet(f"{snapshots}/_marks")
    return newest
