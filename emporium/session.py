"""Session-level settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Make calendar functions read instants in UTC.

    Order milestones are stored as UTC instants; every calendar attribute the
    warehouse derives (year, month, time of day, ...) is defined in UTC, so the
    jobs pin the session zone instead of depending on the machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    Operators that must materialise an intermediate result (for example the
    range partitions behind a distributed dense rank) write it there with
    ``DataFrame.checkpoint()``.  The folder must be on storage every executor
    can reach; it comes from ``spark.checkpoint.dir`` or from an earlier
    ``SparkContext.setCheckpointDir`` call.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared location"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
