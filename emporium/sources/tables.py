"""Table sinks: versioned overwrite, partitioned first load and key-based upsert.

Tables are Parquet files registered in the session catalog, one catalog
database per star so that the marketplace and catalog stars never overwrite
each other.  Every write goes to a new folder ``{root}/{database}/{table}/{run}``
and the catalog entry is repointed only after all tables of the run are
written.  A run that stops part way therefore leaves every table at its
previous version, and readers never see half a load.  Earlier version folders
are kept; removing them is a retention task for the storage owner.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from urllib.parse import unquote
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Table property that names the folder of a merge in progress.
MERGE = "emporium.merge"

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table or database name: {name!r}")
    return name


def new_run_id() -> str:
    """A sortable, unique folder name for one load."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """One catalog database whose tables live below a storage root.

    ``root`` defaults to the session's ``spark.sql.warehouse.dir``, the shared
    location a cluster configures for its tables.
    """

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark = spark
        self.database = _check_name(database)
        base = root or spark.conf.get("spark.sql.warehouse.dir")
        self.root = base.rstrip("/")

    # -- names and locations -------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{_check_name(table)}`"

    def location(self, table: str, run_id: str) -> str:
        return f"{self.root}/{self.database}/{_check_name(table)}/{run_id}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        """Scan a stored table by name, after completing a merge that was stopped."""
        pending = self._pending_merge(table)
        if pending:
            self._switch_partitions(table, pending)
        return self.spark.table(self.qualified(table))

    # -- writes ----------------------------------------------------------------
    def _ensure_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def _write(self, df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
        writer = df.write.mode("errorifexists").format("parquet")
        cols = list(partition_by)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.save(path)

    def _point(self, table: str, path: str, schema: StructType, partition_by: Iterable[str] = ()) -> None:
        """Switch the catalog to a new folder, with the declared columns.

        Partition values are text in folder names; the declared types keep
        ``01`` from being read as a number.
        """
        name, parts = self.qualified(table), list(partition_by)
        if self.exists(table) and not parts and _columns(self.read(table).schema) == _columns(schema):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(f"{self.database}.{table}")
            return
        # Catalog partitions carry their own locations and columns can't be
        # swapped in place, so the table is registered anew; dropping an
        # external table leaves its files in place.
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        by = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in parts)})" if parts else ""
        self.spark.sql(f"CREATE TABLE {name} ({_columns(schema)}) USING parquet{by} LOCATION '{path}'")
        if parts:
            self.spark.sql(f"REPAIR TABLE {name}")

    def _remove(self, path: str) -> None:
        """Delete a folder that this run has made."""
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def _is_there(self, path: str) -> bool:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        *,
        partition_by: Mapping[str, Iterable[str]] | None = None,
        run_id: str | None = None,
        stages: Sequence[Sequence[str]] | None = None,
        parallelism: int = 4,
    ) -> DataFrame:
        """Write ``tables`` and then switch the catalog to them.

        ``stages`` orders the writes: the tables of one stage are written
        concurrently (up to ``parallelism`` Spark jobs at once) and a stage
        starts when the previous one has finished.  By default each table is
        its own stage, in the given order.  Returns ``(table_name, row_count)``
        with the rows now readable from each stored table.  If a write fails,
        the folders that this call has made are removed and the stored tables
        stay as they were.
        """
        if not tables:
            raise ValueError("nothing to publish")
        partition_by = partition_by or {}
        run_id = run_id or new_run_id()
        groups = [list(g) for g in stages] if stages else [[t] for t in tables]
        unknown = {t for g in groups for t in g} ^ set(tables)
        if unknown:
            raise ValueError(f"stages and tables differ in: {sorted(unknown)}")
        self._ensure_database()
        paths = {t: self.location(t, run_id) for t in tables}

        def write(table: str) -> None:
            self._write(tables[table], paths[table], partition_by.get(table, ()))

        new = [path for path in paths.values() if not self._is_there(path)]
        try:
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                for group in groups:
                    for future in [pool.submit(write, t) for t in group]:
                        future.result()
        except BaseException:
            for path in new:  # the pool has ended, so no write is under way
                self._remove(path)
            raise
        for table, df in tables.items():
            self._point(table, paths[table], df.schema, partition_by.get(table, ()))
        return self.row_counts(list(tables))

    def overwrite(self, table: str, df: DataFrame, partition_by: Iterable[str] = ()) -> DataFrame:
        """Replace one table with ``df``; the previous version stays readable until the switch."""
        return self.publish({table: df}, partition_by={table: partition_by})

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """``(table_name, row_count)`` of stored tables, as one union of scans."""
        frames = [
            self.read(t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            for t in tables
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # -- upsert ----------------------------------------------------------------
    def upsert(
        self,
        table: str,
        batch: DataFrame,
        key: Iterable[str],
        partition_by: Iterable[str] = (),
    ) -> DataFrame:
        """Merge ``batch`` into ``table`` on ``key``.

        Matched rows take every column of the batch, unmatched batch rows are
        inserted and the other rows stay.  The first load creates the table
        partitioned by ``partition_by``.  A batch that holds a key twice is
        rejected, since a merge of it would be ambiguous; replaying a batch
        leaves the table unchanged.

        On a partitioned table only the touched partitions are rewritten: those
        the batch rows fall in and those holding rows the batch replaces (so a
        row whose partition value changes moves partition).  Their new contents
        are written once to a new folder.  One catalog statement then drops all
        touched partitions and one adds those that still hold rows, however
        many there are.  The table names the folder before, so a merge stopped
        between the two is completed by the next ``read`` or ``upsert``.  Other
        partitions are not read or written.
        """
        keys = list(key)
        parts = list(partition_by)
        repeated = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise ValueError(f"batch holds key {repeated[0].asDict()} more than once")
        if not self.exists(table):
            self.publish({table: batch}, partition_by={table: parts})
            return self.read(table)
        target = self.read(table)
        batch = batch.select(*target.columns)
        batch_keys = batch.select(*keys)
        if not parts:
            kept = target.join(batch_keys, on=keys, how="left_anti")
            self.publish({table: kept.unionByName(batch)})
            return self.read(table)
        replaced = target.join(batch_keys, on=keys, how="left_semi").select(*parts)
        touched = replaced.unionByName(batch.select(*parts)).distinct().collect()
        if not touched:
            return self.read(table)
        values = [tuple(r) for r in touched]
        kept = target.where(_any_partition(parts, values)).join(batch_keys, on=keys, how="left_anti")
        self.replace_partitions(table, kept.unionByName(batch), parts, values)
        return self.read(table)

    def replace_partitions(self, table: str, rows: DataFrame, partition_by: Iterable[str], touched: Iterable[tuple]) -> None:
        """Replace the contents of the ``touched`` partitions by ``rows``, which lie in these; other partitions stay.

        A touched partition without rows vanishes.
        """
        parts = list(partition_by)
        stored = self.read(table).schema
        path = self.location(table, new_run_id())
        self._write(rows, f"{path}/rows", parts)
        schema = StructType([stored[c] for c in parts])
        self.spark.createDataFrame(list(touched), schema).write.parquet(f"{path}/touched")
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ('{MERGE}' = '{path}')")
        self._switch_partitions(table, path)

    def _pending_merge(self, table: str) -> str | None:
        """The folder of a merge whose partitions the catalog may not show yet."""
        for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect():
            if row["key"] == MERGE and row["value"]:
                return row["value"]
        return None

    def _switch_partitions(self, table: str, path: str) -> None:
        """Point all partitions that a merge has rewritten at its folder; may be repeated."""
        name = self.qualified(table)
        schema = self.spark.table(name).schema
        touched = self.spark.read.parquet(f"{path}/touched")
        parts = touched.columns
        rows = self.spark.read.schema(schema).parquet(f"{path}/rows").select(*parts, F.col("_metadata.file_path").alias("f"))
        specs = {tuple(r): _partition_spec(parts, tuple(r)) for r in touched.collect()}
        added = []
        for r in rows.groupBy(*parts).agg(F.min("f").alias("f")).collect():
            # File paths come URL-encoded; the folder name itself is Spark's escaped form.
            folder = unquote(r["f"].rsplit("/", 1)[0]).replace("'", "\\'")
            added.append(f"{specs[tuple(r)[:-1]]} LOCATION '{folder}'")
        self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs.values())}")
        if added:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(added)}")
        self.spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ('{MERGE}')")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")


def _columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


def _any_partition(parts: list[str], values: list[tuple]) -> Column:
    """True for rows in any of the given partitions (NULL-safe on each column)."""
    if len(parts) == 1:
        col = F.col(parts[0])
        present = [v[0] for v in values if v[0] is not None]
        cond = col.isin(present) if present else F.lit(False)
        return (cond | col.isNull()) if any(v[0] is None for v in values) else cond
    cond = F.lit(False)
    for row in values:
        match = F.lit(True)
        for c, v in zip(parts, row):
            match = match & F.col(c).eqNullSafe(F.lit(v))
        cond = cond | match
    return cond


def _partition_spec(parts: list[str], values: tuple) -> str:
    return f"PARTITION ({', '.join(f'`{c}` = {_sql_literal(v)}' for c, v in zip(parts, values))})"


def _sql_literal(value) -> str:
    """A partition value written as a SQL literal for a partition spec."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"
