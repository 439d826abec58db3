"""Dense ranks and row ids that scale past one task.

A global ``row_number()`` or ``dense_rank()`` window without ``PARTITION BY``
moves every row into a single task.  Here ranking works on the distinct
values: they are range-partitioned and sorted, the partitions are saved with a reliable
checkpoint (range bounds come from sampling, so they must be fixed once), and
each row's position is its partition's running offset plus its index inside
the partition.  Only one count per partition reaches Spark's driver.

The ranked value table knows its exact row count and byte size, so joining it
back to the data is a broadcast only when that size is proven small, and a
shuffle join otherwise.  NULL keys are given their rank directly instead of
being joined, so a column that is mostly NULL does not skew the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from emporium.session import checkpoint_dir

_MID = "__emporium_mid"
_PART = "__emporium_part"
_OFFSET = "__emporium_offset"

# Partition offsets up to this many are inlined as a constant; more are broadcast.
MAX_INLINE_OFFSETS = 10_000
_KEY = "__emporium_key"
_LOW_BITS = (1 << 33) - 1

# Upper bound on rows of a ranked table that may be broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def _broadcast_bytes(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def _index_checkpointed(saved: DataFrame, name: str, start: int, stats_by: list[Column], extra_stats: list[Column]):
    """Number the rows of a checkpointed frame by partition offset plus position.

    Returns the indexed frame, the row count and the per-partition statistics
    (one small row per partition and ``stats_by`` group).
    """
    tagged = saved.withColumn(_MID, F.monotonically_increasing_id())
    part = F.shiftright(F.col(_MID), 33)
    stats = (
        tagged.groupBy(part.alias("p"), *stats_by)
        .agg(F.count(F.lit(1)).alias("n"), *extra_stats)
        .collect()
    )
    per_part: dict[int, int] = {}
    for r in stats:
        per_part[r["p"]] = per_part.get(r["p"], 0) + r["n"]
    last = max(per_part) if per_part else -1
    offsets, running = [], start
    for p in range(last + 1):
        offsets.append(running)
        running += per_part.get(p, 0)
    rows = running - start
    position = F.col(_MID).bitwiseAND(F.lit(_LOW_BITS))
    if not offsets:
        indexed = tagged.withColumn(name, F.lit(start).cast("long"))
    elif len(offsets) <= MAX_INLINE_OFFSETS:
        offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), (part + 1).cast("int"))
        indexed = tagged.withColumn(name, (offset + position).cast("long"))
    else:
        # Many partitions: ship the offsets once per executor as a broadcast
        # table instead of inside every task; the broadcast join keeps the
        # partitions and row order of the numbered side.
        table = saved.sparkSession.createDataFrame(list(enumerate(offsets)), f"{_PART} long, {_OFFSET} long")
        indexed = (
            tagged.withColumn(_PART, part)
            .join(F.broadcast(table), _PART, "left")
            .withColumn(name, (F.col(_OFFSET) + position).cast("long"))
            .drop(_PART, _OFFSET)
        )
    return indexed.drop(_MID), rows, stats


def with_row_index(
    df: DataFrame, name: str = "id", start: int = 0, *, saved: bool = False
) -> tuple[DataFrame, int]:
    """Add ``name``: distinct consecutive longs ``start .. start+n-1``.

    The order of ids follows the partitions of ``df`` and the row order inside
    them.  ``saved=True`` says ``df`` is itself the result of a reliable
    checkpoint, whose partitions are already fixed, so no second copy is
    written.  Returns the indexed frame and ``n``.
    """
    if not saved:
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    saved = df
    indexed, rows, _ = _index_checkpointed(saved, name, start, [], [])
    return indexed, rows


@dataclass(frozen=True)
class RankedValues:
    """Distinct values of one column with their dense rank.

    ``frame`` holds ``value`` (the column's type) and ``rank`` (int, from 1);
    when several kinds were ranked together it also holds ``kind`` and covers
    all of them, and ``kind`` names the one this object stands for.
    ``null_rank`` is the rank of NULL, or None when no NULL occurs.
    ``lookup_rows`` and ``value_bytes`` measure the whole ``frame``.
    """

    frame: DataFrame
    rows: int
    null_rank: int | None
    value_bytes: int | None
    kind: str | None = None
    lookup_rows: int | None = None

    @property
    def values(self) -> DataFrame:
        """``value, rank`` of this kind only."""
        if self.kind is None:
            return self.frame.select("value", "rank")
        return self.frame.where(F.col("kind") == F.lit(self.kind)).select("value", "rank")

    def broadcastable(self) -> bool:
        rows = self.lookup_rows if self.lookup_rows is not None else self.rows
        if rows > MAX_BROADCAST_ROWS or self.value_bytes is None:
            return False
        return self.value_bytes + 32 * rows <= _broadcast_bytes(self.frame)


def _fixed_width(data_type) -> int | None:
    """Upper bound on bytes per value of a fixed-width atomic type; None for variable width."""
    if isinstance(data_type, (ArrayType, MapType, StructType, StringType, BinaryType)):
        return None
    return 16


def _ranked(df: DataFrame, kinds: Column | None, value: Column, descending: bool, partitions: int | None):
    """Distinct values (per kind) numbered in order; returns (frame, rows, stats, is_text)."""
    cols = ([kinds.alias("kind")] if kinds is not None else []) + [value.alias("value")]
    distinct = df.select(*cols).distinct()
    v = F.col("value").desc_nulls_last() if descending else F.col("value").asc_nulls_first()
    order = ([F.col("kind").asc_nulls_first()] if kinds is not None else []) + [v]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = distinct.repartitionByRange(n, *order).sortWithinPartitions(*order)
    checkpoint_dir(df.sparkSession)
    saved = ranged.checkpoint(eager=True)
    is_text = isinstance(saved.schema["value"].dataType, StringType)
    extra = [F.count_if(F.col("value").isNull()).alias("nulls")]
    if is_text:
        extra.append(F.sum(F.octet_length("value")).alias("bytes"))
    by = [F.col("kind")] if kinds is not None else []
    indexed, rows, stats = _index_checkpointed(saved, "rank", 1, by, extra)
    return indexed, rows, stats, is_text


def dense_rank_values(
    df: DataFrame,
    col: str | Column,
    *,
    descending: bool = False,
    partitions: int | None = None,
) -> RankedValues:
    """Rank the distinct values of ``col`` densely from 1.

    Ascending order puts NULL first; descending order puts it last.  Strings
    compare by code point, arrays element by element (a prefix first) and
    structs field by field.
    """
    value = F.col(col) if isinstance(col, str) else col
    indexed, rows, stats, is_text = _ranked(df, None, value, descending, partitions)
    null_rank = None
    if any(s["nulls"] for s in stats):
        null_rank = rows if descending else 1
    if is_text:
        value_bytes = sum(s["bytes"] or 0 for s in stats)
    else:
        width = _fixed_width(indexed.schema["value"].dataType)
        value_bytes = None if width is None else width * rows
    frame = indexed.select("value", F.col("rank").cast("int").alias("rank"))
    return RankedValues(frame, rows, null_rank, value_bytes)


def dense_rank_by_kind(df: DataFrame, kind: str | Column, col: str | Column, *, partitions: int | None = None) -> dict[str, RankedValues]:
    """Rank values separately within each kind, in one distributed pass.

    ``df`` holds ``(kind, value)`` rows, for example one row per posting and
    category level.  Distinct pairs are sorted by kind, then value (NULL
    first), so every kind owns a contiguous run of positions and its dense
    rank is the position minus the run's start.  One checkpoint serves all
    kinds.  ``kind`` must take few values (it labels what is ranked); the
    result maps each kind to its ranked values.
    """
    kinds = F.col(kind) if isinstance(kind, str) else kind
    value = F.col(col) if isinstance(col, str) else col
    indexed, _, stats, is_text = _ranked(df, kinds, value, False, partitions)
    sizes: dict[str, int] = {}
    nulls: dict[str, int] = {}
    nbytes: dict[str, int] = {}
    for s in stats:
        k = s["kind"]
        sizes[k] = sizes.get(k, 0) + s["n"]
        nulls[k] = nulls.get(k, 0) + s["nulls"]
        nbytes[k] = nbytes.get(k, 0) + ((s["bytes"] or 0) if is_text else 0)
    if not sizes:
        return {}
    starts, start = {}, 1
    for k in sorted(sizes, key=lambda x: (x is not None, x)):
        starts[k] = start - 1
        start += sizes[k]
    shift = F.create_map(*[x for k, v in starts.items() for x in (F.lit(k), F.lit(v))])
    frame = indexed.select("kind", "value", (F.col("rank") - shift[F.col("kind")]).cast("int").alias("rank"))
    # Saved ranks are cheap to filter, so each kind gets its own lookup, broadcast
    # when that kind alone is proven small and shuffled otherwise.
    return {
        k: RankedValues(
            frame.where(F.col("kind") == F.lit(k)).select("value", "rank"),
            sizes[k],
            1 if nulls[k] else None,
            nbytes[k] if is_text else None,
        )
        for k in sizes
    }


_RANK = "__emporium_rank"
_KIND = "__emporium_kind"


def attach_rank(df: DataFrame, col: str, ranked: RankedValues, name: str) -> DataFrame:
    """Add ``name``, the rank of ``df[col]`` in ``ranked``.

    Non-NULL values are joined (broadcast when ``ranked`` is proven small,
    a shuffle join otherwise); NULL takes ``ranked.null_rank`` directly.  The
    lookup side is the same plan whatever ``col``, ``name`` or kind is looked
    up, so several lookups into one ranking share a single broadcast or
    shuffle.
    """
    keys = [F.col("kind").alias(_KIND)] if ranked.kind is not None else []
    lookup = ranked.frame.where(F.col("value").isNotNull()).select(
        *keys, F.col("value").alias(_KEY), F.col("rank").alias(_RANK)
    )
    if ranked.broadcastable():
        lookup = F.broadcast(lookup)
    cond = F.col(col) == F.col(_KEY)
    if ranked.kind is not None:
        cond = cond & (F.col(_KIND) == F.lit(ranked.kind))
    joined = df.join(lookup, cond, "left").drop(_KEY, *([_KIND] if keys else []))
    rank = F.col(_RANK)
    if ranked.null_rank is not None:
        rank = F.when(F.col(col).isNull(), F.lit(ranked.null_rank)).otherwise(rank)
    return joined.withColumn(name, rank).drop(_RANK)


def attach_ranks(
    df: DataFrame,
    key: str | list[str],
    cols: dict[str, str],
    ranked: RankedValues,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add one rank column per entry of ``cols`` (value column -> output name).

    ``key`` (one column or several) must identify the rows of ``df``; rows
    that repeat a key whole get the same ranks.  A ranking proven small is broadcast and
    each column looked up in turn (one broadcast, reused).  Otherwise the
    values are unpivoted into narrow ``(key, column, value)`` rows, joined to
    the ranking once, and pivoted back by ``key``: two shuffles of narrow rows
    instead of one shuffle of the wide rows per column.  ``source`` may give
    the narrow rows from a cheaper frame with the same key and values (for
    example before de-duplication, as copies pivot to the same ranks).  NULL
    values give NULL ranks unless ``ranked`` has a NULL rank.
    """
    if ranked.broadcastable() or len(cols) == 1:
        out = df
        for col, name in cols.items():
            out = attach_rank(out, col, ranked, name)
        return out
    keys = [key] if isinstance(key, str) else list(key)
    names = list(cols.values())
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("v")) for i, c in enumerate(cols)])
    narrow = (source if source is not None else df).select(*keys, F.inline(pairs)).where(F.col("v").isNotNull())
    ranks = narrow.join(
        ranked.frame.select(F.col("value").alias("v"), F.col("rank").alias(_RANK)), on="v", how="inner"
    )
    wide = ranks.groupBy(*keys).agg(
        *[F.max(F.when(F.col("i") == F.lit(i), F.col(_RANK))).alias(n) for i, n in enumerate(names)]
    )
    out = df.join(wide, on=keys, how="left")
    if ranked.null_rank is not None:
        out = out.withColumns(
            {n: F.when(F.col(c).isNull(), F.lit(ranked.null_rank)).otherwise(F.col(n)) for c, n in cols.items()}
        )
    return out


def attach_rank_by_kind(
    df: DataFrame, kind_col: str, col: str, ranked: dict[str, RankedValues], name: str
) -> DataFrame:
    """Add ``name``, the rank of ``df[col]`` within the kind named by ``df[kind_col]``.

    ``ranked`` is a ``dense_rank_by_kind`` result; all kinds are looked up
    with one join on (kind, value).  A NULL value ranks 1 (NULL sorts first
    in every kind that has one).
    """
    parts = list(ranked.items())
    if parts and all(r.kind is not None for _, r in parts):
        table = parts[0][1].frame.select("kind", "value", "rank")
    else:
        table = None
        for k, r in parts:
            part = r.values.select(F.lit(k).alias("kind"), "value", "rank")
            table = part if table is None else table.unionByName(part)
    rows = sum(r.rows for _, r in parts)
    sizes = [r.value_bytes for _, r in parts]
    total_bytes = None if any(b is None for b in sizes) else sum(sizes)
    lookup = table.where(F.col("value").isNotNull()).select(
        F.col("kind").alias(_KIND), F.col("value").alias(_KEY), F.col("rank").alias(_RANK)
    )
    if RankedValues(table, rows, None, total_bytes).broadcastable():
        lookup = F.broadcast(lookup)
    cond = (F.col(kind_col) == F.col(_KIND)) & (F.col(col) == F.col(_KEY))
    joined = df.join(lookup, cond, "left").drop(_KEY, _KIND)
    rank = F.when(F.col(col).isNull(), F.lit(1)).otherwise(F.col(_RANK))
    return joined.withColumn(name, rank).drop(_RANK)


def dimension_from_ranks(ranked: RankedValues, rank_name: str, value_name: str) -> DataFrame:
    """Dimension rows ``(id, <rank_name>, <value_name>)`` with ``id = rank - 1``."""
    return ranked.values.select(
        (F.col("rank") - 1).cast("long").alias("id"),
        F.col("rank").alias(rank_name),
        F.col("value").alias(value_name),
    )
