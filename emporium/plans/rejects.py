"""Raw rows that the marketplace facts leave out, set aside with the reason."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.plans.marketplace import ITEM_ROLES, REVIEW_ROLES, distinct_orders
from emporium.sources.raw import RawTables
from emporium.sources.tables import Warehouse


class FactInput(NamedTuple):
    """The raw table of a fact, what tells an order's lines apart, and the times that a line needs."""

    table: str
    line: str
    times: tuple[str, ...] = ()


FACT_INPUTS = {
    "fact_orders": FactInput("order_items", "order_item_id", ITEM_ROLES),
    "fact_payments": FactInput("order_payments", "payment_sequential"),
    "fact_reviews": FactInput("order_reviews", "review_id", REVIEW_ROLES),
}


def rejected_rows(rows: DataFrame, orders: DataFrame, times: tuple[str, ...]) -> DataFrame:
    """Rows without an order, a status of their order or a time they need, and the first such ``reason``.

    Repeated rows are all returned; repeated orders change nothing.
    """
    known = distinct_orders(orders).select("order_id", F.col("order_status").alias("__status"), F.lit(True).alias("__known"))
    lacks_time = F.lit(False)
    for time in times:
        lacks_time = lacks_time | F.col(time).isNull()
    reason = (
        F.when(F.col("__known").isNull(), "no order")
        .when(F.col("__status").isNull(), "no status")
        .when(lacks_time, "no time")
    )
    found = rows.join(known, "order_id", "left").withColumn("reason", reason).where("reason IS NOT NULL")
    return found.select(*rows.columns, "reason")


def loaded_rows(rows: DataFrame, orders: DataFrame, times: tuple[str, ...]) -> DataFrame:
    """Rows that the fact takes over: complete ones with a known order that has a status."""
    known = distinct_orders(orders.where(F.col("order_status").isNotNull())).select("order_id")
    return rows.dropna(subset=list(times)).join(known, "order_id") if times else rows.join(known, "order_id")


def store_rejects(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Store the rejected rows of all facts, with all their columns and the reason, and account for every row.

    One table per raw input, ``rejected_<input>``.  Raises ``ValueError`` if the
    loaded and the rejected rows of a fact don't add up to its raw rows.
    Returns (fact_table, order_id, line_id, reason), one row per rejected row.
    """
    inputs = {fact: (raw.table(i.table), i) for fact, i in FACT_INPUTS.items()}
    warehouse.publish(
        {f"rejected_{i.table}": rejected_rows(rows, raw.order_headers, i.times) for rows, i in inputs.values()},
        stages=[[f"rejected_{i.table}" for _, i in inputs.values()]],
    )
    listed, counts = [], []
    for fact, (rows, i) in inputs.items():
        stored = warehouse.read(f"rejected_{i.table}")
        listed.append(stored.select(F.lit(fact).alias("fact_table"), "order_id", F.col(i.line).cast("string").alias("line_id"), "reason"))
        parts = {"raw": rows, "loaded": loaded_rows(rows, raw.order_headers, i.times), "rejected": stored}
        counts += [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(fact).alias("fact"), F.lit(part).alias("part"), "n") for part, df in parts.items()]
    check_account(_union(counts))
    return _union(listed)


def check_account(counts: DataFrame) -> None:
    """Raise ``ValueError`` unless loaded and rejected rows make up the raw rows, by (fact, part, n)."""
    rows: dict[str, dict[str, int]] = {}
    for r in counts.collect():
        rows.setdefault(r.fact, {})[r.part] = r.n
    for fact, n in rows.items():
        if n["loaded"] + n["rejected"] != n["raw"]:
            raise ValueError(f"{fact}: {n['loaded']} loaded and {n['rejected']} rejected rows of {n['raw']} raw rows")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
