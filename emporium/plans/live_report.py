"""The order performance report as a stored table that batches of orders keep current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.money import units
from emporium.plans.marketplace import distinct_customers, distinct_orders
from emporium.plans.reports import DELIVERED, PERFORMANCE_PERIODS, PLACE_KEYS, performance_of_orders, period_keys
from emporium.session import checkpoint_dir
from emporium.sources.tables import Warehouse

GROUP = (*PERFORMANCE_PERIODS, *PLACE_KEYS)
MONTH = "delivery_month"
HEADER = ("order_status", "order_purchase_timestamp", DELIVERED, "order_estimated_delivery_date", "customer_state", "customer_city")
TOTALS = ("lines", "price", "freight", "freight_lines")


def order_totals(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order's dates, place and item totals, as structs ``header`` and ``totals``.

    ``totals`` is NULL for an order without items; orders without a customer drop.
    """
    sold = items.where("shipping_limit_date IS NOT NULL").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(units("price")).alias("price"),
        F.sum(units("freight_value")).alias("freight"),
        F.count("freight_value").alias("freight_lines"),
    )
    placed = distinct_orders(orders).join(
        distinct_customers(customers).select("customer_id", "customer_state", "customer_city"), "customer_id"
    )
    totals = F.when(F.col("lines").isNotNull(), F.struct(*TOTALS)).alias("totals")
    return placed.join(sold, "order_id", "left").select("order_id", F.struct(*HEADER).alias("header"), totals)


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per order: its header from the latest batch, its items from the latest batch that holds some."""
    items_batch = F.when(F.col("totals").isNotNull(), F.col("batch"))
    return versions.groupBy("order_id").agg(
        F.max_by("header", "batch").alias("header"), F.max_by("totals", items_batch).alias("totals"), F.max("batch").alias("batch")
    )


def _grouped(orders: DataFrame) -> DataFrame:
    """Orders that count in the report, with the columns of their report row's key."""
    counted = orders.where("totals IS NOT NULL AND header.order_status IS NOT NULL")
    return counted.select("order_id", "header.*", "totals.*").withColumns(dict(zip(PERFORMANCE_PERIODS, period_keys(PERFORMANCE_PERIODS))))


def _same_group(other: DataFrame, mine: DataFrame) -> Column:
    same = F.lit(True)
    for c in GROUP:
        same = same & mine[c].eqNullSafe(other[f"__{c}"])
    return same


class LiveOrderReport:
    """A stored order performance report, changed only where a batch of orders touches it.

    Besides the report, the newest version of each order is kept with its item
    totals, both by delivery month.  A batch brings new orders with all their
    items, or changed orders with or without them.  Its number says how new it
    is: a version never replaces one from a later batch, so a batch may be
    loaded again at any time.

    The report is written before the orders.  A load that stops in between
    still finds the former versions when it is repeated, and with them the
    report rows that the orders leave.
    """

    ORDERS = "report_orders"
    REPORT = "order_performance_report"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def read(self) -> DataFrame:
        """The report without its storage column."""
        return self.warehouse.read(self.REPORT).drop(MONTH)

    def load(self, batch: int, orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
        """Merge batch number ``batch`` and return the whole report."""
        checkpoint_dir(self.warehouse.spark)
        month = F.date_format(F.col("header")[DELIVERED], "yyyyMM")
        came = order_totals(orders, items, customers).withColumn("batch", F.lit(batch)).withColumn(MONTH, month).checkpoint()
        stored = self.warehouse.read(self.ORDERS) if self.warehouse.exists(self.ORDERS) else came.limit(0)
        stored = stored.select(*came.columns)
        former = stored.join(came.select("order_id"), "order_id", "left_semi").select(*came.columns).checkpoint()
        renewed = newest_versions(former.unionByName(came)).withColumn(MONTH, month).checkpoint()
        self._renew_report(stored, former, renewed)
        self.warehouse.upsert(self.ORDERS, renewed, ["order_id"], [MONTH])
        return self.read()

    def _renew_report(self, stored: DataFrame, former: DataFrame, renewed: DataFrame) -> None:
        """Compute the report rows anew that orders enter, leave or stay in with other values."""
        moved = former.unionByName(renewed.select(*former.columns))
        touched = _grouped(moved).select(*[F.col(c).alias(f"__{c}") for c in GROUP]).distinct()
        months = [r[0] for r in moved.select(MONTH).distinct().collect()]
        in_months = F.col(MONTH).isin([m for m in months if m]) | (F.col(MONTH).isNull() & F.lit(None in months))
        others = stored.where(in_months).join(renewed.select("order_id"), "order_id", "left_anti")
        current = _grouped(others.unionByName(renewed.select(*others.columns)))
        rows = performance_of_orders(current.join(touched, _same_group(touched, current), "left_semi"), PERFORMANCE_PERIODS)
        rows = rows.withColumn(MONTH, F.date_format("year_month_start", "yyyyMM"))
        if not self.warehouse.exists(self.REPORT):
            self.warehouse.overwrite(self.REPORT, rows, [MONTH])
            return
        report = self.warehouse.read(self.REPORT).where(in_months)
        kept = report.join(touched, _same_group(touched, report), "left_anti")
        self.warehouse.replace_partitions(self.REPORT, kept.unionByName(rows), [MONTH], [(m,) for m in months])
