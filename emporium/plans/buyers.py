"""Buyers over time: their addresses, and whether they come back.

A buyer is a ``customer_unique_id``; every order has a ``customer_id`` of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import precise_sum, to_money
from emporium.functions.temporal import day_difference
from emporium.plans.marketplace import distinct_customers, distinct_orders
from emporium.session import checkpoint_dir
from emporium.sources.tables import Warehouse

BUYER = "customer_unique_id"
PURCHASE = "order_purchase_timestamp"
ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order's buyer, purchase time, customer id and address; orders without a customer drop."""
    return distinct_orders(orders).select("customer_id", PURCHASE).join(
        distinct_customers(customers).select("customer_id", BUYER, *ADDRESS), "customer_id"
    )


# -- repeat purchases ------------------------------------------------------------------
def repeat_buyers_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month, buyers who order for the first time and buyers who order again.

    A buyer's earliest order is the first one and all others are repeat orders,
    so a buyer with two orders in the first month counts in both columns.
    Orders are counted per buyer and month before the buyer's months are
    compared, so that a buyer with very many orders leaves a few rows.
    """
    month = F.date_format(PURCHASE, "yyyyMM").alias("year_month")
    per_month = purchases(orders, customers).groupBy(BUYER, month).agg(F.count(F.lit(1)).alias("orders"))
    first = F.col("year_month") == F.min("year_month").over(Window.partitionBy(BUYER))
    counted = per_month.withColumn("first", first)
    return counted.groupBy("year_month").agg(
        F.count_if("first").alias("first_time_buyers"),
        F.count_if(F.col("orders") > F.col("first").cast("int")).alias("repeat_buyers"),
    )


# -- value segments --------------------------------------------------------------------
SCORES = 5
BLOCK = 1000  # neighbouring values that are ranked together


def score_bounds(buyers: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Per measure, the greatest value of each score but the best; one row with one struct ``bounds``.

    A score is 1 + the whole part of ``SCORES`` x the share of buyers with a
    smaller value.  Measures are whole numbers.  Buyers are counted per value,
    and values are ranked within blocks of ``BLOCK`` and blocks among each
    other, so no task sorts all of them.
    """
    rows = F.array(*[F.struct(F.lit(n).alias("measure"), m.cast("long").alias("value")) for n, m in measures.items()])
    block = F.floor(F.col("value") / BLOCK).alias("block")
    values = buyers.select(F.inline(rows)).groupBy("measure", block, "value").agg(F.count(F.lit(1)).alias("n"))
    blocks = values.groupBy("measure", "block").agg(F.sum("n").alias("in_block"))
    earlier = Window.partitionBy("measure").orderBy("block")
    blocks = blocks.select(
        "measure", "block", (F.sum("in_block").over(earlier) - F.col("in_block")).alias("before"),
        F.sum("in_block").over(Window.partitionBy("measure")).alias("all"),
    )
    smaller = F.sum("n").over(Window.partitionBy("measure", "block").orderBy("value")) - F.col("n")
    ranked = values.withColumn("smaller", smaller).join(blocks, ["measure", "block"])
    worse = (F.col("smaller") + F.col("before")) * SCORES
    bounds = [
        F.array(*[F.max(F.when((F.col("measure") == n) & (worse < F.col("all") * k), F.col("value"))) for k in range(1, SCORES)]).alias(n)
        for n in measures
    ]
    return ranked.agg(F.struct(*bounds).alias("bounds"))


def buyer_value_segments(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Score every buyer from 1 to 5 by how recently, how often and for how much they bought.

    Equal buyers score equally; see ``score_bounds``.
    """
    spent = items.groupBy("order_id").agg(precise_sum("price").alias("spent"))
    known = distinct_orders(orders).select("order_id", "customer_id", PURCHASE).join(spent, "order_id", "left")
    buyers = known.join(distinct_customers(customers).select("customer_id", BUYER), "customer_id").groupBy(BUYER).agg(
        F.max(PURCHASE).alias("latest"), F.count(F.lit(1)).alias("orders"), to_money(F.sum("spent")).alias("spending")
    )
    newest = buyers.agg(F.max("latest")).scalar()
    buyers = buyers.withColumn("days_since_last_order", day_difference(newest, "latest"))
    measures = {
        "recency_score": F.unix_date(F.to_date("latest")),
        "frequency_score": F.col("orders"),
        "spending_score": F.col("spending") * 100,
    }
    scored = buyers.withColumn("bounds", score_bounds(buyers, measures).scalar())

    def score(name: str, value: Column) -> Column:
        return (F.size(F.filter(F.col("bounds")[name], lambda bound: value > bound)) + 1).alias(name)

    return scored.select(BUYER, "days_since_last_order", "orders", "spending", *[score(n, m) for n, m in measures.items()])


# -- addresses -------------------------------------------------------------------------
def _address_changes(seen: DataFrame, *within: str) -> DataFrame:
    """Rows whose address differs from the one before, in purchase order."""
    order = Window.partitionBy(*within).orderBy(PURCHASE, "customer_id")
    before = F.lag(F.struct(*ADDRESS)).over(order)
    # Without a row before, the struct is NULL and never equals an address.
    return seen.withColumn("__before", before).where(~F.col("__before").eqNullSafe(F.struct(*ADDRESS))).drop("__before")


def address_versions(seen: DataFrame) -> DataFrame:
    """One row per run of purchases that a buyer made from the same address.

    ``seen`` holds purchases, as ``purchases`` returns them.  Versions are
    numbered from 1 per buyer in purchase order, ties by customer id; each is
    valid from its first purchase until the next version starts.  A return to
    an earlier address is a new version.  NULL parts of an address are equal.

    Changes are sought within each buyer's months first and then between them:
    a buyer with a large share of all orders is spread over many tasks, and
    only the changes come together.
    """
    month = F.date_trunc("month", F.col(PURCHASE))
    changes = _address_changes(seen.withColumn("__month", month), BUYER, "__month")
    changes = _address_changes(changes, BUYER)
    order = Window.partitionBy(BUYER).orderBy(PURCHASE, "customer_id")
    return changes.select(
        BUYER,
        F.row_number().over(order).alias("version"),
        *ADDRESS,
        F.col(PURCHASE).alias("valid_from"),
        F.lead(PURCHASE).over(order).alias("valid_to"),
        F.lead(F.lit(False), default=True).over(order).alias("is_current"),
    )


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every address a buyer has ordered from, with the time span in which it was valid."""
    return address_versions(purchases(orders, customers))


class AddressHistory:
    """A stored address history that grows by batches of orders.

    Two tables are kept: the purchases seen so far, by purchase month, and the
    history, by the month in which a version starts.  A batch adds its purchases
    and renews the versions of its buyers only, of which those that changed are
    written.  A late order splits or moves the versions around it.  Batches may
    come in any order, overlap or be loaded again: the history is always that of
    all purchases seen.  An order counts once its customer is known, so load it
    again with the customer if that comes later.
    """

    SEEN = "customer_purchases"
    HISTORY = "customer_address_history"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def read(self) -> DataFrame:
        """The history without its storage column."""
        return self.warehouse.read(self.HISTORY).drop("start_month")

    def load(self, orders: DataFrame, customers: DataFrame) -> DataFrame:
        """Merge a batch of orders and return the whole history."""
        checkpoint_dir(self.warehouse.spark)
        month = F.date_format(PURCHASE, "yyyyMM")
        # One customer id at one instant is one purchase, whatever batches repeat it.
        batch = purchases(orders, customers).dropDuplicates(["customer_id", PURCHASE])
        batch = batch.withColumn("purchase_month", month).checkpoint()
        seen = self.warehouse.upsert(self.SEEN, batch, ["customer_id", PURCHASE], ["purchase_month"])
        touched = seen.join(batch.select(BUYER).distinct(), BUYER, "left_semi").drop("purchase_month")
        renewed = address_versions(touched).withColumn("start_month", F.date_format("valid_from", "yyyyMM"))
        if self.warehouse.exists(self.HISTORY):
            stored = self.warehouse.read(self.HISTORY)
            renewed = renewed.select(*stored.columns)
            # Later purchases never take a version away, so replacing by number is enough.
            renewed = renewed.subtract(stored)
        self.warehouse.upsert(self.HISTORY, renewed.checkpoint(), [BUYER, "version"], ["start_month"])
        return self.read()
