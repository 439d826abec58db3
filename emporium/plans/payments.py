"""What orders cost against what was paid for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.money import MONEY, precise_sum, to_money


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order of any of the inputs, the amounts charged and paid, their difference and what it means.

    Exact repeated rows count once.  Items and payments are added up per order
    before they meet, so that neither multiplies the other, and an order that
    only one input knows keeps its row.  Orders without a partner are told from
    orders without an amount by the number of their rows.
    """
    charged = items.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"), precise_sum("price").alias("price"), precise_sum("freight_value").alias("freight")
    )
    paid = payments.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), precise_sum("payment_value").alias("payment")
    )
    headers = orders.select("order_id", "order_status", F.lit(1).alias("header_rows"))
    parts = headers.unionByName(charged, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True)
    sums = ("price", "freight", "payment")
    per_order = parts.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"),
        *[F.count(c).alias(c) for c in ("header_rows", "item_rows", "payment_rows")],
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in sums],
    )
    amounts = per_order.withColumns({"charged": to_money(F.col("price") + F.col("freight")), "paid": to_money(F.col("payment"))})
    difference = (F.col("paid") - F.col("charged")).cast(MONEY)
    outcome = (
        F.when(F.col("header_rows") == 0, "no order")
        .when(F.col("item_rows") == 0, "no items")
        .when(F.col("payment_rows") == 0, "not paid")
        .when(F.col("difference") == 0, "settled")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    found = amounts.withColumn("difference", difference).withColumn("outcome", outcome)
    return found.select("order_id", "order_status", "charged", "paid", "difference", "outcome")
