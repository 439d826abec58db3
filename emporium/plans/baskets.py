"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.skew import attach_weight


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    A product is in an order once, however many lines or repeated rows say so.
    One row per pair, ``product_a`` < ``product_b``: orders with both, with
    either, and ``lift``, the orders with both over those expected if products
    were drawn independently.

    Orders meet themselves on ``order_id``, so a product found in most orders is
    spread over all tasks; pairs are counted before they are shuffled.
    """
    lines = items.select("order_id", "product_id").repartition("order_id").distinct()
    other = lines.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        lines.select("order_id", F.col("product_id").alias("product_a"))
        .join(other, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    orders = items.agg(F.count_distinct("order_id")).scalar()
    per_product = lines.groupBy(F.col("product_id").alias("value")).agg(F.count(F.lit(1)).alias("weight"))
    lines_in_all = lines.agg(F.count(F.lit(1))).scalar()
    pairs = attach_weight(pairs, "product_a", per_product, lines_in_all, "orders_a", spread="product_b")
    pairs = attach_weight(pairs, "product_b", per_product, lines_in_all, "orders_b", spread="product_a")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together").cast("double") * orders / expected).alias("lift"),
    )
