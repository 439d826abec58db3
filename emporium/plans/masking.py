"""Copies of customers, orders and reviews in which no buyer can be recognised.

Ids become pseudonyms that only the holder of a secret can compute, and
addresses are coarsened until enough buyers share them.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.plans.buyers import ADDRESS, BUYER
from emporium.plans.marketplace import distinct_customers
from emporium.session import checkpoint_dir
from emporium.sources.raw import RawTables
from emporium.sources.tables import Warehouse

SHARED_BY = 5  # buyers that must share what is kept of an address


def pseudonyms(secret: bytes):
    """A column function that replaces ids by their keyed hash (HMAC-SHA256, 64 hex digits); NULL stays NULL.

    Runs in Python, so that the secret travels inside the task and never shows
    in a query plan, an event log or a stored table.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.digest(secret, i.encode(), "sha256").hex(), na_action="ignore")

    return pseudonym


def coarsen_addresses(customers: DataFrame, buyers: int = SHARED_BY) -> DataFrame:
    """Keep of each address what at least ``buyers`` buyers share; the rest is NULL.

    First whole addresses are kept, then, among the others, city and state, and
    among the rest the state.  NULL counts as a value that can be shared.
    """
    checkpoint_dir(customers.sparkSession)
    found = customers.withColumn("__kept", F.lit(0))
    for parts in range(len(ADDRESS), 0, -1):
        keys = ADDRESS[-parts:]
        shared = found.where("__kept = 0").groupBy(*[F.col(c).alias(f"__{c}") for c in keys]).agg(
            F.count_distinct(BUYER).alias("__buyers")
        )
        same: Column = F.col("__kept") == 0
        for c in keys:
            same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
        found = found.join(shared.where(F.col("__buyers") >= buyers), same, "left")
        found = found.withColumn("__kept", F.when(F.col("__buyers").isNotNull(), parts).otherwise(F.col("__kept")))
        found = found.select(*customers.columns, "__kept").checkpoint()
    lost = {c: F.when(F.col("__kept") >= len(ADDRESS) - i, F.col(c)) for i, c in enumerate(ADDRESS)}
    return found.withColumns(lost).drop("__kept")


def store_masked_copies(raw: RawTables, warehouse: Warehouse, secret: bytes) -> DataFrame:
    """Store masked copies of ``customers``, ``order_headers`` and ``order_reviews``; return the customers.

    The copies join and count as the originals do.  Repeated customers count
    once; orders and reviews keep all their rows.  Review texts are left out.
    """
    mask = pseudonyms(secret)

    def masked(rows: DataFrame, *ids: str) -> DataFrame:
        return rows.withColumns({c: mask(c) for c in ids})

    reviews = raw.order_reviews
    texts = {c: F.lit(None).cast("string") for c in ("review_comment_title", "review_comment_message")}
    warehouse.publish({
        "customers": masked(coarsen_addresses(distinct_customers(raw.customers)), "customer_id", BUYER),
        "order_headers": masked(raw.order_headers, "order_id", "customer_id"),
        "order_reviews": masked(reviews.withColumns(texts), "review_id", "order_id"),
    })
    return warehouse.read("customers")
