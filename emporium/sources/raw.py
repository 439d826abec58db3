"""Readers for the raw inputs stored as Parquet, one file (or folder) per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.schemas import MARKETING_SCHEMAS, RAW_SCHEMAS


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of input ``name`` in order, cast to their types.

    A cast that is already satisfied is removed by the optimizer, so this costs
    nothing on well-typed files; ``timestamp_ntz`` columns become ``timestamp``.
    """
    schema = RAW_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw input ``name`` from ``{root}/{name}.parquet`` with its declared schema.

    Giving the schema binds the columns by name and spares Spark's driver the
    footer reads of schema inference; ``timestamp_ntz`` files read as
    ``timestamp``.
    """
    schema = (RAW_SCHEMAS | MARKETING_SCHEMAS)[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy accessor for the raw inputs below one folder.

    ``RawTables(spark, root).order_items`` reads ``{root}/order_items.parquet``
    once per accessor object.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def order_payments(self) -> DataFrame:
        return self.table("order_payments")

    @cached_property
    def order_reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def geolocations(self) -> DataFrame:
        return self.table("geolocations")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def category_names(self) -> DataFrame:
        return self.table("category_names")

    @cached_property
    def postings(self) -> DataFrame:
        return self.table("postings")

    @cached_property
    def marketing_leads(self) -> DataFrame:
        return self.table("marketing_leads")

    @cached_property
    def closed_deals(self) -> DataFrame:
        return self.table("closed_deals")
