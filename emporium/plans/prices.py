"""Prices, discounts and ratings along the catalog's category tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.plans.catalog import LEVELS, with_levels


def catalog_price_report(postings: DataFrame) -> DataFrame:
    """Postings, products, prices, discounts and ratings of every branch, from the whole tree down to sub-categories.

    Level 0 is all postings; each further level adds a name.  Postings without
    a name form a branch of their own.  Products and prices are reduced to
    distinct values per leaf before they are rolled up: a median keeps one
    counter per distinct price, however many postings there are.
    """
    retail, price = F.col("retail_price").cast("double"), F.col("discounted_price").cast("double")
    rating = F.when(F.col("product_rating").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("product_rating")).try_cast("double")
    leveled = with_levels(postings).select(
        *LEVELS, "product_id", price.alias("price"), rating.alias("rating"),
        F.when(retail > 0, (retail - price) * 100 / retail).alias("discount"),
    )

    def rolled(rows: DataFrame, *measures: Column) -> DataFrame:
        # grouping_id has a bit for each name that a branch leaves out.
        level = (F.lit(len(LEVELS)) - F.bit_count(F.grouping_id())).cast("int").alias("level")
        return rows.rollup(*LEVELS).agg(level, *measures)

    measures = rolled(
        leveled, F.count(F.lit(1)).alias("postings"), F.avg("discount").alias("avg_discount_percent"),
        F.count("rating").alias("rated_postings"), F.avg("rating").alias("avg_rating"),
    )
    products = rolled(leveled.select(*LEVELS, "product_id").distinct(), F.count_distinct("product_id").alias("products"))
    prices = leveled.where("price IS NOT NULL").groupBy(*LEVELS, "price").agg(F.count(F.lit(1)).alias("n"))
    medians = rolled(prices, F.percentile("price", 0.5, F.col("n")).alias("median_price"))
    found = measures.unionByName(products, allowMissingColumns=True).unionByName(medians, allowMissingColumns=True)
    columns = ("postings", "products", "median_price", "avg_discount_percent", "rated_postings", "avg_rating")
    return found.groupBy("level", *LEVELS).agg(*[F.max(c).alias(c) for c in columns])
