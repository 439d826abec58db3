"""Weekly sales per product category, and what to expect of the coming weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.temporal import iso_week_start
from emporium.plans.marketplace import distinct_orders

UNKNOWN = "unknown"
KEPT = 0.8  # a week's weight, against that of the week after it
TEST_WEEKS = 4
WEEKS = 8


def weekly_sales(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """(category, week, items): items sold per category and purchase week, from Monday on.

    Items are counted per product and week before they meet their category.
    Products without a category, or unknown ones, are 'unknown'.
    """
    bought = distinct_orders(orders).select("order_id", iso_week_start("order_purchase_timestamp").alias("week"))
    sold = items.join(bought.where("week IS NOT NULL"), "order_id").groupBy("product_id", "week").agg(F.count(F.lit(1)).alias("items"))
    kinds = products.select("product_id", "product_category_name").dropDuplicates(["product_id"])
    category = F.coalesce("product_category_name", F.lit(UNKNOWN)).alias("category")
    return sold.join(kinds, "product_id", "left").groupBy(category, "week").agg(F.sum("items").alias("items"))


def _expected(cut: Column) -> Column:
    """Items to expect in a week after ``cut``, from the weeks before it.

    The level is a mean of all weeks since the first sale, the latest weighing
    most; weeks without sales count as 0.  Of sales that come one by one at this
    level, the median (level + 1/3, rounded down) is the forecast with the
    smallest expected absolute error.
    """
    age = F.datediff(cut, "week") / 7
    past = age > 0
    total = F.sum(F.when(past, F.col("items") * F.pow(F.lit(KEPT), age - 1)))
    weights = (1 - F.pow(F.lit(KEPT), F.max(F.when(past, age)))) / (1 - KEPT)
    return F.coalesce(F.floor(total / weights + 1 / 3), F.lit(0)).cast("double")


def category_demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Eight weeks per category: four past ones with sales and forecast, then the current week and three more.

    The current week, that of the latest sale, is not over, so no forecast uses
    it.  The past four are forecast from the weeks before all of them.
    """
    sales = weekly_sales(orders, items, products)
    sales = sales.withColumn("current", sales.agg(F.max("week")).scalar())
    first_test = F.date_sub("current", 7 * TEST_WEEKS)
    tested = (F.col("week") >= first_test) & (F.col("week") < F.col("current"))
    levels = sales.groupBy("category", "current").agg(
        _expected(first_test).alias("before_test"),
        _expected(F.col("current")).alias("before_current"),
        F.map_from_entries(F.collect_list(F.when(tested, F.struct("week", "items")))).alias("sold"),
    )
    weeks = levels.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))))
    weeks = weeks.withColumn("week_start", F.date_add(first_test, F.col("number") * 7))
    in_test = F.col("number") < TEST_WEEKS
    return weeks.select(
        "category",
        "week_start",
        F.when(in_test, F.coalesce(F.col("sold")[F.col("week_start")], F.lit(0))).alias("items_sold"),
        F.when(in_test, F.col("before_test")).otherwise(F.col("before_current")).alias("items_forecast"),
    )
