"""Gold reports over the marketplace facts.

The reports group fact rows by the calendar of the order's customer delivery
instant, its status and the customer's state and city.  They read the order
instants directly instead of resolving the fact's instant ids back through the
instant dimension: the attributes are functions of the instant, so the result
is the same and three joins against a table that grows with the data are
saved.

Rows are those of the item (or payment) fact whose customer is in the customer
dimension.  Means are per fact row; all measures are rounded half up to two
decimals from exact integer totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import temporal as T
from emporium.functions.money import UNITS, clamp_negative, round_units, rounded_ratio, units
from emporium.plans.marketplace import distinct_customers, distinct_orders

DELIVERED = "order_delivered_customer_date"


def _lines_with_places(lines: DataFrame, orders: DataFrame, instants: tuple[str, ...], customers: DataFrame, saved: bool) -> DataFrame:
    """Fact lines with their order's status and instants and their customer's place.

    Orders are partitioned by ``order_id`` from de-duplication, so the lines
    join them first; customers come last.
    """
    # Repeated order rows are copies, so the status filter can run before de-duplication.
    known = orders if saved else distinct_orders(orders.where(F.col("order_status").isNotNull()))
    located = distinct_customers(customers).select("customer_id", "customer_state", "customer_city")
    joined = lines.join(known.select("order_id", "customer_id", "order_status", *instants), on="order_id")
    return joined.join(located, on="customer_id").drop("customer_id")


def item_rows(orders: DataFrame, items: DataFrame, customers: DataFrame, *, saved: bool = False) -> DataFrame:
    """Item-fact rows with their order's instants, status and customer place.

    ``saved`` says that ``orders`` holds each order with a status once.
    """
    fact_items = items.where(F.col("shipping_limit_date").isNotNull()).select("order_id", "price", "freight_value")
    instants = ("order_purchase_timestamp", DELIVERED, "order_estimated_delivery_date")
    return _lines_with_places(fact_items, orders, instants, customers, saved)


def payment_rows(orders: DataFrame, payments: DataFrame, customers: DataFrame, *, saved: bool = False) -> DataFrame:
    """Payment-fact rows with their order's delivery instant, status and customer place."""
    return _lines_with_places(payments.select("order_id", "payment_value"), orders, (DELIVERED,), customers, saved)


def period_keys(names: tuple[str, ...]) -> list[Column]:
    d = F.col(DELIVERED)
    exprs = {
        "year": F.year(d),
        "year_month_start": T.month_start(d),
        "year_month": T.year_month(d),
        "month": F.month(d),
        "year_week": T.calendar_year_week(d),
        "week_start": T.sunday_week_start(d),
        "time_of_day": T.time_of_day(d),
    }
    return [exprs[n].alias(n) for n in names]


PLACE_KEYS = ("order_status", "customer_state", "customer_city")


def performance_report(rows: DataFrame, periods: tuple[str, ...]) -> DataFrame:
    """Orders, sales, freight and delivery days per delivery period and place."""
    delay = T.day_difference(DELIVERED, "order_estimated_delivery_date")
    to_deliver = T.day_difference(DELIVERED, "order_purchase_timestamp")
    grouped = rows.groupBy(*period_keys(periods), *PLACE_KEYS).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(units("price")).alias("_price"),
        F.sum(units("freight_value")).alias("_freight"),
        F.count("freight_value").alias("_freight_n"),
        F.sum(delay).alias("_delay_days"),
        F.count(delay).alias("_delay_n"),
        F.sum(to_deliver).alias("_deliver_days"),
        F.count(to_deliver).alias("_deliver_n"),
    )
    return _performance(grouped, periods)


def performance_of_orders(orders: DataFrame, periods: tuple[str, ...]) -> DataFrame:
    """The same report from whole orders with their period keys and item totals.

    ``lines`` counts an order's items and ``freight_lines`` those with freight;
    ``price`` and ``freight`` are sums in ``units``.  An order lies in one group only.
    """
    lines = F.col("lines")
    delay = T.day_difference(DELIVERED, "order_estimated_delivery_date")
    to_deliver = T.day_difference(DELIVERED, "order_purchase_timestamp")
    grouped = orders.groupBy(*periods, *PLACE_KEYS).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("price").alias("_price"),
        F.sum("freight").alias("_freight"),
        F.sum("freight_lines").alias("_freight_n"),
        F.sum(delay * lines).alias("_delay_days"),
        F.sum(F.when(delay.isNotNull(), lines)).alias("_delay_n"),
        F.sum(to_deliver * lines).alias("_deliver_days"),
        F.sum(F.when(to_deliver.isNotNull(), lines)).alias("_deliver_n"),
    )
    return _performance(grouped, periods)


def _performance(grouped: DataFrame, periods: tuple[str, ...]) -> DataFrame:
    """Report columns from the exact totals of each group."""
    delay_mean = rounded_ratio(F.col("_delay_days"), F.col("_delay_n"))
    return grouped.select(
        *periods,
        *PLACE_KEYS,
        "total_orders",
        round_units(F.col("_price")).alias("total_amount"),
        rounded_ratio(F.col("_freight"), F.col("_freight_n") * UNITS).alias("avg_freight"),
        F.when(F.col("_delay_days") < 0, F.lit(0.0))
        .otherwise(clamp_negative(delay_mean))
        .alias("avg_days_delivery_delay"),
        rounded_ratio(F.col("_deliver_days"), F.col("_deliver_n")).alias("avg_days_to_deliver"),
    )


def payment_report(rows: DataFrame, periods: tuple[str, ...]) -> DataFrame:
    """Payment rows and their total per delivery period and place."""
    grouped = rows.groupBy(*period_keys(periods), *PLACE_KEYS).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(units("payment_value")).alias("_payment"),
    )
    return grouped.select(
        *periods,
        *PLACE_KEYS,
        "total_transactions",
        round_units(F.col("_payment")).alias("total_payment"),
    )


PERFORMANCE_PERIODS = ("year", "year_month_start", "month", "year_week", "week_start", "time_of_day")
PERFORMANCE_BY_MONTH_PERIODS = ("year", "year_month", "month", "year_week", "time_of_day")
PAYMENT_PERIODS = ("year", "year_month_start", "month")
PAYMENT_BY_MONTH_PERIODS = ("year", "year_month", "month")


def order_performance_report(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    return performance_report(item_rows(orders, items, customers), PERFORMANCE_PERIODS)


def order_performance_by_year_month(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    return performance_report(item_rows(orders, items, customers), PERFORMANCE_BY_MONTH_PERIODS)


def order_payment_channel_report(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    return payment_report(payment_rows(orders, payments, customers), PAYMENT_PERIODS)


def payment_performance_by_year_month(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    return payment_report(payment_rows(orders, payments, customers), PAYMENT_BY_MONTH_PERIODS)
