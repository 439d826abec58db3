"""Full warehouse loads: raw inputs to stored dimension, fact and report tables.

Each star has its own catalog database (``marketplace`` and ``catalog``) so the
two never overwrite each other's tables.  A load builds every requested table
from one set of rankings, writes them in dependency order (dimensions, facts,
reports) to new folders, and switches the catalog to the new versions only
when all writes have succeeded; a stopped run leaves the previous tables in
place, and a rerun on the same input gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import reports
from emporium.plans.catalog import CatalogStar
from emporium.plans.marketplace import MarketplaceStar
from emporium.session import checkpoint_dir, pin_utc
from emporium.sources.csv import read_typed_csv
from emporium.sources.raw import RawTables, conform
from emporium.sources.schemas import MULTILINE_INPUTS, RAW_SCHEMAS
from emporium.sources.tables import Warehouse

MARKETPLACE_TABLES = (
    "dim_customers",
    "dim_sellers",
    "dim_product_category",
    "dim_order_status",
    "dim_date",
    "fact_orders",
    "fact_payments",
    "fact_reviews",
    "order_performance_report",
    "order_payment_channel_report",
)

# Tables built from the orders with their keys.
ORDER_TABLES = MARKETPLACE_TABLES[5:]

CATALOG_TABLES = (
    "dim_main_category",
    "dim_category",
    "dim_sub_category",
    "dim_specification",
    "dim_brand",
    "dim_crawl_date",
    "dim_product",
    "fact_product_posting",
)


def _stages(plans: dict[str, DataFrame]) -> list[list[str]]:
    """Dimensions, then facts, then reports; the tables of one stage are written together."""
    order = ("dim_", "fact_", "")
    groups: list[list[str]] = [[] for _ in order]
    for name in plans:
        groups[next(i for i, prefix in enumerate(order) if name.startswith(prefix))].append(name)
    return [g for g in groups if g]


def _requested(names: Iterable[str] | None, known: tuple[str, ...]) -> list[str]:
    if names is None:
        return list(known)
    wanted = list(names)
    unknown = [n for n in wanted if n not in known]
    if unknown:
        raise KeyError(f"unknown table(s): {', '.join(unknown)}")
    # Keep dependency order whatever order the caller gave.
    return [n for n in known if n in wanted]


def marketplace_tables(raw: RawTables, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Plans of the requested marketplace tables, in dependency order."""
    star = MarketplaceStar(
        orders=raw.order_headers,
        items=raw.order_items,
        payments=raw.order_payments,
        reviews=raw.order_reviews,
        customers=raw.customers,
        sellers=raw.sellers,
        geolocations=raw.geolocations,
        products=raw.products,
        category_names=raw.category_names,
    )
    builders: dict[str, Callable[[], DataFrame]] = {
        "dim_customers": star.dim_customers,
        "dim_sellers": star.dim_sellers,
        "dim_product_category": star.dim_product_category,
        "dim_order_status": star.dim_order_status,
        "dim_date": star.dim_date,
        "fact_orders": star.fact_orders,
        "fact_payments": star.fact_payments,
        "fact_reviews": star.fact_reviews,
        "order_performance_report": lambda: reports.performance_report(
            reports.item_rows(orders, raw.order_items, raw.customers, saved=shared), reports.PERFORMANCE_PERIODS
        ),
        "order_payment_channel_report": lambda: reports.payment_report(
            reports.payment_rows(orders, raw.order_payments, raw.customers, saved=shared), reports.PAYMENT_PERIODS
        ),
    }
    wanted = _requested(names, MARKETPLACE_TABLES)
    shared = len(set(wanted) & set(ORDER_TABLES)) > 1
    if shared:
        star.save_keyed_orders()
    orders = star.keyed_orders if shared else raw.order_headers
    return {n: builders[n]() for n in wanted}


def marketplace_refresh(
    spark: SparkSession,
    source: str,
    *,
    tables: Iterable[str] | None = None,
    root: str | None = None,
    database: str = "marketplace",
) -> DataFrame:
    """Build and store the marketplace star and its reports from raw inputs under ``source``.

    ``tables`` limits the load to some tables (unknown names raise
    ``KeyError``).  Returns ``(table_name, row_count)`` read back from the
    stored tables.
    """
    pin_utc(spark)
    plans = marketplace_tables(RawTables(spark, source), tables)
    return Warehouse(spark, database, root).publish(plans, stages=_stages(plans))


def catalog_tables(
    postings: DataFrame, names: Iterable[str] | None = None, *, saved: bool = False
) -> dict[str, DataFrame]:
    """Plans of the requested catalog tables, in dependency order.

    ``saved=True`` when ``postings`` comes straight from a reliable checkpoint.
    """
    star = CatalogStar(postings, saved=saved)
    builders: dict[str, Callable[[], DataFrame]] = {
        "dim_main_category": lambda: star.dim_level("main_category"),
        "dim_category": lambda: star.dim_level("category"),
        "dim_sub_category": lambda: star.dim_level("sub_category"),
        "dim_specification": star.dim_specification,
        "dim_brand": star.dim_brand,
        "dim_crawl_date": star.dim_crawl_date,
        "dim_product": star.dim_product,
        "fact_product_posting": star.fact_product_posting,
    }
    wanted = _requested(names, CATALOG_TABLES)
    if len(wanted) > 1:
        star.ranks.keys()  # one ranking pass for all tables of the load
    return {n: builders[n]() for n in wanted}


def catalog_refresh(
    spark: SparkSession,
    source: str,
    *,
    tables: Iterable[str] | None = None,
    root: str | None = None,
    database: str = "catalog",
) -> DataFrame:
    """Build and store the catalog star from the posting feed under ``source``.

    The feed is read once and saved with a reliable checkpoint, so every
    table of the load sees the same postings even if the feed changes while
    the load runs.
    """
    pin_utc(spark)
    checkpoint_dir(spark)
    postings = RawTables(spark, source).postings.checkpoint(eager=True)
    plans = catalog_tables(postings, tables, saved=True)
    return Warehouse(spark, database, root).publish(plans, stages=_stages(plans))


def land_raw_files(
    spark: SparkSession,
    paths: dict[str, str],
    *,
    root: str | None = None,
    database: str = "raw",
) -> DataFrame:
    """Read delimited files into their declared schemas and store them as typed tables.

    ``paths`` maps an input name (``order_items``, ``postings``, ...) to its
    CSV file or folder.  Columns bind by position, the header line is skipped,
    and inputs with free text are read in multi-line mode so quoted line
    breaks stay inside one field.  Returns ``(table_name, rows_read,
    null_fields)``, where a field that did not parse as its type counts as
    NULL.
    """
    landed = {}
    for name, path in paths.items():
        df = read_typed_csv(spark, path, RAW_SCHEMAS[name], header=True, multiline=name in MULTILINE_INPUTS)
        landed[name] = conform(df, name)
    wh = Warehouse(spark, database, root)
    wh.publish(landed)
    frames = []
    for name in landed:
        stored = wh.read(name)
        nulls = sum((F.col(f"`{c}`").isNull().cast("long") for c in stored.columns), F.lit(0).cast("long"))
        frames.append(
            stored.agg(F.count(F.lit(1)).alias("rows_read"), F.sum(nulls).alias("null_fields")).select(
                F.lit(name).alias("table_name"),
                "rows_read",
                F.coalesce(F.col("null_fields"), F.lit(0)).cast("long").alias("null_fields"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
