"""Command line: run a warehouse load or write one query's result.

    spark-submit emporium/__main__.py marketplace --source s3://raw [--table fact_orders ...] [--root s3://wh]
    spark-submit emporium/__main__.py catalog --source s3://raw [--root s3://wh]
    spark-submit emporium/__main__.py query orders_by_month --source s3://raw --output s3://out/orders_by_month

Unknown table or query names fail before any work starts.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _query_names() -> list[str]:
    from emporium import queries

    return sorted(
        n for n, f in inspect.getmembers(queries, inspect.isfunction)
        if f.__module__ == queries.__name__ and not n.startswith("_")
        and list(inspect.signature(f).parameters) == ["spark", "source"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="emporium", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("marketplace", "catalog"):
        load = sub.add_parser(name, help=f"full {name} load into catalog tables")
        load.add_argument("--source", required=True, help="folder with <input>.parquet files")
        load.add_argument("--table", action="append", help="build only this table (repeatable)")
        load.add_argument("--root", help="storage root of the tables (default: spark.sql.warehouse.dir)")
    query = sub.add_parser("query", help="write one query's result as Parquet")
    query.add_argument("name", choices=_query_names())
    query.add_argument("--source", required=True)
    query.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"emporium-{args.command}").getOrCreate()
    if args.command in ("marketplace", "catalog"):
        from emporium.plans.refresh import catalog_refresh, marketplace_refresh

        run = marketplace_refresh if args.command == "marketplace" else catalog_refresh
        run(spark, args.source, tables=args.table, root=args.root).show(truncate=False)
    else:
        from emporium import queries

        getattr(queries, args.name)(spark, args.source).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
