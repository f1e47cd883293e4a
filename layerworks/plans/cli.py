"""Command-line runner: ``python -m layerworks.plans.cli --feeds DIR --lake DIR --layers ...``.

Runs the chosen layers in the fixed order bronze, silver, gold, quality over the customer and
order feeds found in ``--feeds`` (``customer_feed.parquet`` and ``order_feed.parquet`` by
default), writing the lake under ``--lake``.  Exits with status 1 at the first failing layer.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from layerworks.plans.layers import (
    CUSTOMERS,
    DATALAKE_SOURCE,
    LAYER_ORDER,
    S3_SOURCE,
    SALES,
    Feed,
    LayerFailed,
    Settings,
    medallion_run,
)
from layerworks.sources.tables import Lake, run_time, scan_parquet


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--feeds", required=True, help="folder holding the raw feeds")
    p.add_argument("--lake", required=True, help="root folder of the lake tables")
    p.add_argument("--layers", default=",".join(LAYER_ORDER), help="comma-separated layers to run")
    p.add_argument("--customer-feed", default="customer_feed.parquet")
    p.add_argument("--order-feed", default="order_feed.parquet")
    p.add_argument("--target-file-mb", type=int, default=128)
    p.add_argument("--retention-hours", type=float, default=168, help="age from which retired copies are reported")
    p.add_argument(
        "--cluster-by",
        action="append",
        default=[],
        metavar="TABLE=COLUMN[,COLUMN...]",
        help="columns to cluster a silver table by; may be repeated",
    )
    return p.parse_args(argv)


def cluster_columns(options: list[str]) -> dict[str, list[str]]:
    """Clustering columns by silver table, from ``table=column,column`` options."""
    tables = {}
    for option in options:
        table, found, columns = option.partition("=")
        names = [c.strip() for c in columns.split(",") if c.strip()]
        if not found or not names or table.strip() not in (CUSTOMERS, SALES):
            raise ValueError(f"--cluster-by takes {CUSTOMERS} or {SALES}, '=' and column names, not {option!r}")
        tables[table.strip()] = names
    return tables


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(argv)
    layers = [x.strip() for x in args.layers.split(",") if x.strip()]
    spark = spark or SparkSession.builder.appName("layerworks").getOrCreate()
    customers_path = f"{args.feeds.rstrip('/')}/{args.customer_feed}"
    orders_path = f"{args.feeds.rstrip('/')}/{args.order_feed}"
    try:
        settings = Settings(args.target_file_mb * 1024 * 1024, cluster_columns(args.cluster_by), args.retention_hours)
        rows = medallion_run(
            spark,
            Lake(args.lake),
            Feed(scan_parquet(spark, customers_path), customers_path, S3_SOURCE),
            Feed(scan_parquet(spark, orders_path), orders_path, DATALAKE_SOURCE),
            run_time(),
            layers,
            settings,
        ).collect()
    except (LayerFailed, ValueError, AnalysisException) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    for row in rows:
        print(row.asDict())
    return 0


if __name__ == "__main__":
    sys.exit(main())
