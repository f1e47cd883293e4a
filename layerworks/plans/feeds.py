"""Jobs over a folder of raw feeds, each a function of ``(spark, feeds_dir)``.

The folder holds one Parquet dataset per feed, ``{feeds_dir}/{name}.parquet``: the customer
feed and its drifted later batch, the text order feed and the natively typed order source, a
listing of the lake's data files and the declared schemas of the lake tables.  Jobs that write
tables build a fresh lake under the session's shared work folder (``spark.checkpoint.dir``), so
runs never collide, and return what they stored, read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerworks import functions as fn
from layerworks.operators import gates, landing, listing
from layerworks.operators import quality as q
from layerworks.operators.cleaning import clean_customers, clean_sales
from layerworks.operators.lineage import business_columns as keep_business
from layerworks.operators.lineage import ingestion_lineage, processing_lineage
from layerworks.operators.maintenance import BRONZE_CLUSTER_COLUMNS, optimize_table
from layerworks.operators.maintenance import compact_table as compact_if_fragmented
from layerworks.operators.maintenance import zorder_table as zorder
from layerworks.operators.marts import customer_sales_join as pair_customers_sales
from layerworks.operators.marts import merge_tables, unmatched_sales as lost_sales
from layerworks.plans import layers
from layerworks.plans.layers import DATALAKE_SOURCE, S3_SOURCE, Feed
from layerworks.sources.tables import (
    Lake,
    overwrite_enforce as replace_keeping_schema,
    overwrite_evolve as replace_evolving,
    partitioned_write as write_by_date,
    read_table,
    scan_parquet as read_raw,
    sized_write as write_sized,
)
from layerworks.sources.tables import run_time as now

CUSTOMER_FEED = "customer_feed"
CUSTOMER_FEED_EVOLVED = "customer_feed_evolved"
ORDER_FEED = "order_feed"
ORDER_FEED_TYPED = "order_feed_typed"
LAKE_FILES = "lake_files"
EXPECTED_COLUMNS = "expected_columns"
FEEDS = (CUSTOMER_FEED, CUSTOMER_FEED_EVOLVED, ORDER_FEED, ORDER_FEED_TYPED)
SILVER_COLUMNS_SALES = (
    "order_id",
    "customer_id",
    "product_name",
    "product_category",
    "unit_price",
    "quantity",
    "total_amount",
    "order_date",
    "order_timestamp",
    "order_status",
)
SMALL_FILE_TARGET = 134_217_728


def feed_path(feeds_dir: str, name: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """A raw feed as stored."""
    return read_raw(spark, feed_path(feeds_dir, name))


def _feed(spark: SparkSession, feeds_dir: str, name: str, source: str) -> Feed:
    return Feed(feed(spark, feeds_dir, name), feed_path(feeds_dir, name), source)


def customers_feed(spark, feeds_dir) -> Feed:
    return _feed(spark, feeds_dir, CUSTOMER_FEED, S3_SOURCE)


def orders_feed(spark, feeds_dir) -> Feed:
    return _feed(spark, feeds_dir, ORDER_FEED, DATALAKE_SOURCE)


def _bronze(spark, feeds_dir, name, source, t) -> DataFrame:
    """A feed with bronze lineage, not written (the rows an ingest would append)."""
    return ingestion_lineage(feed(spark, feeds_dir, name), t, source, feed_path(feeds_dir, name))


def _silver_customers(spark, feeds_dir, t0=None, t=None) -> DataFrame:
    t0 = t0 or now()
    return clean_customers(_bronze(spark, feeds_dir, CUSTOMER_FEED, S3_SOURCE, t0), t or t0)


def _silver_sales(spark, feeds_dir, t0=None, t=None) -> DataFrame:
    t0 = t0 or now()
    return clean_sales(_bronze(spark, feeds_dir, ORDER_FEED, DATALAKE_SOURCE, t0), t or t0)


def _silver_typed_sales(spark, feeds_dir, t0=None) -> DataFrame:
    t0 = t0 or now()
    return clean_sales(_bronze(spark, feeds_dir, ORDER_FEED_TYPED, S3_SOURCE, t0), t0)


# ------------------------------------------------------------------------------ scans and writes


def scan_parquet(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The order feed as stored: every row, stored names and types, nothing cast."""
    return feed(spark, feeds_dir, ORDER_FEED)


def bronze_ingest_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Land the customer feed in bronze customers with lineage; the appended rows, read back."""
    lake = Lake.fresh(spark)
    return layers.ingest(lake, layers.CUSTOMERS, customers_feed(spark, feeds_dir), now())


def bronze_ingest_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Land the order feed in bronze sales with lineage; the appended rows, read back."""
    lake = Lake.fresh(spark)
    return layers.ingest(lake, layers.SALES, orders_feed(spark, feeds_dir), now())


def bronze_ingest_typed_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Land the typed order source in its own bronze table 'pos_sales'.

    Bronze sales would refuse it: its ids are doubles, not bigints.
    """
    return layers.ingest(Lake.fresh(spark), "pos_sales", _feed(spark, feeds_dir, ORDER_FEED_TYPED, S3_SOURCE), now())


def read_layer_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bronze customers after appending the customer feed and then its drifted batch."""
    lake = Lake.fresh(spark)
    t1 = now()
    layers.ingest(lake, layers.CUSTOMERS, customers_feed(spark, feeds_dir), t1)
    layers.ingest(lake, layers.CUSTOMERS, _feed(spark, feeds_dir, CUSTOMER_FEED_EVOLVED, S3_SOURCE), t1 + timedelta(seconds=1))
    return read_table(spark, lake.path("bronze", layers.CUSTOMERS))


def append_evolve_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Two customer batches with drifted schemas appended to one table."""
    return read_layer_table(spark, feeds_dir)


def overwrite_evolve_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver customers overwritten by the drifted batch's build: union of both schemas."""
    lake = Lake.fresh(spark)
    path = lake.path("silver", layers.CUSTOMERS)
    t = now()
    replace_evolving(_silver_customers(spark, feeds_dir, t), path)
    evolved = _bronze(spark, feeds_dir, CUSTOMER_FEED_EVOLVED, S3_SOURCE, t)
    second = clean_customers(evolved, t + timedelta(seconds=1), carry=("loyalty_tier", "preferences", "tags"), omit_absent=True)
    replace_evolving(second, path)
    return read_table(spark, path)


def overwrite_enforce_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The product summary written twice keeps one copy; a changed schema is refused."""
    lake = Lake.fresh(spark)
    path = lake.path("gold", layers.PRODUCT_SUMMARY)
    from layerworks.operators.marts import product_summary

    summary = product_summary(_silver_sales(spark, feeds_dir))
    replace_keeping_schema(summary, path)
    replace_keeping_schema(summary, path)
    return read_table(spark, path)


def partitioned_write(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bronze sales laid out by the UTC landing date, read back."""
    lake = Lake.fresh(spark)
    path = lake.path("bronze", "sales_by_date")
    write_by_date(_bronze(spark, feeds_dir, ORDER_FEED, DATALAKE_SOURCE, now()), path, "landed_at")
    return read_table(spark, path)


def sized_write(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver sales written in files near 256 KiB (estimated from the feed's bytes), read back.

    Rows are dealt round-robin over the files, so the hot customer spreads over all of them.
    """
    from layerworks.sources import fs

    lake = Lake.fresh(spark)
    path = lake.path("silver", layers.SALES)
    target = 256 * 1024
    source_bytes = fs.data_bytes(spark, feed_path(feeds_dir, ORDER_FEED))
    write_sized(_silver_sales(spark, feeds_dir), path, target_bytes=target, estimated_bytes=source_bytes)
    compact_if_fragmented(spark, path, target)
    return read_table(spark, path)


# ------------------------------------------------------------------------------ lineage and cleaning


def ingestion_lineage_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _bronze(spark, feeds_dir, ORDER_FEED_TYPED, S3_SOURCE, now())


def processing_lineage_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t0 = now()
    return processing_lineage(_bronze(spark, feeds_dir, CUSTOMER_FEED, S3_SOURCE, t0), t0 + timedelta(seconds=1))


def business_columns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return keep_business(_bronze(spark, feeds_dir, ORDER_FEED, DATALAKE_SOURCE, now()))


def clean_customers_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _silver_customers(spark, feeds_dir)


def clean_sales_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _silver_sales(spark, feeds_dir)


def clean_typed_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _silver_typed_sales(spark, feeds_dir)


def _distinct_values(spark, feeds_dir, table, column, rule, out_name=None) -> DataFrame:
    raw = feed(spark, feeds_dir, table).select(column).distinct()
    return raw.select(F.col(column).alias(f"raw_{column}"), rule(F.col(column)).alias(out_name or column))


def id_to_string(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _distinct_values(spark, feeds_dir, ORDER_FEED_TYPED, "customer_id", fn.id_to_string)


def upper_trim(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _distinct_values(spark, feeds_dir, ORDER_FEED, "product_name", fn.upper_trim)


def normalize_email(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _distinct_values(spark, feeds_dir, CUSTOMER_FEED, "email", fn.normalize_email)


def phone_digits(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _distinct_values(spark, feeds_dir, CUSTOMER_FEED, "phone", fn.phone_digits)


def default_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _distinct_values(spark, feeds_dir, CUSTOMER_FEED, "country", fn.default_country)


def money_cast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _distinct_values(spark, feeds_dir, ORDER_FEED, "unit_price", lambda c: fn.money_cast(c))


def quantity_cast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _distinct_values(spark, feeds_dir, ORDER_FEED, "quantity", lambda c: fn.quantity_cast(c))


def parse_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _distinct_values(spark, feeds_dir, ORDER_FEED, "order_date", fn.parse_date)


def parse_timestamp(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _distinct_values(spark, feeds_dir, ORDER_FEED, "order_timestamp", fn.parse_timestamp)


def line_amount(spark: SparkSession, feeds_dir: str) -> DataFrame:
    pairs = feed(spark, feeds_dir, ORDER_FEED).select("unit_price", "quantity").distinct()
    return pairs.select("unit_price", "quantity", fn.line_amount(F.col("unit_price"), F.col("quantity")).alias("total_amount"))


# ------------------------------------------------------------------------------ filters, joins, marts


def filter_null(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return q.filter_null(feed(spark, feeds_dir, CUSTOMER_FEED), "email")


def filter_negative_amount(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return q.filter_negative_amount(_silver_sales(spark, feeds_dir)).select(*SILVER_COLUMNS_SALES)


def filter_nonpositive_quantity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return q.filter_nonpositive_quantity(_silver_sales(spark, feeds_dir)).select(*SILVER_COLUMNS_SALES)


def customer_sales_join(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = now()
    return pair_customers_sales(_silver_customers(spark, feeds_dir, t), _silver_sales(spark, feeds_dir, t))


def merge_silver_tables(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver sales LEFT JOIN silver customers on customer_id, stored as a third table."""
    lake = Lake.fresh(spark)
    t = now()
    path = lake.path("silver", "sales_customers")
    replace_evolving(merge_tables(_silver_sales(spark, feeds_dir, t), _silver_customers(spark, feeds_dir, t), "customer_id"), path)
    return read_table(spark, path)


def unmatched_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = now()
    return lost_sales(_silver_sales(spark, feeds_dir, t), _silver_customers(spark, feeds_dir, t)).select(*SILVER_COLUMNS_SALES)


def _silver_lake(spark: SparkSession, feeds_dir: str) -> tuple[Lake, datetime]:
    lake = Lake.fresh(spark)
    t = now()
    layers.ingest(lake, layers.CUSTOMERS, customers_feed(spark, feeds_dir), t)
    layers.ingest(lake, layers.SALES, orders_feed(spark, feeds_dir), t)
    layers.silver_customers_build(spark, lake, t)
    layers.silver_sales_build(spark, lake, t)
    return lake, t


def gold_customer_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    lake, _ = _silver_lake(spark, feeds_dir)
    return layers.gold_customer_summary(spark, lake)


def gold_product_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    lake, t = Lake.fresh(spark), now()
    layers.ingest(lake, layers.SALES, orders_feed(spark, feeds_dir), t)
    layers.silver_sales_build(spark, lake, t)
    return layers.gold_product_summary(spark, lake)


def silver_customers_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    t = now()
    layers.ingest(lake, layers.CUSTOMERS, customers_feed(spark, feeds_dir), t)
    table, _ = layers.silver_customers_build(spark, lake, t + timedelta(seconds=1))
    return table


def silver_sales_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    t = now()
    layers.ingest(lake, layers.SALES, orders_feed(spark, feeds_dir), t)
    table, _ = layers.silver_sales_build(spark, lake, t + timedelta(seconds=1))
    return table


# ------------------------------------------------------------------------------ layered runs


def bronze_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    return layers.bronze_job(spark, lake, customers_feed(spark, feeds_dir), orders_feed(spark, feeds_dir), now())


def _full_run(spark: SparkSession, feeds_dir: str, lake: Lake, t: datetime) -> DataFrame:
    return layers.medallion_run(spark, lake, customers_feed(spark, feeds_dir), orders_feed(spark, feeds_dir), t)


def medallion_run(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _full_run(spark, feeds_dir, Lake.fresh(spark), now())


def medallion_rerun(spark: SparkSession, feeds_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    t1 = now()
    _full_run(spark, feeds_dir, lake, t1)
    return _full_run(spark, feeds_dir, lake, t1 + timedelta(seconds=1))


def _built_tables(spark: SparkSession, feeds_dir: str) -> list[tuple[str, str, DataFrame]]:
    """The six lake tables, all built in one run from the customer and order feeds."""
    lake, _ = _built_lake(spark, feeds_dir)
    return [(layer, name, read_table(spark, lake.path(layer, name))) for layer, name in layers.LAKE_TABLES]


def _built_lake(spark: SparkSession, feeds_dir: str) -> tuple[Lake, datetime]:
    """A lake with the six tables, all built in one run from the customer and order feeds."""
    lake, t = _silver_lake(spark, feeds_dir)
    layers.gold_layer(spark, lake)
    return lake, t


def quality_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The stored quality report over the six tables of one run."""
    lake, t = _built_lake(spark, feeds_dir)
    report = layers.quality_layer(spark, lake, t)
    return report.select("layer", "table_name", "total_records", "quality_score", "overall_score")


def score_gate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return gates.score_gate(quality_report(spark, feeds_dir))


def null_warnings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    parts = []
    for layer, name, df in _built_tables(spark, feeds_dir):
        if layer == "silver" and q.is_sales_table(name):
            continue
        parts.append(q.null_findings(layer, name, df, all_columns=(layer == "gold")))
    return q.union_all(parts)


def bronze_quality(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = now()
    return q.union_all(
        [
            q.bronze_quality(_bronze(spark, feeds_dir, CUSTOMER_FEED, S3_SOURCE, t), layers.CUSTOMERS),
            q.bronze_quality(_bronze(spark, feeds_dir, ORDER_FEED, DATALAKE_SOURCE, t), layers.SALES),
        ]
    )


def silver_quality(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = now()
    return q.union_all(
        [
            q.silver_quality(_silver_customers(spark, feeds_dir, t), layers.CUSTOMERS),
            q.silver_quality(_silver_sales(spark, feeds_dir, t), layers.SALES),
        ]
    )


def gold_quality(spark: SparkSession, feeds_dir: str) -> DataFrame:
    from layerworks.operators.marts import customer_summary, product_summary

    t = now()
    sales = _silver_sales(spark, feeds_dir, t)
    return q.union_all(
        [
            q.gold_quality(customer_summary(_silver_customers(spark, feeds_dir, t), sales), layers.CUSTOMER_SUMMARY),
            q.gold_quality(product_summary(sales), layers.PRODUCT_SUMMARY),
        ]
    )


# ------------------------------------------------------------------------------ profiles and checks


def row_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    names = (*FEEDS, LAKE_FILES, EXPECTED_COLUMNS)
    return q.union_all([q.row_count(feed(spark, feeds_dir, n)).select(F.lit(n).alias("table_name"), "total_records") for n in names])


def null_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return q.null_counts(feed(spark, feeds_dir, ORDER_FEED))


def duplicate_groups(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return q.union_all(
        [q.duplicate_groups(feed(spark, feeds_dir, n)).select(F.lit(n).alias("table_name"), "duplicate_groups") for n in (CUSTOMER_FEED, ORDER_FEED)]
    )


def validate_bronze(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return q.validate_bronze(read_layer_table(spark, feeds_dir), layers.CUSTOMERS)


def validate_generic(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return q.validate_generic(_silver_customers(spark, feeds_dir))


def validate_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return q.validate_sales(_silver_sales(spark, feeds_dir))


def generic_score(spark: SparkSession, feeds_dir: str) -> DataFrame:
    def one(name: str) -> DataFrame:
        p = q.profile(feed(spark, feeds_dir, name))
        return p.frame.select(
            F.lit(name).alias("table_name"),
            "total_records",
            "null_cells",
            "duplicate_groups",
            q.generic_score(F.col("total_records"), F.col("null_cells"), F.col("duplicate_groups")).alias("quality_score"),
        )

    return q.union_all([one(n) for n in FEEDS])


def sales_score(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = now()
    return q.union_all(
        [
            q.validate_sales(_silver_sales(spark, feeds_dir, t)).select(F.lit("sales").alias("table_name"), "*"),
            q.validate_sales(_silver_typed_sales(spark, feeds_dir, t)).select(F.lit("pos_sales").alias("table_name"), "*"),
        ]
    )


def null_rate_gate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return gates.null_rate_gate(_silver_customers(spark, feeds_dir))


def duplicate_rate_gate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = now()
    return gates.duplicate_rate_gate(
        {
            layers.CUSTOMERS: _bronze(spark, feeds_dir, CUSTOMER_FEED, S3_SOURCE, t),
            layers.SALES: _bronze(spark, feeds_dir, ORDER_FEED, DATALAKE_SOURCE, t),
        }
    )


def _instant(micros: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def _latest_landing(spark: SparkSession, feeds_dir: str) -> datetime:
    """The newest landing time over all feeds: the moment the data describes.

    Fetched as epoch microseconds, so the driver's local time zone plays no part.
    """
    landings = q.union_all([feed(spark, feeds_dir, n).select("landed_at") for n in FEEDS])
    return _instant(landings.agg(F.unix_micros(F.max("landed_at"))).first()[0])


def freshness_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    as_of = _latest_landing(spark, feeds_dir)
    return gates.freshness_check({n: feed(spark, feeds_dir, n) for n in FEEDS}, "landed_at", as_of)


def schema_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    expected = feed(spark, feeds_dir, EXPECTED_COLUMNS)
    t = now()
    declared = {CUSTOMER_FEED: "bronze.customers", CUSTOMER_FEED_EVOLVED: "bronze.customers", ORDER_FEED: "bronze.sales", ORDER_FEED_TYPED: "bronze.sales"}
    return q.union_all(
        [gates.schema_check(_bronze(spark, feeds_dir, n, S3_SOURCE, t), expected, d, n) for n, d in declared.items()]
    )


# ------------------------------------------------------------------------------ landing reconciliation


def late_order_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return landing.late_order_lines(feed(spark, feeds_dir, ORDER_FEED))


def ingest_file_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return landing.ingest_file_counts({n: feed(spark, feeds_dir, n) for n in FEEDS})


def duplicate_rows_detail(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return landing.duplicate_rows_detail(feed(spark, feeds_dir, CUSTOMER_FEED))


def latest_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The newest landed version of each customer id, with its version count."""
    return landing.latest_versions(feed(spark, feeds_dir, CUSTOMER_FEED))


def layer_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    t = now()
    bronze_c = layers.ingest(lake, layers.CUSTOMERS, customers_feed(spark, feeds_dir), t)
    bronze_s = layers.ingest(lake, layers.SALES, orders_feed(spark, feeds_dir), t)
    return landing.layer_reconciliation(
        {
            layers.CUSTOMERS: (feed(spark, feeds_dir, CUSTOMER_FEED), bronze_c, clean_customers(bronze_c, t)),
            layers.SALES: (feed(spark, feeds_dir, ORDER_FEED), bronze_s, clean_sales(bronze_s, t)),
        }
    )


# ------------------------------------------------------------------------------ file listings and maintenance


def bronze_table_info(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return listing.table_info(feed(spark, feeds_dir, LAKE_FILES), "bronze")


def silver_table_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return listing.table_stats(feed(spark, feeds_dir, LAKE_FILES), feed(spark, feeds_dir, EXPECTED_COLUMNS), "silver")


def small_file_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return listing.small_file_report(feed(spark, feeds_dir, LAKE_FILES), SMALL_FILE_TARGET)


def _listing_as_of(spark: SparkSession, feeds_dir: str) -> datetime:
    """The newest event in the listing (a modification or a retirement)."""
    files = feed(spark, feeds_dir, LAKE_FILES)
    return _instant(files.agg(F.unix_micros(F.greatest(F.max("modified_at"), F.max("retired_at")))).first()[0])


def vacuum_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Dry run: the listed files retired longer ago than 168 hours before the listing's newest event."""
    files = feed(spark, feeds_dir, LAKE_FILES)
    removable = listing.vacuum_candidates(files, _listing_as_of(spark, feeds_dir), listing.DEFAULT_RETENTION_HOURS)
    return removable.select("file_id", "layer", "table_name", "file_path", "size_bytes", "retired_at")


def column_statistics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Statistics of bronze sales over the order feed's columns, stored with the table."""
    from layerworks.operators.maintenance import store_statistics

    lake = Lake.fresh(spark)
    layers.ingest(lake, layers.SALES, orders_feed(spark, feeds_dir), now())
    cols = feed(spark, feeds_dir, ORDER_FEED).columns
    return store_statistics(spark, lake.path("bronze", layers.SALES), cols)


def optimize_bronze_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    layers.ingest(lake, layers.SALES, orders_feed(spark, feeds_dir), now())
    path = lake.path("bronze", layers.SALES)
    optimize_table(spark, path, BRONZE_CLUSTER_COLUMNS, target_bytes=1024 * 1024)
    return read_table(spark, path)


def optimize_silver_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    path = lake.path("silver", layers.SALES)
    replace_evolving(_silver_sales(spark, feeds_dir), path)
    optimize_table(spark, path, ("customer_id", "order_date"), target_bytes=1024 * 1024)
    return read_table(spark, path)


def zorder_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    path = lake.path("silver", layers.SALES)
    replace_evolving(_silver_sales(spark, feeds_dir), path)
    zorder(spark, path, ("customer_id", "order_date"), target_bytes=512 * 1024)
    return read_table(spark, path)
