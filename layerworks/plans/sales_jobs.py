"""Jobs that combine several feeds, each a function of ``(spark, feeds_dir)``.

They store their result in a fresh lake and return the stored table, like the jobs in
:mod:`layerworks.plans.feeds`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerworks.operators import conformed, history
from layerworks.operators.cleaning import clean_sales
from layerworks.operators.gates import declared_columns
from layerworks.operators.lineage import ingestion_lineage
from layerworks.operators.quarantine import sales_faults
from layerworks.operators.references import column_references
from layerworks.plans import feeds, layers
from layerworks.sources.tables import Lake, overwrite_evolve, read_table, run_time


#: Tables whose columns are searched for references.
LINKED_TABLES = (
    "customer_feed", "customer_feed_evolved", "order_feed", "order_feed_typed", "lake_files", "expected_columns",
    "customer", "supplier", "part", "orders", "lineitem", "nation", "region",
)


def _stored(df: DataFrame, lake: Lake, layer: str, name: str) -> DataFrame:
    path = lake.path(layer, name)
    overwrite_evolve(df, path)
    return read_table(df.sparkSession, path)


def conformed_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Both order sources in one silver table, each line once however often it was delivered."""
    sources = {layers.DATALAKE_SOURCE: feeds.ORDER_FEED, layers.S3_SOURCE: feeds.ORDER_FEED_TYPED}
    sales = conformed.conformed_sales({source: feeds.feed(spark, feeds_dir, name) for source, name in sources.items()})
    return _stored(sales, Lake.fresh(spark), "silver", "conformed_sales")


def cohort_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers of each first-order month who order again in later months, stored as gold."""
    retention = conformed.cohort_retention(conformed_sales(spark, feeds_dir))
    return _stored(retention, Lake.fresh(spark), "gold", "cohort_retention")


def customer_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every version of every customer record of both customer feeds, stored as silver."""
    both = [feeds.feed(spark, feeds_dir, name) for name in (feeds.CUSTOMER_FEED, feeds.CUSTOMER_FEED_EVOLVED)]
    return _stored(history.customer_history(both), Lake.fresh(spark), "silver", "customer_history")


def state_sales_at_order_time(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly sales by the customer's state at order time, stored as gold."""
    t = run_time()
    orders = feeds.orders_feed(spark, feeds_dir)
    sales = clean_sales(ingestion_lineage(orders.frame, t, orders.source, orders.location), t)
    by_state = history.state_sales_at_order_time(sales, customer_history(spark, feeds_dir))
    return _stored(by_state, Lake.fresh(spark), "gold", "state_sales")


def sales_quarantine(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store sound order lines as silver sales and return the stored faulty ones, as delivered."""
    lake, t = Lake.fresh(spark), run_time()
    orders = feeds.orders_feed(spark, feeds_dir)
    reasons = sales_faults(orders.frame.schema)
    sound = orders.frame.where(F.size(reasons) == 0)
    _stored(clean_sales(ingestion_lineage(sound, t, orders.source, orders.location), t), lake, "silver", layers.SALES)
    faulty = orders.frame.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return _stored(faulty, lake, "silver", "sales_quarantine")


def schema_gated_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Land the feeds that honour the declared bronze schemas; one row per feed, landed or refused."""
    lake, t = Lake.fresh(spark), run_time()
    declared = feeds.feed(spark, feeds_dir, feeds.EXPECTED_COLUMNS)
    batches = (
        (feeds.CUSTOMER_FEED, layers.CUSTOMERS, layers.S3_SOURCE),
        (feeds.CUSTOMER_FEED_EVOLVED, layers.CUSTOMERS, layers.S3_SOURCE),
        (feeds.ORDER_FEED, layers.SALES, layers.DATALAKE_SOURCE),
        (feeds.ORDER_FEED_TYPED, layers.SALES, layers.S3_SOURCE),
    )
    wanted = {table: declared_columns(declared, f"bronze.{table}") for table in (layers.CUSTOMERS, layers.SALES)}
    rows = []
    for name, table, source in batches:
        batch = layers.Feed(feeds.feed(spark, feeds_dir, name), feeds.feed_path(feeds_dir, name), source)
        landed = layers.ingest_checked(lake, table, batch, wanted[table], t)
        rows.append((name, table, landed.batch_records, "FAIL" if landed.failed else "PASS", landed.failed, landed.table_records))
    return spark.createDataFrame(
        rows,
        "feed string, table_name string, batch_records bigint, schema_validation string, "
        "failed_columns array<string>, table_records bigint",
    )


def table_references(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Columns of any table that refer to columns of another, found from their values."""
    return column_references({name: feeds.feed(spark, feeds_dir, name) for name in LINKED_TABLES})
