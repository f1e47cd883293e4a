"""What jobs with run-time stamps store: business columns against reference SQL, and lineage values."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from layerworks.plans import feeds, layers
from layerworks.plans import reference_sql as ref
from layerworks.sources.tables import Lake, table_exists
from tests.compare import assert_same_bag
from tests.conftest import data_root

CUSTOMERS_SQL = "SELECT * FROM customer_feed"
ORDERS_SQL = "SELECT * FROM order_feed"

#: Job, its business rows, and the source label that its lineage must name.
CASES = {
    "bronze_ingest_customers": (feeds.bronze_ingest_customers, CUSTOMERS_SQL, layers.S3_SOURCE),
    "bronze_ingest_orders": (feeds.bronze_ingest_orders, ORDERS_SQL, layers.DATALAKE_SOURCE),
    "bronze_ingest_typed_orders": (feeds.bronze_ingest_typed_orders, "SELECT * FROM order_feed_typed", layers.S3_SOURCE),
    "silver_customers_build": (feeds.silver_customers_build, ref.SILVER_CUSTOMERS_SELECT, layers.S3_SOURCE),
    "silver_sales_build": (feeds.silver_sales_build, ref.SILVER_SALES_SELECT, layers.DATALAKE_SOURCE),
    "sized_write": (feeds.sized_write, ref.SILVER_SALES_SELECT, layers.DATALAKE_SOURCE),
    "partitioned_write": (
        feeds.partitioned_write,
        "SELECT *, CAST(landed_at AS DATE) AS date_partition FROM order_feed",
        layers.DATALAKE_SOURCE,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stored_rows_and_lineage(spark, name):
    job, sql, source = CASES[name]
    feeds_dir = os.path.join(data_root(), "sf0.001")
    stored = job(spark, feeds_dir)
    business = [c for c in stored.columns if not c.startswith("_")]
    assert_same_bag(stored.select(*business), feeds_dir, f"SELECT {', '.join(business)} FROM ({sql})")
    lineage = stored.select("_source", "_source_path", "_ingestion_timestamp").distinct().collect()
    assert len(lineage) == 1
    assert lineage[0]["_source"] == source
    assert lineage[0]["_source_path"].startswith(feeds_dir)


def test_typed_sales_values(spark):
    """The databases write doubles differently as text, so ids are compared as numbers here."""
    feeds_dir = os.path.join(data_root(), "sf0.001")
    ids = [f"CAST({c} AS DOUBLE) AS {c}" for c in ("order_id", "customer_id")]
    chosen = ids + [c for c in ref.SILVER_SALES_COLUMNS if c not in ("order_id", "customer_id")]
    stored = feeds.clean_typed_sales(spark, feeds_dir).selectExpr(*chosen)
    assert_same_bag(stored, feeds_dir, f"SELECT {', '.join(chosen)} FROM ({ref.SILVER_TYPED_SALES_SELECT})")


def test_merged_tables_keep_the_order_of_columns(spark):
    columns = feeds.merge_silver_tables(spark, os.path.join(data_root(), "sf0.001")).columns
    left = feeds.clean_sales_job(spark, os.path.join(data_root(), "sf0.001")).columns
    assert columns[: len(left)] == left
    assert len(columns) == 29


def test_later_layers_do_not_run_after_a_failure(spark, scratch_dir, monkeypatch):
    def fail(*_):
        raise OSError("storage is gone")

    monkeypatch.setattr(layers, "silver_sales_build", fail)
    feeds_dir, lake = os.path.join(data_root(), "sf0.001"), Lake(scratch_dir)
    with pytest.raises(layers.LayerFailed) as failure:
        layers.medallion_run(
            spark, lake, feeds.customers_feed(spark, feeds_dir), feeds.orders_feed(spark, feeds_dir), datetime.now(timezone.utc)
        )
    assert failure.value.layer == "silver"
    assert table_exists(spark, lake.path("bronze", layers.SALES))
    assert not table_exists(spark, lake.path("gold", layers.CUSTOMER_SUMMARY))
    assert not table_exists(spark, lake.path("quality", layers.REPORT))
