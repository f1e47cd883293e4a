"""Jobs over several feeds against their reference SQL, and hand-made cases of their rules."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from layerworks.operators import conformed, history
from layerworks.operators.gates import DeclaredColumn, offending_columns
from layerworks.plans import feeds, sales_jobs
from layerworks.plans import sales_jobs_sql as ref
from tests.compare import assert_same_bag
from tests.conftest import data_root

CASES = {
    "conformed_sales": (sales_jobs.conformed_sales, ref.CONFORMED_SALES_SQL),
    "cohort_retention": (sales_jobs.cohort_retention, ref.COHORT_RETENTION_SQL),
    "customer_history": (sales_jobs.customer_history, ref.CUSTOMER_HISTORY_SQL),
    "state_sales_at_order_time": (sales_jobs.state_sales_at_order_time, ref.STATE_SALES_AT_ORDER_TIME_SQL),
    "sales_quarantine": (sales_jobs.sales_quarantine, ref.SALES_QUARANTINE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    feeds_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(feeds_dir):
        pytest.skip(f"{folder} tables not present")
    job, sql = CASES[name]
    assert_same_bag(job(spark, feeds_dir), feeds_dir, sql)


def test_checked_landing_refuses_the_typed_source(spark):
    feeds_dir = os.path.join(data_root(), "sf0.001")
    rows = {r["feed"]: r for r in sales_jobs.schema_gated_ingest(spark, feeds_dir).collect()}
    counts = {name: feeds.feed(spark, feeds_dir, name).count() for name in feeds.FEEDS}
    assert {name: r["batch_records"] for name, r in rows.items()} == counts
    refused = rows["order_feed_typed"]
    assert refused["schema_validation"] == "FAIL"
    assert refused["failed_columns"] == ["customer_id", "order_date", "order_id", "order_timestamp", "quantity", "unit_price"]
    assert refused["table_records"] == counts["order_feed"]
    assert rows["customer_feed_evolved"]["schema_validation"] == "PASS"
    assert rows["customer_feed_evolved"]["table_records"] == counts["customer_feed"] + counts["customer_feed_evolved"]


def test_offending_columns(spark):
    batch = spark.createDataFrame([], "a int, b string, extra date").schema
    declared = {"a": DeclaredColumn("bigint", True), "b": DeclaredColumn("string", True), "c": DeclaredColumn("int", False)}
    assert offending_columns(batch, declared) == ["a", "c"]
    stored = spark.createDataFrame([], "b int, extra date").schema
    assert offending_columns(batch, declared, stored) == ["a", "b", "c"]
    assert offending_columns(batch, {}) == []


def test_fractional_and_huge_ids_are_null(spark):
    ids = [1.0, -0.0, 1.5, float("nan"), float("inf"), 2.0**63, -(2.0**63), None]
    df = spark.createDataFrame([(x,) for x in ids], "id double")
    got = [r[0] for r in df.select(conformed.whole_id(df["id"], df.schema["id"].dataType)).collect()]
    assert got == [1, 0, None, None, None, None, -(2**63), None]


def test_history_returns_to_earlier_values_and_ignores_repeats(spark):
    def at(day):
        return datetime(2024, 1, day, tzinfo=timezone.utc)

    columns = "customer_id bigint, " + ", ".join(f"{c} string" for c in history.TRACKED_COLUMNS) + ", landed_at timestamp"

    def record(state, day):
        return (1, "A", "B", None, None, None, None, state, "US", at(day))

    days = [record("TX", 1), record("TX", 2), record("CA", 3), record("TX", 4), record("CA", 4), record("CA", 5)]
    got = history.customer_history([spark.createDataFrame(days, columns)]).orderBy("valid_from").collect()
    # On day 4 the greater of two records counts, which is TX.
    assert [(r["state"], r["is_current"]) for r in got] == [("TX", False), ("CA", False), ("TX", False), ("CA", True)]
    assert got[0]["valid_to"] == got[1]["valid_from"]
