"""Tables kept current batch by batch: against their reference SQL, and after repeated and cut-off batches."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from layerworks.operators.drift import DriftGate, drift, value_counts
from layerworks.operators.references import column_references
from layerworks.operators.restatement import DailySales
from layerworks.operators.running_profile import RunningProfile
from layerworks.operators.upsert import upsert_customers
from layerworks.plans import incremental_jobs as jobs
from layerworks.plans import incremental_jobs_sql as ref
from layerworks.sources import fs, tables
from layerworks.sources.files import describe_table, list_table_files
from layerworks.streaming import read_landing, stream_product_summary, stream_quality_counts
from layerworks.streaming.alerts import LateLineAlerts
from layerworks.streaming.sessions import UserSessions
from tests.compare import assert_same_bag, duckdb_rows
from tests.conftest import data_root

CASES = {
    "daily_sales_restatement": (jobs.daily_sales_restatement, ref.DAILY_SALES_SQL),
    "customer_upsert": (jobs.customer_upsert, ref.CUSTOMER_UPSERT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    feeds_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(feeds_dir):
        pytest.skip(f"{folder} tables not present")
    job, sql = CASES[name]
    assert_same_bag(job(spark, feeds_dir), feeds_dir, sql)


def _files(spark, path):
    return {(r["file_path"], r["modified_at"]) for r in list_table_files(spark, path, "", "").collect()}


def _lines(spark, *lines):
    """Made-up order lines: (order id, order date, landing day)."""
    rows = [(i, "2.50", "2", d, datetime(2024, 3, day, tzinfo=timezone.utc)) for i, d, day in lines]
    return spark.createDataFrame(rows, "order_id bigint, unit_price string, quantity string, order_date string, landed_at timestamp")


def test_only_touched_dates_are_restated(spark, scratch_dir):
    sales = DailySales(f"{scratch_dir}/lines", f"{scratch_dir}/figures")
    sales.add(_lines(spark, (1, "2024-03-01", 1), (1, "2024-03-01", 1), (2, "2024-03-02", 2), (3, "unknown", 2)), "a")
    before = _files(spark, sales.figures_path)
    late = _lines(spark, (4, "2024-03-01", 5))
    assert sales.add(late, "b") == 1
    after = _files(spark, sales.figures_path)
    assert {f.split("order_date=")[1][:10] for f, _ in before - after} == {"2024-03-01"}
    assert sales.add(late, "b") == 1 and sales.add(late.limit(0), "c") == 0
    got = {r["order_date"]: (r["total_lines"], r["total_orders"], r["total_revenue"]) for r in tables.read_table(spark, sales.figures_path).collect()}
    assert got == {date(2024, 3, 1): (3, 2, 15.0), date(2024, 3, 2): (1, 1, 5.0), None: (1, 1, 5.0)}


def test_a_batch_that_failed_before_its_figures_is_given_again(spark, scratch_dir, monkeypatch):
    sales = DailySales(f"{scratch_dir}/lines", f"{scratch_dir}/figures")
    sales.add(_lines(spark, (1, "2024-03-01", 1)), "a")
    late = _lines(spark, (2, "2024-03-01", 4))
    with monkeypatch.context() as broken:
        broken.setattr("layerworks.operators.restatement.replace_partitions", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sales.add(late, "b")
    sales.add(late, "b")
    assert [r["total_lines"] for r in tables.read_table(spark, sales.figures_path).collect()] == [2]


def _customers(spark, ids, day, **values):
    names = ("first_name", "last_name", "email", "phone", "address", "city", "state", "country")
    rows = [(i, *[values.get(n, n) for n in names], *[v for n, v in values.items() if n not in names], datetime(2024, 1, day, tzinfo=timezone.utc)) for i in ids]
    more = "".join(f", {n} string" for n in values if n not in names)
    return spark.createDataFrame(rows, "customer_id bigint, " + ", ".join(f"{n} string" for n in names) + more + ", landed_at timestamp")


def test_merging_rewrites_only_files_of_the_batch(spark, scratch_dir):
    path = f"{scratch_dir}/customers"
    upsert_customers(_customers(spark, range(400), 5, zip_code="12345"), path, files=8)
    before = _files(spark, path)
    batch = _customers(spark, [3, 5, 9000], 9, city="Ulm", loyalty_tier="gold")
    replaced = upsert_customers(batch, path)
    after = _files(spark, path)
    assert len(before) == 8 and len(replaced) == 1 and len(before & after) == 7
    older = _customers(spark, [3, 7], 1, city="Old", loyalty_tier="none")
    upsert_customers(older, path)
    once = sorted(map(str, tables.read_table(spark, path).collect()))
    for again in (batch, older):
        upsert_customers(again, path)
    assert sorted(map(str, tables.read_table(spark, path).collect())) == once
    rows = {r["customer_id"]: (r["city"], r["zip_code"], r["loyalty_tier"]) for r in tables.read_table(spark, path).collect()}
    assert len(rows) == 401
    assert rows[3] == ("ULM", "12345", "gold") and rows[9000] == ("ULM", None, "gold")
    assert rows[7] == ("CITY", "12345", "none") and rows[8] == ("CITY", "12345", None)


def test_a_cut_off_exchange_of_files_is_finished_by_the_next_write(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/customers"
    upsert_customers(_customers(spark, range(40), 5), path, files=4)
    moved = []

    def stops(spark, src, dst, move=fs.rename):
        if moved:
            raise KeyboardInterrupt
        moved.append(move(spark, src, dst))

    with monkeypatch.context() as broken:
        broken.setattr(fs, "rename", stops)
        with pytest.raises(KeyboardInterrupt):
            upsert_customers(_customers(spark, [1, 39], 9, city="Ulm"), path)
    upsert_customers(_customers(spark, [2], 9, city="Ulm"), path)
    rows = tables.read_table(spark, path).collect()
    assert len(rows) == 40 and {r["customer_id"] for r in rows if r["city"] == "ULM"} == {1, 2, 39}


def test_batches_land_in_the_folders_of_a_table_laid_out_by_date(spark, scratch_dir):
    path = f"{scratch_dir}/dated"
    day = date(2024, 5, 1)

    def rows(*numbers):
        return spark.createDataFrame([(n, day + timedelta(n % 3)) for n in numbers], "n int, date_partition date")

    tables.append_evolve(rows(1, 2, 3), path, partition_by=["date_partition"])
    for _ in range(2):
        tables.land_batch(rows(4, 5), path, "batch-0")
    tables.append_evolve(rows(6), path)
    assert sorted(r["n"] for r in tables.read_table(spark, path).collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(r["n"] for r in tables.read_table(spark, path).where("date_partition = '2024-05-02'").collect()) == [1, 4]
    described = describe_table(spark, path, "dated").first()
    assert described["total_records"] == 6 and described["partition_columns"] == ["date_partition"]
    with pytest.raises(tables.SchemaConflict):
        tables.land_batch(spark.createDataFrame([(1,)], "n int"), path, "batch-1")


def test_counts_catch_up_after_a_stop_between_the_two_writes(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"

    def land(name, *days_late):
        ordered = datetime(2024, 3, 1, tzinfo=timezone.utc)
        rows = [(i, 7, "2024-03-01 00:00:00", ordered + timedelta(days=d)) for i, d in enumerate(days_late)]
        schema = "order_id bigint, customer_id bigint, order_timestamp string, landed_at timestamp"
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/{name}")
        return read_landing(spark, f"{landing}/*", spark.createDataFrame([], schema).schema)

    alerts = LateLineAlerts(f"{scratch_dir}/alerts")
    alerts.update(land("a", 0, 1, 2, 2, 3))
    alerts.flag(land("b", 2, 4))  # stopped before counting
    alerts.update(land("c", 0.5, 4))
    got = sorted((r["landed_date"].day, r["delay_hours"], r["late_on_date"]) for r in alerts.read(spark).collect())
    assert got == [(3, 48.0, 3)] * 3 + [(4, 72.0, 1)] + [(5, 96.0, 2)] * 2


def test_merged_profiles_come_close_to_exact_ones(spark):
    feeds_dir = os.path.join(data_root(), "sf0.001")
    columns, exact = duckdb_rows(feeds_dir, ref.TABLE_PROFILE_SQL)
    got = {(r["landed_month"], r["column_name"]): r.asDict() for r in jobs.running_table_profile(spark, feeds_dir).collect()}
    assert len(got) == len(exact)
    for row in (dict(zip(columns, r)) for r in exact):
        mine = got[row["landed_month"], row["column_name"]]
        assert all(mine[c] == row[c] for c in ("total_records", "null_count"))
        assert abs(mine["distinct_count"] - row["distinct_count"]) <= 0.05 * row["distinct_count"]
        assert (mine["median"] is None) == (row["median"] is None)


def test_a_merged_median_has_half_of_the_values_on_either_side(spark, scratch_dir):
    profiles = RunningProfile(f"{scratch_dir}/profiles")
    parts = {date(2024, m, 1): spark.range(20_000 * m).selectExpr(f"pow(id % 7919, {m}) AS x", "CAST(NULL AS int) AS y") for m in (1, 2, 3)}
    for period in (3, 1, 2, 1):
        profiles.add(parts[date(2024, period, 1)], date(2024, period, 1), ["x", "y"], ["x", "y"])
    for r in profiles.read(spark).collect():
        rows = [df for period, df in parts.items() if period <= r["period"]]
        values = sorted(x[0] for df in rows for x in df.select("x").collect())
        assert r["total_records"] == len(values)
        if r["column_name"] == "x":
            assert max(sum(v < r["median"] for v in values), sum(v > r["median"] for v in values)) <= 0.51 * len(values)
        else:
            assert r["median"] is None and r["null_count"] == len(values) and r["distinct_count"] == 0


def test_drift_equals_the_distance_of_plain_distributions(spark):
    rng = random.Random(4)

    def rows(shift, n):
        return [(rng.choice(["a", "b", None, "c"][: 2 + shift]), rng.choice([None, rng.gauss(shift, 3), -1e6, 0.0, -0.0])) for _ in range(n)]

    old, new = rows(0, 300), rows(2, 170)
    counts = [value_counts(spark.createDataFrame(r, "k string, v double"), ["k"], ["v"]) for r in (new, old)]
    got = drift(*counts, ["k"], ["v"])
    shares = [Counter(k for k, _ in r) for r in (new, old)]
    assert got["k"] == pytest.approx(sum(abs(shares[0][k] / 170 - shares[1][k] / 300) for k in {*shares[0], *shares[1]}) / 2)
    values = [[v for _, v in r if v is not None] for r in (new, old)]
    gaps = [abs(sum(x <= v for x in values[0]) / len(values[0]) - sum(x <= v for x in values[1]) / len(values[1])) for v in values[0] + values[1]]
    assert got["v"] == pytest.approx(max(gaps))


def test_refused_batches_leave_the_table_as_it_is(spark, scratch_dir):
    gate = DriftGate(f"{scratch_dir}/table", f"{scratch_dir}/counts", ["k"], ["v"])

    def batch(*values):
        return spark.createDataFrame([(k, float(v)) for k, v in values], "k string, v double")

    usual, odd = batch(("a", 1), ("b", 2), ("a", 3)), batch(("c", 90), ("c", 91))
    assert gate.offer(usual, "1") == ({"k": None, "v": None}, True)
    assert gate.offer(odd, "2") == ({"k": 1.0, "v": 1.0}, False)
    assert gate.offer(usual, "3") == ({"k": 0.0, "v": 0.0}, True)
    gate.offer(usual, "3")
    assert tables.read_table(spark, gate.table_path).count() == 6


def test_sessions_are_corrected_by_late_events(spark, scratch_dir):
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    stored = UserSessions(f"{scratch_dir}/sessions")
    schema = "event_id bigint, ts timestamp, user_id bigint, event_type string"

    def arrive(name, *events):
        rows = [(i, None if h is None else start + timedelta(hours=h), user, kind) for i, h, user, kind in events]
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/in/{name}")
        stored.update(read_landing(spark, f"{scratch_dir}/in/*", spark.createDataFrame([], schema).schema))
        return sorted(((r["session_start"] - datetime(2024, 3, 1)).total_seconds() / 3600, r["total_events"], r["purchases"]) for r in stored.read(spark).where("user_id = 1").collect())

    assert arrive("a", (1, 0, 1, "view"), (2, 8, 1, "purchase"), (3, 0, 2, "view"), (4, None, 1, "view")) == [(0, 1, 0), (8, 1, 1)]
    assert arrive("b", (2, 8, 1, "purchase"), (5, 14, 1, "view"), (6, 1, None, "view")) == [(0, 1, 0), (8, 1, 1), (14, 1, 0)]
    assert arrive("c", (7, 4, 1, "purchase")) == [(0, 3, 2), (14, 1, 0)]
    weeks = [(100 + i, 5.5 * i, 3, "view") for i in range(100)]
    arrive("d", *weeks)
    assert [(r["total_events"]) for r in stored.read(spark).where("user_id = 3").collect()] == [100]


def test_references_equal_those_of_plain_sets(spark):
    nan = float("nan")
    a = spark.createDataFrame([(1, "x", 1.5), (2, "y", nan), (3, None, -0.0), (3, "1", 1e300)], "id bigint, name string, part double")
    b = spark.createDataFrame([(1.0, 3, "x "), (2.0, 2, "y"), (3.0, 1, "1"), (0.0, 0, "x"), (nan, None, None)], "num double, small int, text string")
    got = {(r["column_name"], r["referred_column"]): (r["distinct_values"], r["shared_values"]) for r in column_references({"a": a, "b": b}).collect()}
    assert got == {("id", "num"): (3, 3), ("id", "small"): (3, 3), ("name", "text"): (3, 3)}
    some = {(r["column_name"], r["referred_column"]) for r in column_references({"a": a, "b": b}, 0.3).collect()}
    assert ("part", "num") in some and ("text", "name") in some and ("name", "num") not in some


def test_a_landed_period_is_read_without_the_others(spark):
    feed = spark.range(60).selectExpr("id", "timestamp_seconds(1700000000 + id * 86400) AS landed_at")
    periods = [(day, lines.count(), set(lines.inputFiles())) for day, lines in jobs.landed_periods(feed, "month")]
    assert [(day, n) for day, n, _ in periods] == [(date(2023, 11, 1), 17), (date(2023, 12, 1), 31), (date(2024, 1, 1), 12)]
    files = [f for _, _, some in periods for f in some]
    assert files and len(files) == len(set(files))


def test_values_in_many_columns_are_merged_in_place(spark):
    wide = spark.range(20).selectExpr(*[f"id + {1000 * i} AS c{i}" for i in range(70)])
    found = column_references({"wide": wide, "keys": spark.range(69_000, 69_020).toDF("k")})
    pairs = {(r["table_name"], r["column_name"], r["referred_column"], r["shared_values"]) for r in found.collect()}
    assert pairs == {("wide", "c69", "k", 20), ("keys", "k", "c69", 20)}
    assert "ObjectHashAggregate" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("summary", ["quality", "products"])
def test_a_summary_keeps_its_state_in_few_parts(spark, scratch_dir, summary):
    feed = spark.read.parquet(os.path.join(data_root(), "sf0.001", "order_feed.parquet"))
    feed.write.parquet(f"{scratch_dir}/landing")
    stream = read_landing(spark, f"{scratch_dir}/landing", feed.schema)
    with tables.session_setting(spark, "spark.sql.shuffle.partitions", 40):
        if summary == "quality":
            query = stream_quality_counts(stream, f"{scratch_dir}/t", f"{scratch_dir}/progress")
        else:
            query = stream_product_summary(stream, f"{scratch_dir}/t", f"{scratch_dir}/progress", tables.run_time())
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        query.awaitTermination()
    parts = [n for n in os.listdir(f"{scratch_dir}/progress/state/0") if n.isdigit()]
    assert len(parts) == 16
    counted = "total_records" if summary == "quality" else "total_orders"
    assert tables.read_table(spark, f"{scratch_dir}/t").selectExpr(f"sum({counted})").first()[0] == feed.count()
