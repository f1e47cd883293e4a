"""Feed jobs that have no single reference query, checked by brute force or by explicit rules."""

import math
import os
from decimal import Decimal

import pytest

from layerworks.plans import cli, feeds
from layerworks.plans import reference_sql as ref
from layerworks.sources.tables import Lake, read_table
from tests.compare import duckdb_rows
from tests.conftest import data_root


def _dir(folder="sf0.001"):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables not present")
    return path


def double_text(v: float) -> str:
    """Shortest round-trip digits of a double, written plainly in [1e-3, 1e7), else as d.dddE<n>."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    sign = "-" if v < 0 else ""
    t = Decimal(repr(abs(v))).as_tuple()
    digits = "".join(map(str, t.digits))
    exp10 = t.exponent + len(digits) - 1
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= abs(v) < 1e7:
        if exp10 >= 0:
            whole = (digits + "0" * (exp10 + 1))[: exp10 + 1]
            frac = digits[exp10 + 1 :] or "0"
        else:
            whole, frac = "0", "0" * (-exp10 - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_id_to_string_matches_shortest_digits(spark, folder):
    rows = feeds.id_to_string(spark, _dir(folder)).collect()
    assert rows
    for r in rows:
        raw = r["raw_customer_id"]
        assert r["customer_id"] == (None if raw is None else double_text(raw)), raw
    assert double_text(7.0) == "7.0" and double_text(1000000011280.0) == "1.00000001128E12"


def test_column_statistics_against_exact_values(spark):
    folder = _dir()
    stats = {r["column_name"]: r for r in feeds.column_statistics(spark, folder).collect()}
    assert list(stats) == list(ref.ORDER_FEED_COLUMNS)
    for c in ref.ORDER_FEED_COLUMNS:
        text = c
        if c == "landed_at":
            text = f"strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
        elif c in ("order_id", "customer_id"):
            text = f"CAST({c} AS VARCHAR)"
        is_text = c not in ("order_id", "customer_id", "landed_at")
        sql = (
            f"SELECT count(*), count(*) FILTER (WHERE {c} IS NULL), count(DISTINCT {c}), "
            f"(SELECT {text} FROM order_feed WHERE {c} IS NOT NULL ORDER BY {c} LIMIT 1), "
            f"(SELECT {text} FROM order_feed WHERE {c} IS NOT NULL ORDER BY {c} DESC LIMIT 1), "
            + (f"avg(length({c})), max(length({c}))" if is_text else "NULL, NULL")
            + " FROM order_feed"
        )
        _, [(total, nulls, distinct, lo, hi, avg_len, max_len)] = duckdb_rows(folder, sql)
        s = stats[c]
        assert (s["total_records"], s["null_count"]) == (total, nulls), c
        assert abs(s["distinct_count"] - distinct) <= 0.1 * distinct, c
        assert (s["min_value"], s["max_value"]) == (lo, hi), c
        if is_text:
            assert abs(s["avg_length"] - avg_len) < 1e-9 and s["max_length"] == max_len, c
        else:
            assert s["avg_length"] is None and s["max_length"] is None, c


def test_schema_check_issues(spark):
    folder = _dir()
    got = {(r["table_name"], r["column_name"]): r for r in feeds.schema_check(spark, folder).collect()}
    typed = {c: got[("order_feed_typed", c)]["issue"] for t, c in got if t == "order_feed_typed"}
    assert typed == {
        "order_id": "mistyped",
        "customer_id": "mistyped",
        "unit_price": "mistyped",
        "quantity": "mistyped",
        "order_date": "mistyped",
        "order_timestamp": "mistyped",
        "currency": "extra",
        "source_path": "extra",
        "landed_at": "extra",
    }
    order_id = got[("order_feed_typed", "order_id")]
    assert (order_id["expected_type"], order_id["actual_type"]) == ("bigint", "double")
    _, [(bad_ids,)] = duckdb_rows(folder, "SELECT count(*) FROM order_feed_typed WHERE NOT isfinite(order_id)")
    assert order_id["uncastable"] == bad_ids
    evolved = {c: got[("customer_feed_evolved", c)]["issue"] for t, c in got if t == "customer_feed_evolved"}
    assert evolved["zip_code"] == "missing" and evolved["tags"] == "extra"
    assert got[("customer_feed_evolved", "preferences")]["actual_type"] == "struct<channel:string,opt_in:boolean>"
    assert not [k for k in got if k[0] == "order_feed" and got[k]["issue"] != "extra"]


def test_cli_runs_chosen_layers_and_fails_fast(spark, scratch_dir):
    folder = _dir()
    lake = os.path.join(scratch_dir, "lake")
    assert cli.main(["--feeds", folder, "--lake", lake, "--layers", "bronze"], spark=spark) == 0
    assert read_table(spark, Lake(lake).path("bronze", "sales")).count() > 0
    assert not os.path.exists(Lake(lake).path("silver", "sales"))
    missing = os.path.join(scratch_dir, "nothing")
    assert cli.main(["--feeds", missing, "--lake", lake, "--layers", "bronze,silver"], spark=spark) == 1
    assert cli.main(["--feeds", folder, "--lake", lake, "--layers", "platinum"], spark=spark) == 1


def test_cluster_columns_from_the_command_line():
    assert cli.cluster_columns(["sales=customer_id, order_date", "customers=state"]) == {
        "sales": ["customer_id", "order_date"],
        "customers": ["state"],
    }
    for wrong in ("sales", "sales=", "orders=state"):
        with pytest.raises(ValueError):
            cli.cluster_columns([wrong])


def test_typed_orders_land_in_their_own_table(spark):
    out = feeds.bronze_ingest_typed_orders(spark, _dir())
    assert dict(out.dtypes)["order_id"] == "double"
    assert out.count() == spark.read.parquet(os.path.join(_dir(), "order_feed_typed.parquet")).count()


def test_late_order_lines_on_a_stream_equals_batch(spark, scratch_dir):
    import datetime as dt

    from layerworks.operators.landing import late_order_lines

    # Made-up order lines: on time, two days late, unreadable time, offset time.
    rows = [
        (1, 7, "2024-03-01 10:00:00", dt.datetime(2024, 3, 1, 12, 0)),
        (2, 7, "2024-03-01 10:00:00", dt.datetime(2024, 3, 3, 10, 0)),
        (3, None, "junk", dt.datetime(2024, 3, 9, 0, 0)),
        (4, 8, "2024-03-01T10:00:00+02:00", dt.datetime(2024, 3, 2, 8, 30)),
    ]
    schema = "order_id bigint, customer_id bigint, order_timestamp string, landed_at timestamp"
    landing = os.path.join(scratch_dir, "landing")
    spark.createDataFrame(rows, schema).write.parquet(landing)
    stream = spark.readStream.schema(schema).parquet(landing)
    q = (
        late_order_lines(stream)
        .writeStream.format("memory")
        .queryName("late_lines_check")
        .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    streamed = sorted(tuple(r) for r in spark.table("late_lines_check").collect())
    batch = sorted(tuple(r) for r in late_order_lines(spark.read.parquet(landing)).collect())
    assert streamed == batch
    assert [(r[0], r[4]) for r in batch] == [(2, 48.0), (4, 24.5)]


def test_sized_write_spreads_the_hottest_customer(spark):
    from pyspark.sql import functions as F

    folder = _dir("sf0.01") if os.path.isdir(os.path.join(data_root(), "sf0.01")) else _dir()
    out = feeds.sized_write(spark, folder)
    hottest = out.groupBy("customer_id").count().orderBy(F.desc("count")).first()["customer_id"]
    files = out.where(F.col("customer_id") == hottest).select(F.input_file_name()).distinct().count()
    assert len(out.inputFiles()) > 1 and files > 1
    assert out.count() == spark.read.parquet(os.path.join(folder, "order_feed.parquet")).count()
