"""Cleaning rules, marts and quality checks on small rows built here (all values made up)."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerworks import functions as fn
from layerworks.operators import gates
from layerworks.operators import quality as q
from layerworks.operators.cleaning import clean_customers, clean_sales
from layerworks.operators.lineage import business_columns, ingestion_lineage, processing_lineage

T0 = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 6, 2, 12, 0, tzinfo=dt.timezone.utc)

CUSTOMER_SCHEMA = "customer_id bigint, first_name string, last_name string, email string, phone string, address string, city string, state string, zip_code string, country string"
CUSTOMERS = [
    (1, " ada ", "ng", " A@X.COM ", "(555) 010-1", "1 elm", "rome", "ny", "a1", None),
    (2, "bo", "li", None, "n/a", "2 oak", "waco", "tx", "b2", " ca "),
    (2, "bo", "li", None, "n/a", "2 oak", "waco", "tx", "b2", " ca "),
    (2, "bo", "li", None, "n/a", "2 oak", "waco", "tx", "b2", " ca "),
    (3, "cy", "oh", None, "7", "3 ash", "reno", "nv", "c3", " "),
    (4, "di", "wu", "d@x.com", "8", "4 fir", "bend", "or", "d4", "us"),
]
SALES_SCHEMA = "order_id bigint, customer_id bigint, product_name string, product_category string, unit_price string, quantity string, order_date string, order_timestamp string, order_status string"
SALES = [
    (10, 1, " pen", "office", "1.005", "2", "2024-01-05", "2024-01-05 10:00:00", "new "),
    (10, 1, "PEN ", "office", "2.000", "1", "2024-02-30", "junk", "new"),
    (11, 2, "ink", "office", "5.000", "-1", "2024-01-06", "2024-01-06 09:00:00", "void"),
    (12, 9, "ink", "office", None, "0", "01/07/2024", None, "new"),
    (13, None, "ink", "office", "4.000", "3", "2024-01-08", "2024-01-08 00:00:00", "new"),
]


def bronze(spark, rows, schema, source="s3"):
    return ingestion_lineage(spark.createDataFrame(rows, schema), T0, source, "landing/path")


def silver_customers(spark):
    return clean_customers(bronze(spark, CUSTOMERS, CUSTOMER_SCHEMA), T1)


def silver_sales(spark):
    return clean_sales(bronze(spark, SALES, SALES_SCHEMA, "azure_datalake"), T1)


def test_lineage_is_one_literal_and_replaces_same_names(spark):
    raw = spark.createDataFrame([(1, "x")], "id int, _source string")
    out = ingestion_lineage(raw, T0, "s3", "p")
    assert out.columns == ["id", "_ingestion_timestamp", "_source", "_source_path", "_pipeline_version"]
    row = out.first()
    assert row["_source"] == "s3" and row["_pipeline_version"] == "1.0.0"
    silver = processing_lineage(out, T1)
    assert silver.columns == ["id", "_processed_timestamp", "_processing_pipeline", "_ingestion_timestamp", "_source", "_source_path"]


def test_business_columns_keep_odd_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`count` int, `a.b` int, _meta int")
    assert business_columns(df).columns == ["count", "a.b"]
    p = q.profile(df).frame.first()
    assert p["total_records"] == 1 and p["duplicate_groups"] == 0


def test_clean_customers_golden(spark):
    rows = {r["customer_id"]: r for r in silver_customers(spark).collect()}
    assert silver_customers(spark).count() == 6
    one = rows["1"]
    assert (one["first_name"], one["email"], one["phone"], one["country"]) == ("ADA", "a@x.com", "5550101", "US")
    assert rows["2"]["phone"] == "" and rows["3"]["country"] == ""
    assert rows["4"]["country"] == "US"


def test_clean_sales_golden(spark):
    rows = silver_sales(spark).orderBy("order_id", "unit_price").collect()
    first = [r for r in rows if r["order_id"] == "10" and r["quantity"] == 2][0]
    assert first["unit_price"] == Decimal("1.01")
    assert abs(first["total_amount"] - 2.01) < 1e-12
    second = [r for r in rows if r["order_id"] == "10" and r["quantity"] == 1][0]
    assert second["order_date"] is None and second["order_timestamp"] is None
    assert first["product_name"] == "PEN" and first["order_status"] == "NEW"


def test_empty_tables_scores(spark):
    empty = spark.createDataFrame([], "a string, total_amount double, quantity int")
    assert q.validate_generic(empty).first()["quality_score"] == 0.0
    assert q.validate_sales(empty).first()["quality_score"] == 0.0
    assert q.gold_check(empty).first()["quality_score"] == 1.0
    only_meta = spark.createDataFrame([(1,), (1,)], "_x int")
    assert q.validate_generic(only_meta).first()["quality_score"] == 1.0


def test_gates_pass_and_fail(spark):
    nr = {r["column_name"]: r["passed"] for r in gates.null_rate_gate(silver_customers(spark), 0.1).collect()}
    assert nr["email"] is False and nr["phone"] is True
    dr = gates.duplicate_rate_gate({"c": bronze(spark, CUSTOMERS, CUSTOMER_SCHEMA)}, 0.05).first()
    assert dr["duplicate_groups"] == 1 and dr["passed"] is False
    landed = spark.createDataFrame([(dt.datetime(2024, 1, 2),)], "landed_at timestamp")
    empty = spark.createDataFrame([], "landed_at timestamp")
    fresh = {r["table_name"]: r["passed"] for r in gates.freshness_check({"a": landed, "b": empty}, "landed_at", dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc)).collect()}
    assert fresh == {"a": True, "b": False}


def test_schema_check_reports_issues(spark):
    expected = spark.createDataFrame(
        [("t", "id", "bigint", 1, True), ("t", "gone", "string", 2, True)], "table_name string, column_name string, data_type string, ordinal int, nullable boolean"
    )
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), "y"), (None, "z")], "id double, extra string")
    got = {r["column_name"]: (r["issue"], r["uncastable"]) for r in gates.schema_check(df, expected, "t", "t").collect()}
    assert got == {"id": ("mistyped", 1), "gone": ("missing", None), "extra": ("extra", None)}


def test_text_functions_on_edge_values(spark):
    df = spark.createDataFrame([("straße  ",), (" \tx ",), (None,)], "s string")
    rows = df.select(fn.upper_trim(F.col("s")).alias("u")).collect()
    assert [r["u"] for r in rows] == ["STRASSE ", "\tX", None]
    phones = spark.createDataFrame([("(555) 012 3456 x12",), ("n/a",)], "p string").select(fn.phone_digits(F.col("p"))).collect()
    assert [r[0] for r in phones] == ["555012345612", ""]


def test_number_parsing(spark):
    raw = ["12.34", "4.005", "-6.235", "1e3", " 8.01 ", "$1", "1,299.00", "N/A", "", "123456789.00", None]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    money = [r[0] for r in df.select(fn.money_cast(F.col("v"))).collect()]
    assert money == [Decimal("12.34"), Decimal("4.01"), Decimal("-6.24"), Decimal("1000.00"), Decimal("8.01"), None, None, None, None, None, None]
    qraw = ["3.0", "2.5", "-1", "1e2", "two", "", "3000000000", "-0.5"]
    qdf = spark.createDataFrame([(v,) for v in qraw], "v string")
    assert [r[0] for r in qdf.select(fn.quantity_cast(F.col("v"))).collect()] == [3, 2, -1, 100, None, None, None, 0]
    pair = spark.createDataFrame([("4.005", "2"), ("12.50", "2.5"), ("$1", "1")], "p string, q string")
    amounts = [r[0] for r in pair.select(fn.line_amount(F.col("p"), F.col("q"))).collect()]
    assert abs(amounts[0] - 8.01) < 1e-12 and amounts[1] == 31.25 and amounts[2] is None


def test_date_and_time_parsing(spark):
    dates = ["2024-03-05", "2024-02-30", "2024-3-5", "03/05/2024", "unknown", "", "2024-03-05 10:00:00"]
    df = spark.createDataFrame([(v,) for v in dates], "v string")
    assert [r[0] for r in df.select(fn.parse_date(F.col("v"))).collect()] == [dt.date(2024, 3, 5)] + [None] * 6
    times = ["2024-03-05T12:00:00+02:00", "2024-03-05 12:00:00", "2024-03-05", "2024-03-05T12:00:00.5Z", "junk", "", "2024-02-30 00:00:00"]
    tf = spark.createDataFrame([(v,) for v in times], "v string").select(fn.utc_text(fn.parse_timestamp(F.col("v"))))
    assert [r[0] for r in tf.collect()] == [
        "2024-03-05 10:00:00.000000",
        "2024-03-05 12:00:00.000000",
        "2024-03-05 00:00:00.000000",
        "2024-03-05 12:00:00.500000",
        None,
        None,
        None,
    ]


def test_results_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("2024-03-05 23:30:00",)], "v string").select(fn.parse_timestamp(F.col("v")).alias("t"))
    before = df.select(fn.utc_date(F.col("t")), fn.utc_text(F.col("t"))).first()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(fn.utc_date(F.col("t")), fn.utc_text(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(before) == tuple(after) == (dt.date(2024, 3, 5), "2024-03-05 23:30:00.000000")


def test_results_same_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = sorted(tuple(r) for r in silver_sales(spark).drop("_processed_timestamp", "_ingestion_timestamp").collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    on = sorted(tuple(r) for r in silver_sales(spark).drop("_processed_timestamp", "_ingestion_timestamp").collect())
    assert off == on


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" aZßé\t1-", max_size=8), min_size=1, max_size=6))
def test_text_rules_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for rule in (fn.upper_trim, fn.normalize_email, fn.phone_digits, fn.default_country):
        once = df.select(rule(F.col("s")).alias("s"))
        twice = once.select(rule(F.col("s")).alias("s"))
        assert once.collect() == twice.collect()


def test_line_breaks_offsets_and_long_fractions(spark):
    rows = [("12.5\n", "2024-03-05\n", "2024-03-05 10:00:00+25:99"), ("0.9999999999999999999", "2024-03-05", "2024-03-05 10:00:00+10:75")]
    df = spark.createDataFrame(rows, "n string, d string, t string")
    got = df.select(fn.money_cast(df["n"]), fn.quantity_cast(df["n"]), fn.parse_date(df["d"]).isNull(), fn.parse_timestamp(df["t"])).collect()
    assert tuple(got[0]) == (None, None, True, None)
    assert tuple(got[1])[1:] == (0, False, None)
    texts = spark.createDataFrame([(t,) for t in ("-.5", "+7.9", "1e2", "3000000000", "-2.999", "5.")], "q string")
    assert [r[0] for r in texts.select(fn.quantity_cast(texts["q"])).collect()] == [0, 7, 100, None, -2, 5]


def test_quantities_with_exponents_are_truncated_as_written(spark):
    cases = {
        "0.9999999999999999999e0": 0, "9.9999999999999999999e0": 9, "-1.9999999999999999999E+0": -1, "12345.678e-2": 123, "00012e1": 120,
        "0e99999999999": 0, "1e99999999999": None, "1e-99999999999": 0, ".5e1": 5, "5.e0": 5, "2147483647e0": 2147483647,
        "2147483648e0": None, "-2147483648e0": -2147483648, "1e10": None, "0.000000001e9": 1, "99e-2": 0,
    }
    texts = spark.createDataFrame([(t,) for t in cases], "q string")
    assert {r[0]: r[1] for r in texts.select("q", fn.quantity_cast(texts["q"])).collect()} == cases


def test_cleaning_makes_methods_that_the_jvm_compiles(spark):
    names = ("order_id", "customer_id", "product_name", "product_category", "unit_price", "quantity", "order_date", "order_timestamp", "order_status")
    lines = spark.range(1).selectExpr(*[f"string(id) AS {n}" for n in names])
    plan = clean_sales(lines, dt.datetime(2024, 1, 1))._jdf.queryExecution().executedPlan()
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan)
    assert all(int(size) < 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", code))
