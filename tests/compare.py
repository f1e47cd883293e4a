"""Compare Spark results with DuckDB results as bags of rows, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEED_TABLES = (
    "customer_feed",
    "customer_feed_evolved",
    "order_feed",
    "order_feed_typed",
    "lake_files",
    "expected_columns",
    "events",
)


def duckdb_rows(feeds_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feeds_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_bag(spark_df, feeds_dir: str, sql: str, columns: list[str] | None = None) -> None:
    cols, duck = duckdb_rows(feeds_dir, sql)
    want_cols = columns or list(spark_df.columns)
    assert cols == want_cols, f"columns differ: {cols} vs {want_cols}"
    got = [tuple(norm(v) for v in r) for r in spark_df.select(*want_cols).collect()]
    exp = [tuple(norm(v) for v in r) for r in duck]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs duckdb {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _equal(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
