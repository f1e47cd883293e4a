"""Opt-in quality gates: each returns findings with a ``passed`` flag and never blocks a write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerworks.functions.times import hours_between
from layerworks.operators.quality import business_names, null_count_columns, union_all

DEFAULT_NULL_LIMIT = 0.1
DEFAULT_DUPLICATE_LIMIT = 0.05
DEFAULT_MIN_SCORE = 0.8
DEFAULT_MAX_AGE_HOURS = 24


def _rate(count: Column, total: Column) -> Column:
    return F.when(total == 0, F.lit(0.0)).otherwise(count.cast("double") / total.cast("double"))


def null_rate_gate(df: DataFrame, limit: float = DEFAULT_NULL_LIMIT) -> DataFrame:
    """Per business column: null_count, total_records, null_rate and passed (rate <= limit)."""
    cols = business_names(df)
    wide = null_count_columns(df, cols)
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").cast("bigint").alias("null_count")) for i, c in enumerate(cols)]
    )
    rows = wide.select(F.col("total_records").cast("bigint").alias("total_records"), F.inline(entries))
    rate = _rate(F.col("null_count"), F.col("total_records"))
    return rows.select("column_name", "null_count", "total_records", rate.alias("null_rate"), (rate <= F.lit(limit)).alias("passed"))


def duplicate_rate_gate(tables: Mapping[str, DataFrame], limit: float = DEFAULT_DUPLICATE_LIMIT) -> DataFrame:
    """Per table: duplicate_groups, total_records, duplicate_rate and passed (rate <= limit)."""

    def one(name: str, df: DataFrame) -> DataFrame:
        cols = business_names(df)
        internal = [f"_g{i}" for i in range(len(cols))]
        if cols:
            grouped = df.select(*[F.col(f"`{c}`").alias(g) for c, g in zip(cols, internal)]).groupBy(*internal).agg(F.count(F.lit(1)).alias("_n"))
            agg = grouped.agg(
                F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_groups"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_records"),
            )
        else:
            agg = df.agg(F.lit(0).cast("bigint").alias("duplicate_groups"), F.count(F.lit(1)).alias("total_records"))
        rate = _rate(F.col("duplicate_groups"), F.col("total_records"))
        return agg.select(
            F.lit(name).alias("table_name"), "duplicate_groups", "total_records", rate.alias("duplicate_rate"), (rate <= F.lit(limit)).alias("passed")
        )

    return union_all([one(n, d) for n, d in tables.items()])


def score_gate(report: DataFrame, minimum: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Per report row: layer, table_name, quality_score, passed (score >= minimum)."""
    return report.select("layer", "table_name", "quality_score", (F.col("quality_score") >= F.lit(minimum)).alias("passed"))


def freshness_check(
    tables: Mapping[str, DataFrame], column: str, as_of: datetime, hours: float = DEFAULT_MAX_AGE_HOURS
) -> DataFrame:
    """Per table: newest timestamp, its age in hours at ``as_of``, passed when fresh enough.

    A table with no timestamp (empty, or all NULL) fails.
    """
    as_of_col = F.lit(as_of).cast("timestamp")

    def one(name: str, df: DataFrame) -> DataFrame:
        agg = df.agg(F.max(F.col(column)).alias("newest"))
        age = hours_between(as_of_col, F.col("newest"))
        passed = F.col("newest").isNotNull() & (age <= F.lit(float(hours)))
        return agg.select(F.lit(name).alias("table_name"), "newest", age.alias("age_hours"), F.coalesce(passed, F.lit(False)).alias("passed"))

    return union_all([one(n, d) for n, d in tables.items()])


def _declared_schema_rows(expected: DataFrame, table: str) -> list[tuple[str, str, int]]:
    """The declared (column, type, ordinal) list of one table: schema metadata, a few rows."""
    rows = (
        expected.where(F.col("table_name") == table)
        .groupBy("column_name")
        .agg(F.min("data_type").alias("data_type"), F.min("ordinal").alias("ordinal"))
        .collect()
    )
    return sorted(((r["column_name"], r["data_type"], r["ordinal"]) for r in rows), key=lambda r: (r[2], r[0]))


@dataclass(frozen=True)
class DeclaredColumn:
    """What a table's declared schema says about one column."""

    data_type: str
    nullable: bool


def declared_columns(expected: DataFrame, table: str) -> dict[str, DeclaredColumn]:
    """The declared columns of one table: schema metadata, a few rows."""
    rows = expected.where(F.col("table_name") == table).select("column_name", "data_type", "nullable").distinct().collect()
    return {r["column_name"]: DeclaredColumn(r["data_type"], r["nullable"]) for r in rows}


def offending_columns(batch: StructType, declared: Mapping[str, DeclaredColumn], stored: StructType | None = None) -> list[str]:
    """Columns of a batch that break a declared or stored type, and required ones that it lacks.

    Columns that are not declared, and missing ones that may be NULL, are allowed.
    """
    types = {f.name: f.dataType.simpleString() for f in batch.fields}
    kept = {f.name: f.dataType.simpleString() for f in stored.fields} if stored else {}
    mistyped = {n for n, t in types.items() if (n in declared and declared[n].data_type != t) or kept.get(n, t) != t}
    return sorted(mistyped | {n for n, d in declared.items() if n not in types and not d.nullable})


def schema_check(df: DataFrame, expected: DataFrame, declared_table: str, table_name: str) -> DataFrame:
    """Missing, extra and mistyped columns against a declared schema, with uncastable counts.

    ``expected`` holds (table_name, column_name, data_type, ordinal) rows; the declared list for
    ``declared_table`` is read (it is metadata, one row per column).  Uncastable values of a
    mistyped column are the non-NULL values whose conversion to the declared type fails, all
    counted in one aggregate over the table.
    """
    spark = df.sparkSession
    declared = _declared_schema_rows(expected, declared_table)
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    declared_types = {c: t for c, t, _ in declared}
    issues: list[tuple[str, str, str | None, str | None]] = []
    for c, t, _ in declared:
        if c not in actual:
            issues.append((c, "missing", t, None))
        elif actual[c] != t:
            issues.append((c, "mistyped", t, actual[c]))
    for f in df.schema.fields:
        if f.name not in declared_types:
            issues.append((f.name, "extra", None, actual[f.name]))
    schema = "table_name string, column_name string, issue string, expected_type string, actual_type string, uncastable bigint"
    mistyped = [(c, e) for c, issue, e, _ in issues if issue == "mistyped"]
    base = spark.createDataFrame(
        [(table_name, c, issue, e, a) for c, issue, e, a in issues],
        "table_name string, column_name string, issue string, expected_type string, actual_type string",
    )
    if not mistyped:
        return base.withColumn("uncastable", F.lit(None).cast("bigint")).select(*[s.split()[0] for s in schema.split(", ")])
    counts = df.agg(
        *[
            F.count_if(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast(e).isNull()).cast("bigint").alias(f"_u{i}")
            for i, (c, e) in enumerate(mistyped)
        ]
    )
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_u{i}").alias("uncastable")) for i, (c, _) in enumerate(mistyped)])
    uncast = counts.select(F.inline(entries))
    return base.join(uncast, on="column_name", how="left").select(
        "table_name", "column_name", "issue", "expected_type", "actual_type", "uncastable"
    )


def schema_verdict(df: DataFrame, expected_schema: StructType | None) -> str:
    """'PASS' when the frame has exactly the declared names and types (or none is declared)."""
    if expected_schema is None:
        return "PASS"
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in expected_schema.fields}
    return "PASS" if actual == wanted else "FAIL"

