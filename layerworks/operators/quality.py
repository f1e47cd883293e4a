"""Data quality profiles, rule checks and scores.

Business columns are those whose names do not start with '_'.  A profile holds the row count, NULLs per
column and duplicate groups.  In large tables hashes single out the rows that may have an equal one, and only
these are moved and grouped by all business columns.  So grouping is exact (never on a hash),
treats NULL as equal to NULL and compares structs and arrays by value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StringType, TimestampType

from layerworks.operators.lineage import is_business

PASS = "PASS"
FAIL = "FAIL"
#: Leading bits of a row's hash that name its bucket in the table of repeated rows; a bucket has 64 marks.
_MARK_BITS = 18
#: Rows that a task groups at a time, at any size of the table.
_PART_ROWS = 500_000


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def business_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if is_business(c)]


# ----------------------------------------------------------------------------- filters


def filter_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column IS NULL; '', blanks, 'n/a' and NaN are values."""
    return df.where(_q(column).isNull())


def negative_amount(amount: Column) -> Column:
    return amount < 0


def nonpositive_quantity(quantity: Column) -> Column:
    return quantity <= 0


def filter_negative_amount(df: DataFrame) -> DataFrame:
    """Sales lines with a line amount below zero; NULL and NaN do not match."""
    return df.where(negative_amount(F.col("total_amount")))


def filter_nonpositive_quantity(df: DataFrame) -> DataFrame:
    """Sales lines with quantity zero or negative; NULL does not match."""
    return df.where(nonpositive_quantity(F.col("quantity")))


# ----------------------------------------------------------------------------- counts


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_records"))


def null_count_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One global aggregate: total rows and the NULLs of each column as ``_null_<i>``."""
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(_q(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column (zeros included): column_name, null_count; one pass, no shuffle."""
    cols = list(df.columns if columns is None else columns)
    wide = null_count_columns(df, cols)
    return _unpivot_counts(wide, cols).select("column_name", "null_count")


def _unpivot_counts(wide: DataFrame, cols: Sequence[str]) -> DataFrame:
    if not cols:
        return wide.select(F.lit(None).cast("string").alias("column_name"), F.lit(0).cast("bigint").alias("null_count"), "total_records").where(F.lit(False))
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").cast("bigint").alias("null_count")) for i, c in enumerate(cols)]
    )
    return wide.select("total_records", F.inline(entries))


@dataclass(frozen=True)
class Profile:
    """Wide one-row profile: total_records, null_cells, duplicate_groups and ``_null_<i>``."""

    frame: DataFrame
    columns: tuple[str, ...]

    def null_map(self) -> Column:
        if not self.columns:
            return F.create_map().cast("map<string,bigint>")
        return F.create_map(*[x for i, c in enumerate(self.columns) for x in (F.lit(c), F.col(f"_null_{i}"))])


def _may_repeat(rows: DataFrame, plain: Sequence[str], parts: int) -> DataFrame:
    """The rows whose values in the ``plain`` columns another row may have too, and few others.

    Only hashes of the rows move to find repeated ones.  These are marked in a table of bits that has
    the same size for any number of rows, so each task can leave out its other rows before they move.
    """
    bucket, bit = F.shiftrightunsigned("_h", 64 - _MARK_BITS), F.expr("cast(_h & 63 as int)")
    hashes = rows.select(F.xxhash64(*plain).alias("_h")).repartition(parts, "_h")
    repeated = hashes.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(bucket.alias("_b"), bit.alias("_at"))
    marks = repeated.groupBy("_b").agg(F.expr("bit_or(shiftleft(1L, _at))").alias("_marks"))
    hashed = rows.withColumn("_h", F.xxhash64(*plain)).withColumn("_b", bucket).withColumn("_at", bit)
    return hashed.join(F.broadcast(marks), "_b").where("shiftright(_marks, _at) & 1 = 1").select(*rows.columns)


def _repeated_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``duplicate_groups``, the number of distinct tuples of the columns that occur more than once.

    Most rows of a table are distinct.  In a large one those that surely are get left out first, and the others
    are grouped by their values.  Rows are dealt out before, as grouping them where they are read would hold
    whole file splits.
    """
    named = df.select(*[_q(c).alias(f"_g{i}") for i, c in enumerate(columns)])
    # Grouping normalises fractions and maps, so equal ones may differ in their hashes.
    plain = [f.name for f in named.schema.fields if isinstance(f.dataType, (StringType, IntegralType, DecimalType, DateType, TimestampType))]
    parts = df.count() // _PART_ROWS + 1  # a count from the files' footers, where the rows are stored ones
    if not plain:
        rows = named
    elif parts == 1:
        rows = named.repartition(*plain)
    else:
        rows = _may_repeat(named, plain, parts).repartition(parts, *plain)
    groups = rows.groupBy(*named.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_groups"))


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> Profile:
    """Row count, NULLs per business column and duplicate groups (see module doc)."""
    cols = tuple(business_names(df) if columns is None else columns)
    if not cols:
        frame = df.agg(F.count(F.lit(1)).alias("total_records")).select(
            "total_records", F.lit(0).cast("bigint").alias("null_cells"), F.lit(0).cast("bigint").alias("duplicate_groups")
        )
        return Profile(frame, cols)
    counts = null_count_columns(df, cols)
    frame = counts.crossJoin(F.broadcast(_repeated_groups(df, cols)))  # a row each
    frame = frame.select("total_records", *[f"_null_{i}" for i in range(len(cols))], "duplicate_groups")
    null_cells = sum((F.col(f"_null_{i}") for i in range(len(cols))), F.lit(0).cast("bigint"))
    return Profile(frame.withColumn("null_cells", null_cells.cast("bigint")), cols)


def duplicate_groups(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct business-column tuples occurring more than once (three copies count 1)."""
    cols = list(business_names(df) if columns is None else columns)
    if not cols:
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("duplicate_groups"))
    return _repeated_groups(df, cols)


# ----------------------------------------------------------------------------- scores


def generic_score(total: Column, null_cells: Column, duplicates: Column) -> Column:
    """max(0, 1 - null cells / rows - duplicate groups / rows); 0.0 for an empty table."""
    t = total.cast("double")
    return F.when(total == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.lit(1.0) - null_cells.cast("double") / t - duplicates.cast("double") / t)
    )


def sales_score(total: Column, negative: Column, nonpositive: Column) -> Column:
    """max(0, 1 - (negative amounts + non-positive quantities) / rows); 0.0 when empty."""
    return F.when(total == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.lit(1.0) - (negative + nonpositive).cast("double") / total.cast("double"))
    )


def gold_score(total: Column, null_cells: Column) -> Column:
    """1 - null cells / rows, not clamped (may be negative); 1.0 for an empty table."""
    return F.when(total == 0, F.lit(1.0)).otherwise(F.lit(1.0) - null_cells.cast("double") / total.cast("double"))


# ----------------------------------------------------------------------------- checks


def validate_generic(df: DataFrame) -> DataFrame:
    """total_records, null_counts (map), duplicate_records and the generic score; one row."""
    p = profile(df)
    return p.frame.select(
        "total_records",
        p.null_map().alias("null_counts"),
        F.col("duplicate_groups").alias("duplicate_records"),
        generic_score(F.col("total_records"), F.col("null_cells"), F.col("duplicate_groups")).alias("quality_score"),
    )


def validate_bronze(df: DataFrame, table_name: str, schema_verdict: Column | None = None) -> DataFrame:
    """table_name, total_records, null_counts, duplicate_records, schema_validation; one row."""
    p = profile(df)
    return p.frame.select(
        F.lit(table_name).alias("table_name"),
        "total_records",
        p.null_map().alias("null_counts"),
        F.col("duplicate_groups").alias("duplicate_records"),
        (schema_verdict if schema_verdict is not None else F.lit(PASS)).alias("schema_validation"),
    )


SALES_COUNTS = ("total_records", "negative_amounts", "zero_quantities")


def sales_rule_aggregates() -> list[Column]:
    """The aggregates of ``SALES_COUNTS``, for a scan of silver sales or to observe its write."""
    counts = (
        F.count(F.lit(1)),
        F.count_if(negative_amount(F.col("total_amount"))),
        F.count_if(nonpositive_quantity(F.col("quantity"))),
    )
    return [count.cast("bigint").alias(name) for name, count in zip(SALES_COUNTS, counts)]


def sales_rule_counts(df: DataFrame) -> DataFrame:
    """total_records, negative_amounts, zero_quantities in one aggregate."""
    return df.agg(*sales_rule_aggregates())


def validate_sales(df: DataFrame) -> DataFrame:
    """The two sales rules and the sales score; no NULL or duplicate check."""
    return scored_sales_counts(sales_rule_counts(df))


def scored_sales_counts(counts: DataFrame) -> DataFrame:
    """Counts of the sales rules with the sales score."""
    return counts.withColumn(
        "quality_score", sales_score(F.col("total_records"), F.col("negative_amounts"), F.col("zero_quantities"))
    )


def gold_check(df: DataFrame) -> DataFrame:
    """Rows, NULL cells over all columns and the (unclamped) gold score; one row."""
    cols = list(df.columns)
    wide = null_count_columns(df, cols)
    cells = sum((F.col(f"_null_{i}") for i in range(len(cols))), F.lit(0).cast("bigint"))
    return wide.select(
        F.col("total_records").cast("bigint").alias("total_records"),
        cells.cast("bigint").alias("null_cells"),
        gold_score(F.col("total_records"), cells).alias("quality_score"),
    )


# ----------------------------------------------------------------------------- layer checks

LAYERS = ("bronze", "silver", "gold")
REPORT_COLUMNS = (
    "layer",
    "table_name",
    "total_records",
    "null_cells",
    "duplicate_groups",
    "negative_amounts",
    "zero_quantities",
    "quality_score",
)


def _tagged(frame: DataFrame, layer: str, table: str) -> DataFrame:
    return frame.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "*")


def bronze_quality(df: DataFrame, table: str) -> DataFrame:
    """The generic check on a bronze table, tagged with layer and table."""
    p = profile(df)
    out = p.frame.select(
        "total_records",
        "null_cells",
        "duplicate_groups",
        generic_score(F.col("total_records"), F.col("null_cells"), F.col("duplicate_groups")).alias("quality_score"),
    )
    return _tagged(out, "bronze", table)


def is_sales_table(name: str) -> bool:
    return "sales" in name.lower()


def silver_quality(df: DataFrame, table: str, sales: bool | None = None) -> DataFrame:
    """Sales rules when the lower-cased name contains 'sales' (or ``sales=True``), else generic."""
    use_sales = is_sales_table(table) if sales is None else sales
    if use_sales:
        out = validate_sales(df).select(
            "total_records",
            F.lit(None).cast("bigint").alias("null_cells"),
            F.lit(None).cast("bigint").alias("duplicate_groups"),
            "negative_amounts",
            "zero_quantities",
            "quality_score",
        )
    else:
        p = profile(df)
        out = p.frame.select(
            "total_records",
            "null_cells",
            "duplicate_groups",
            F.lit(None).cast("bigint").alias("negative_amounts"),
            F.lit(None).cast("bigint").alias("zero_quantities"),
            generic_score(F.col("total_records"), F.col("null_cells"), F.col("duplicate_groups")).alias("quality_score"),
        )
    return _tagged(out, "silver", table)


def gold_quality(df: DataFrame, table: str) -> DataFrame:
    """NULL cells across all columns and the unclamped gold score, tagged."""
    return _tagged(gold_check(df), "gold", table)


def layer_check(layer: str, table: str, df: DataFrame) -> DataFrame:
    """Route a table to its layer's check; an unknown layer is an error."""
    if layer == "bronze":
        out = bronze_quality(df, table)
    elif layer == "silver":
        out = silver_quality(df, table)
    elif layer == "gold":
        out = gold_quality(df, table)
    else:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return out


def _full_report_row(frame: DataFrame) -> DataFrame:
    return frame.select(
        *[F.col(c) if c in frame.columns else F.lit(None).cast("bigint").alias(c) for c in REPORT_COLUMNS]
    )


def quality_report(spark: SparkSession, tables: Sequence[tuple[str, str, DataFrame]], run_time=None) -> DataFrame:
    """One row per (layer, table) with its layer's score, plus the unweighted overall mean.

    All checks form one union plan.  ``overall_score`` is the mean over the (few) report rows,
    0.0 when there are none; ``report_timestamp`` is the run's literal time when given.
    """
    schema = "layer string, table_name string, total_records bigint, null_cells bigint, duplicate_groups bigint, negative_amounts bigint, zero_quantities bigint, quality_score double"
    if not tables:
        rows = spark.createDataFrame([], schema)
    else:
        parts = [_full_report_row(layer_check(layer, name, df)) for layer, name, df in tables]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
    overall = F.coalesce(F.avg("quality_score").over(Window.partitionBy()), F.lit(0.0))
    out = rows.withColumn("overall_score", overall)
    if run_time is not None:
        out = out.withColumn("report_timestamp", F.lit(run_time).cast("timestamp"))
    return out


def null_findings(layer: str, table: str, df: DataFrame, all_columns: bool = False) -> DataFrame:
    """One row per checked column holding NULLs: layer, table_name, column_name, null_count."""
    cols = list(df.columns) if all_columns else business_names(df)
    counts = null_counts(df, cols)
    return counts.where(F.col("null_count") > 0).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "column_name", "null_count"
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

