"""Profiles that merge: each period is read once, and a growing table is described from stored sketches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerworks.sources.tables import read_table, replace_partitions

#: Size of the distinct-value sketches (2**14 registers, standard error 0.8 %) and of the quantile
#: sketches (rank error about 0.2 %).
DISTINCT_SIZE = 14
QUANTILE_SIZE = 1600


def profile(rows: DataFrame, columns: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """One row per column: row and NULL counts, a sketch of its distinct values and, for ``numbers``, of its distribution."""

    def described(c: str):
        quantiles = F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(QUANTILE_SIZE)) if c in numbers else F.lit(None).cast("binary")
        return F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(F.col(c).isNull()).alias("null_count"),
            F.hll_sketch_agg(F.col(c).cast("string"), F.lit(DISTINCT_SIZE)).alias("distinct_values"),
            quantiles.alias("quantiles"),
        )

    return rows.agg(F.array(*[described(c) for c in columns]).alias("columns")).select(F.inline("columns"))


@dataclass(frozen=True)
class RunningProfile:
    """The stored profiles of a table's periods, a folder for each."""

    path: str

    def add(self, rows: DataFrame, period: date, columns: Sequence[str], numbers: Sequence[str]) -> None:
        """Profile a period's rows and store the result; profiling it again replaces its profile."""
        replace_partitions(profile(rows, columns, numbers).withColumn("period", F.lit(period)), self.path, "period")

    def read(self, spark: SparkSession) -> DataFrame:
        """Per period and column: the profile of all rows up to that period's end, from the stored profiles alone."""
        stored = read_table(spark, self.path)
        periods = F.array(*[F.lit(r[0]) for r in stored.select("period").distinct().collect()])
        reached = F.explode(F.filter(periods, lambda p: p >= F.col("period"))).alias("until")
        known = F.when(F.col("total_records") > F.col("null_count"), F.col("quantiles"))
        return (
            stored.select(reached, "column_name", "total_records", "null_count", "distinct_values", known.alias("quantiles"))
            .groupBy("until", "column_name")
            .agg(
                F.sum("total_records").alias("total_records"),
                F.sum("null_count").alias("null_count"),
                F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("distinct_count"),
                F.kll_merge_agg_double("quantiles").alias("quantiles"),
                F.count("quantiles").alias("known"),
            )
            .select(
                F.col("until").alias("period"),
                "column_name",
                "total_records",
                "null_count",
                "distinct_count",
                F.when(F.col("known") > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5))).alias("median"),
            )
        )
