"""Refuse batches whose values are distributed unlike those accepted before."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerworks.sources.tables import land_batch, read_table, table_exists

#: Largest drift of a column in an accepted batch.
MOST_DRIFT = 0.2


def value_counts(rows: DataFrame, labels: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """How often each value occurs in each column: column_name, label or number, n.  NULL is a label but no number."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label"), F.lit(None).cast("double").alias("number")) for c in labels]
    cells += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("label"), F.col(c).cast("double").alias("number")) for c in numbers]
    counts = rows.select(F.inline(F.array(*cells))).groupBy("column_name", "label", "number").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("column_name").isin(list(labels)) | F.col("number").isNotNull())


def drift(new: DataFrame, old: DataFrame, labels: Sequence[str], numbers: Sequence[str]) -> dict[str, float]:
    """Distance of each column's distribution between two tables of value counts, from 0 to 1.

    For labels it is half the summed difference of their shares, for numbers the largest difference
    of the shares up to any number; 0 where a side has no values.
    """
    sides = new.withColumn("new", F.col("n")).withColumn("old", F.lit(0)).unionByName(
        old.withColumn("new", F.lit(0)).withColumn("old", F.col("n"))
    )
    both = sides.groupBy("column_name", "label", "number").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    sums = both.groupBy("column_name").agg(F.sum("new").alias("all_new"), F.sum("old").alias("all_old"))
    shares = both.join(F.broadcast(sums), "column_name").select(  # a row per column
        "column_name",
        "number",
        F.when((F.col("all_new") > 0) & (F.col("all_old") > 0), F.col("new") / F.col("all_new") - F.col("old") / F.col("all_old"))
        .otherwise(F.lit(0.0))
        .alias("gap"),
    )
    by_label = shares.where(F.col("column_name").isin(list(labels))).groupBy("column_name").agg((F.sum(F.abs("gap")) / 2).alias("drift"))
    # Running sums in two steps, within ranges of near numbers and over the ranges, so no task sorts all numbers.
    near = F.signum("number") * F.floor(F.log1p(F.abs("number")) * 500)
    ranged = shares.where(F.col("column_name").isin(list(numbers))).withColumn("range", near)
    before = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("column_name", "range").agg(F.sum("gap").alias("total"))
    ranges = ranges.select("column_name", "range", F.coalesce(F.sum("total").over(before), F.lit(0.0)).alias("start"))
    within = Window.partitionBy("column_name", "range").orderBy("number")
    up_to = ranged.withColumn("within", F.sum("gap").over(within)).join(ranges, ["column_name", "range"])
    by_number = up_to.groupBy("column_name").agg(F.max(F.abs(F.col("start") + F.col("within"))).alias("drift"))
    found = {r["column_name"]: r["drift"] for r in by_label.unionByName(by_number).collect()}
    return {c: found.get(c, 0.0) for c in (*labels, *numbers)}


@dataclass(frozen=True)
class DriftGate:
    """A stored table that takes only batches like those before, and the value counts of these."""

    table_path: str
    counts_path: str
    labels: Sequence[str]
    numbers: Sequence[str]

    def offer(self, batch: DataFrame, name: str, most: float = MOST_DRIFT) -> tuple[dict[str, float | None], bool]:
        """Store the batch unless a column drifts by more than ``most``; returns the drifts and the verdict.

        The first batch is accepted.  A batch is known by its name and stored once.  Accepted rows are
        never read again: later batches are compared with the stored counts.
        """
        spark = batch.sparkSession
        new = value_counts(batch, self.labels, self.numbers)
        found: dict[str, float | None] = dict.fromkeys((*self.labels, *self.numbers))
        if table_exists(spark, self.counts_path):
            old = read_table(spark, self.counts_path).where(F.col("batch") != name).drop("batch")
            found = drift(new, old, self.labels, self.numbers) if not old.isEmpty() else found
        accepted = all(d is None or d <= most for d in found.values())
        if accepted:
            land_batch(batch, self.table_path, name)
            land_batch(new.withColumn("batch", F.lit(name)), self.counts_path, name)
        return found, accepted
