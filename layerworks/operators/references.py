"""Find which columns refer to columns of other tables, from their values alone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, NumericType, StringType

from layerworks.operators.quality import union_all

#: Share of a column's distinct values that must occur in the column it refers to.
LEAST_COVERAGE = 0.9
_WORD = 63


def comparable(c: Column, kind: DataType) -> Column:
    """A value as text that is equal for equal values: numbers by value whatever their type, never equal to text.

    NULL and NaN give NULL.
    """
    if isinstance(kind, StringType):
        return F.concat(F.lit("text "), c)
    if isinstance(kind, IntegralType):
        return F.concat(F.lit("number "), c.cast("string"))
    exact = c.try_cast("decimal(38,18)")
    plain = F.rtrim(F.rtrim(exact.cast("string"), F.lit("0")), F.lit("."))
    plain = F.when(exact == 0, F.lit("0")).otherwise(plain)
    if isinstance(kind, (DoubleType, FloatType)):
        number = c.cast("double")
        plain = F.when(~F.isnan(number), F.when(exact.cast("double") == number, plain).otherwise(number.cast("string")))
    else:
        plain = F.coalesce(plain, c.cast("string"))
    return F.concat(F.lit("number "), plain)


def column_references(tables: Mapping[str, DataFrame], least: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs of columns of different tables where nearly all distinct values of one occur in the other.

    All tables are read once.  Their distinct values meet in a single shuffle, tagged by the columns
    they occur in; what then matters is only how many values share the same set of columns.
    Columns take part if they hold numbers or text.
    """
    names, parts = [], []
    for table, df in tables.items():
        cells = []
        for f in df.schema.fields:
            if isinstance(f.dataType, (NumericType, StringType)):
                value = comparable(F.col(f"`{f.name}`"), f.dataType)
                cells.append((len(names), value.alias("value")))
                names.append((len(names), table, f.name))
        if cells:
            parts.append((df, cells))
    schema = "tag int, table_name string, column_name string"
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame(names, schema)
    # The columns a value occurs in are the bits of whole numbers, which Spark merges in place.
    words = [f"_w{i}" for i in range(-(-len(names) // _WORD))]
    mark = lambda tag: [F.lit(1 << tag % _WORD if tag // _WORD == i else 0).cast("long").alias(w) for i, w in enumerate(words)]
    marked = [df.select(F.inline(F.array(*[F.struct(*mark(tag), value) for tag, value in cells]))) for df, cells in parts]
    values = union_all(marked).where("value is not null").groupBy("value").agg(*[F.bit_or(w).alias(w) for w in words])
    held = [F.when(F.getbit(F.col(words[tag // _WORD]), F.lit(tag % _WORD)) == 1, F.lit(tag)) for tag, _, _ in names]
    sets = values.groupBy(*words).agg(F.count(F.lit(1)).alias("n")).select(F.array_compact(F.array(*held)).alias("tags"), "n")
    pairs = sets.select(F.explode("tags").alias("tag"), "tags", "n").select("tag", F.explode("tags").alias("other"), "n")
    shared = pairs.groupBy("tag", "other").agg(F.sum("n").alias("shared_values"))
    sizes = shared.where("tag = other").select("tag", F.col("shared_values").alias("distinct_values"))
    referred = columns.toDF("other", "referred_table", "referred_column")
    return (
        shared.join(sizes, "tag")
        .where(F.col("shared_values") >= F.lit(least) * F.col("distinct_values"))
        .join(F.broadcast(columns), "tag")  # a row per column
        .join(F.broadcast(referred), "other")
        .where("table_name <> referred_table")
        .select(
            "table_name",
            "column_name",
            "referred_table",
            "referred_column",
            "distinct_values",
            "shared_values",
            (F.col("shared_values") / F.col("distinct_values")).alias("coverage"),
        )
    )
