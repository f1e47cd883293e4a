"""Writes, maintenance and listings on small tables built in a scratch folder (values made up)."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from layerworks.operators import listing, quality
from layerworks.operators.quality import duplicate_groups, profile
from layerworks.sources import fs, tables
from layerworks.sources.files import list_table_files
from layerworks.sources.tables import (
    SchemaConflict,
    append_evolve,
    land_batch,
    overwrite_enforce,
    overwrite_evolve,
    partitioned_write,
    read_table,
    sized_write,
)


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_evolve_unions_columns_and_refuses_conflicts(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    append_evolve(spark.createDataFrame([(1, "a")], "x bigint, y string"), path)
    append_evolve(spark.createDataFrame([(2, "b")], "x bigint, z string"), path)
    out = read_table(spark, path)
    assert out.columns == ["x", "y", "z"]
    assert bag(out) == [(1, "a", None), (2, None, "b")]
    with pytest.raises(SchemaConflict):
        append_evolve(spark.createDataFrame([(3.0,)], "x double"), path)
    assert bag(read_table(spark, path)) == [(1, "a", None), (2, None, "b")]


def test_overwrite_enforce_refuses_changed_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "g")
    df = spark.createDataFrame([("a", 1)], "k string, n bigint")
    overwrite_enforce(df, path)
    overwrite_enforce(df, path)
    for bad in (df.withColumn("extra", F.lit(1)), df.withColumn("n", F.col("n").cast("double"))):
        with pytest.raises(SchemaConflict):
            overwrite_enforce(bad, path)
    assert bag(read_table(spark, path)) == [("a", 1)]


def test_partitioned_write_and_empty_input(spark, scratch_dir):
    rows = [(1, dt.datetime(2024, 1, 1, 23, 0)), (2, dt.datetime(2024, 1, 2, 1, 0)), (3, None)]
    df = spark.createDataFrame(rows, "id int, landed_at timestamp")
    path = os.path.join(scratch_dir, "p")
    partitioned_write(df, path, "landed_at")
    out = read_table(spark, path)
    assert out.where(F.col("date_partition") == dt.date(2024, 1, 2)).select("id").collect()[0][0] == 2
    assert out.count() == 3
    empty_path = os.path.join(scratch_dir, "e")
    partitioned_write(df.limit(0), empty_path, "landed_at")
    assert read_table(spark, empty_path).count() == 0
    assert "date_partition" in read_table(spark, empty_path).columns


def test_sized_write_spreads_a_hot_key(spark, scratch_dir):
    df = spark.range(20000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"), "id")
    path = os.path.join(scratch_dir, "s")
    sized_write(df, path, target_bytes=16 * 1024, estimated_bytes=200 * 1024)
    out = read_table(spark, path)
    assert out.count() == 20000
    files_with_hot = out.where(F.col("k") == "hot").select(F.input_file_name()).distinct().count()
    assert files_with_hot > 1


def test_listed_files_expire_by_retirement_time(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)),
        (2, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 9)),
        (3, dt.datetime(2023, 1, 1), None),
    ]
    files = spark.createDataFrame(rows, "file_id bigint, modified_at timestamp, retired_at timestamp")
    removable = listing.vacuum_candidates(files, dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc), 168)
    assert [r["file_id"] for r in removable.collect()] == [1]


def test_landed_batch_is_kept_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "b")
    append_evolve(spark.createDataFrame([(0,)], "x int"), path)
    for _ in range(2):
        land_batch(spark.createDataFrame([(1,), (2,)], "x int"), path, "batch-a-0")
    land_batch(spark.createDataFrame([(2,)], "x int"), path, "batch-a-1")
    assert bag(read_table(spark, path)) == [(0,), (1,), (2,), (2,)]
    # A try that was cut off leaves a hidden folder, whose rows don't count.
    spark.createDataFrame([(9,)], "x int").write.parquet(os.path.join(path, "_attempt-cut"))
    assert bag(read_table(spark, path)) == [(0,), (1,), (2,), (2,)]


def test_table_listing_reports(spark, scratch_dir):
    path = os.path.join(scratch_dir, "l")
    append_evolve(spark.range(100).repartition(4), path)
    files = list_table_files(spark, path, "bronze", "l")
    info = listing.table_info(files, "bronze").first()
    assert info["num_files"] == 4 and info["total_records"] == 100
    assert info["size_in_bytes"] == fs.data_bytes(spark, path)
    report = listing.small_file_report(files, 1 << 20).first()
    assert report["small_files"] == 4 and report["files_after"] == 1


def test_a_failed_swap_leaves_the_old_rows(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "t")
    overwrite_evolve(spark.createDataFrame([(1,)], "x int"), path)
    move = fs.rename
    for failing in (1, 2):
        moves = []

        def rename(session, src, dst):
            moves.append(src)
            if len(moves) == failing:
                raise OSError("made up for the test")
            move(session, src, dst)

        monkeypatch.setattr(fs, "rename", rename)
        with pytest.raises(OSError):
            overwrite_evolve(spark.createDataFrame([(2,)], "x int"), path)
        assert bag(read_table(spark, path)) == [(1,)]
    monkeypatch.setattr(fs, "rename", move)
    # A run that ended between the two moves leaves only the retired copy.
    fs.rename(spark, path, os.path.join(scratch_dir, "t.retired", "20990101T000000000000Z"))
    assert bag(read_table(spark, path)) == [(1,)]
    append_evolve(spark.createDataFrame([(3,)], "x int"), path)
    assert bag(read_table(spark, path)) == [(1,), (3,)]


def test_names_differing_in_case_are_refused_and_nested_nulls_are_not(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    append_evolve(spark.createDataFrame([("a", [1])], "email string, tags array<int>"), path)
    with pytest.raises(SchemaConflict):
        append_evolve(spark.createDataFrame([("b",)], "Email string"), path)
    strict = spark.sql("SELECT 'c' AS email, array(2, 3) AS tags")
    append_evolve(strict, path)
    assert bag(read_table(spark, path)) == [("a", [1]), ("c", [2, 3])]


def test_a_large_file_can_be_read_by_many_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    append_evolve(spark.range(800_000).selectExpr("uuid() AS u").coalesce(1), path)
    (file,) = glob.glob(f"{path}/part-*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_dealt_out_before_they_are_grouped(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", -0.0), ("a", 0.0), (None, None), (None, None), ("b", None)], "s string, d double")
    groups = duplicate_groups(rows)
    plan = _plan(groups)
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("HashAggregate(") and plan.count("Exchange") == 2
    assert groups.first()[0] == 3
    mapped = spark.range(6).selectExpr("map('k', id % 2) AS m")
    assert duplicate_groups(mapped).first()[0] == 2


def test_only_rows_that_may_repeat_are_moved_to_find_duplicates(spark, monkeypatch):
    monkeypatch.setattr(quality, "_PART_ROWS", 3_000, raising=False)
    once = spark.range(20_000).selectExpr("cast(id AS string) AS s", "if(id % 2 = 0, NULL, id) AS n", "0.0D AS d", "array(id) AS a")
    again = once.where("n IS NULL").limit(40).withColumn("d", F.lit(-0.0))
    other = once.where("n > 19000").withColumn("a", F.array(F.lit(-1).cast("bigint")))  # repeated in some columns only
    rows = once.unionByName(again).unionByName(again).unionByName(other).localCheckpoint()
    moved, frame = [], type(rows)
    deal = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, *a: moved.append(df) or deal(df, *a))
    found = profile(rows).frame.first()
    assert (found["duplicate_groups"], found["total_records"], found["null_cells"]) == (40, 20_580, 10_080)
    assert [f.count() for f in moved if len(f.columns) > 1][0] < 2_000


def test_rows_for_several_folders_are_written_without_sorting_them(spark, scratch_dir, monkeypatch):
    held, setting = {}, tables.session_setting
    monkeypatch.setattr(tables, "session_setting", lambda s, key, value: held.update({key: value}) or setting(s, key, value))
    rows = spark.range(3_000).selectExpr("id", "id % 40 AS folder")
    append_evolve(rows, f"{scratch_dir}/t", partition_by=["folder"])
    assert held.get("spark.sql.maxConcurrentOutputFileWriters", 0) > 1
    assert bag(read_table(spark, f"{scratch_dir}/t").select("id", F.col("folder").cast("bigint"))) == bag(rows)


def _written_plans(monkeypatch):
    plans, write = [], tables._write_files
    monkeypatch.setattr(tables, "_write_files", lambda df, *a, **k: plans.append(_plan(df)) or write(df, *a, **k))
    return plans


def test_rows_dealt_out_anew_are_read_in_small_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 1024)
    append_evolve(spark.range(40_000).selectExpr("id", "uuid() AS u").coalesce(1), f"{scratch_dir}/t")
    monkeypatch.setattr(tables, "DEALT_SPLIT_BYTES", 64 * 1024, raising=False)
    rows = read_table(spark, f"{scratch_dir}/t").withColumn("task", F.spark_partition_id())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    sized_write(rows, f"{scratch_dir}/dealt", estimated_bytes=1)
    dealt = read_table(spark, f"{scratch_dir}/dealt")
    assert dealt.select("task").distinct().count() > 4 and dealt.count() == 40_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_batches_for_a_table_with_folders_are_dealt_out_by_folder(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    for _ in range(2):
        append_evolve(spark.range(0, 600, 1, 6).selectExpr("id", "id % 3 AS part"), path, partition_by=["part"])
    assert len(fs.data_file_sizes(spark, path)) == 2 * 3
    assert sorted(r["id"] for r in read_table(spark, path).collect()) == sorted(2 * list(range(600)))
