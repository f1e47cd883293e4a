"""Layer tables as Parquet directories, with schema evolution and staged overwrites.

A table is a directory ``{layer root}/{name}`` of Parquet files plus a ``_schema.json`` file
holding its declared column list (names, order, types).  Spark ignores names starting with '_'
when it lists a table, so the file never mixes with data.  Reading with the declared schema
avoids a footer merge over every file and lets columns added by later batches read NULL in the
files that lack them.

Writes:
* :func:`append_evolve` compares the batch with the declared schema first; new columns join the
  table, conflicting types are refused before any file is written.
* :func:`overwrite_evolve` and :func:`overwrite_enforce` stage the new rows in a sibling
  directory, then move the live directory to ``{name}.retired/{retirement time}/`` and the
  staging directory into place.  The input may be the table itself.  This assumes a single
  writer per table; it is not an atomic commit protocol.
"""

from __future__ import annotations

import contextlib
import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from layerworks.sources import fs

SCHEMA_FILE = "_schema.json"
RETIRED_SUFFIX = ".retired"
_EXCHANGE = "_exchange.json"
DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024
#: A row group is the least that a task can read, so a large file has many and is read by many tasks.
ROW_GROUP_BYTES = 8 * 1024 * 1024
#: Column that holds the UTC date by which a table's folders are named.
DATE_PARTITION = "date_partition"
_PARTITION_MARK = "partition"
_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"
_SPLIT_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
#: Folders that a task writes to at once.  Only a task with rows for more of them has to sort its rows.
OPEN_FILES = 32
#: A task that deals its rows out may hold all of them in memory, so it reads no more than this.
DEALT_SPLIT_BYTES = 16 * 1024 * 1024


class SchemaConflict(ValueError):
    """A batch's columns conflict with the stored table; nothing was written."""


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, from the session.

    On a cluster ``spark.checkpoint.dir`` names a shared, durable folder; jobs write their
    intermediate tables there.  Only a local-mode session without the setting gets a fresh
    folder under the system temporary directory, as tests need.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="layerworks-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass(frozen=True)
class Lake:
    """Root locations of the three layers; a table is addressed by (layer, name)."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lake") -> "Lake":
        """A new, empty lake under the session's shared work folder."""
        return cls(f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, layer: str, name: str) -> str:
        if layer not in ("bronze", "silver", "gold", "quality"):
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root.rstrip('/')}/{layer}/{name}"


def run_time() -> datetime:
    """One literal instant for a whole run (microsecond precision, UTC)."""
    return datetime.now(timezone.utc)


# ---------------------------------------------------------------------------------- schema


def _schema_path(path: str) -> str:
    return f"{path.rstrip('/')}/{SCHEMA_FILE}"


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    text = fs.read_text(spark, _schema_path(path))
    if text is None:
        return None
    return StructType.fromJson(json.loads(text))


def _save_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    fs.write_text(spark, _schema_path(path), schema.json())


def table_exists(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, _schema_path(path)) or fs.exists(spark, path)


def _nullable_type(t: DataType) -> DataType:
    if isinstance(t, StructType):
        return _nullable(t)
    if isinstance(t, ArrayType):
        return ArrayType(_nullable_type(t.elementType), True)
    if isinstance(t, MapType):
        return MapType(_nullable_type(t.keyType), _nullable_type(t.valueType), True)
    return t


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, _nullable_type(f.dataType), True, f.metadata) for f in schema.fields])


def partition_columns(schema: StructType) -> list[str]:
    """Columns that the table's folders are named by."""
    return [f.name for f in schema.fields if f.metadata.get(_PARTITION_MARK)]


def order_columns(names: Sequence[str]) -> list[str]:
    """Business columns in order of first appearance, then '_' lineage columns."""
    return [n for n in names if not n.startswith("_")] + [n for n in names if n.startswith("_")]


def _same_type(a: DataType, b: DataType) -> bool:
    """Whether two types agree, whatever their nested fields say about NULLs."""
    return a.simpleString() == b.simpleString()


def _refuse_ambiguous(names: Sequence[str]) -> None:
    """Columns that differ only in case could not be told apart when the table is read."""
    seen: dict[str, str] = {}
    for n in names:
        if seen.setdefault(n.lower(), n) != n:
            raise SchemaConflict(f"column names differ only in case: {seen[n.lower()]}, {n}")


def merged_schema(old: StructType | None, new: StructType, allow_new: bool = True) -> StructType:
    """Union of two schemas by exact name; raises :class:`SchemaConflict` on a clash of types or names.

    A new table keeps the frame's order.  Columns that join later come before the lineage columns.
    """
    if old is None:
        _refuse_ambiguous(new.names)
        return _nullable(new)
    fields = {f.name: f for f in old.fields}
    conflicts = [
        f"{f.name}: {fields[f.name].dataType.simpleString()} vs {f.dataType.simpleString()}"
        for f in new.fields
        if f.name in fields and not _same_type(fields[f.name].dataType, f.dataType)
    ]
    if conflicts:
        raise SchemaConflict("conflicting column types: " + ", ".join(conflicts))
    extra = [f.name for f in new.fields if f.name not in fields]
    if extra and not allow_new:
        raise SchemaConflict("columns not in the stored schema: " + ", ".join(extra))
    names = order_columns(list(old.names) + extra) if extra else old.names
    _refuse_ambiguous(names)
    by_name = {**{f.name: f for f in new.fields}, **fields}
    return _nullable(StructType([by_name[n] for n in names]))


# ---------------------------------------------------------------------------------- reads


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw Parquet dataset with the schema stored in its files; no value is changed."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Current contents of a layer table, with the union of the columns its batches brought.

    Where an overwrite was cut off between its two moves, the newest retired copy is current.
    """
    path = current_folder(spark, path)
    schema = stored_schema(spark, path)
    if schema is None:
        return spark.read.option("mergeSchema", "true").parquet(path)
    if not _any_data_file(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if not partition_columns(schema):
        reader = reader.option("recursiveFileLookup", "true")  # streamed batches have folders of their own
    return reader.parquet(path)


def current_folder(spark: SparkSession, path: str) -> str:
    """Where a table's rows are: its own folder, or after a cut-off overwrite the newest retired copy."""
    if fs.exists(spark, path):
        return path
    copies = fs.children(spark, f"{path.rstrip('/')}{RETIRED_SUFFIX}")
    return max(copies, default=path)


def _any_data_file(spark: SparkSession, path: str) -> bool:
    jfs = fs._fs(spark, path)
    p = fs._path(spark, path)
    if not jfs.exists(p):
        return False
    it = jfs.listFiles(p, True)
    while it.hasNext():
        name = str(it.next().getPath().getName())
        if not name.startswith(("_", ".")):
            return True
    return False


# ---------------------------------------------------------------------------------- writes


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Hold a setting of the session while the block runs."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _split_bytes(spark: SparkSession, dealt: bool) -> int:
    """How many bytes of files a task reads for a write; fewer where rows are dealt out before it."""
    current = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(_SPLIT_BYTES_KEY))
    return min(current, DEALT_SPLIT_BYTES) if dealt else current


@dataclass
class WriteResult:
    """What a write reports: the table location, the rows written and any observed metrics."""

    path: str
    rows: int
    metrics: dict = field(default_factory=dict)


def _write_files(
    df: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
    observe: Sequence[Column] = (),
    dealt: bool = False,
    row_group_bytes: int | None = None,
) -> dict:
    """Write the frame's files; rows (and any ``observe`` aggregates) are computed by the same
    job, as the last step before the write, so nothing is read twice or counted twice.

    Timestamps are INT64 micros, so that min/max statistics let filters skip files.  ``dealt`` says
    that the frame deals its rows out anew.
    """
    spark = df.sparkSession
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"), *observe)
    writer = counted.write.mode(mode).option("parquet.block.size", row_group_bytes or ROW_GROUP_BYTES)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    with contextlib.ExitStack() as held:
        held.enter_context(session_setting(spark, _TIMESTAMP_TYPE_KEY, "TIMESTAMP_MICROS"))
        held.enter_context(session_setting(spark, _SPLIT_BYTES_KEY, _split_bytes(spark, dealt)))
        if partition_by:
            held.enter_context(session_setting(spark, _OPEN_FILES_KEY, OPEN_FILES))
        writer.parquet(path)
    return dict(obs.get)


def _marked(schema: StructType, partition_by: Sequence[str]) -> StructType:
    """The schema with the columns that name the table's folders marked."""
    return StructType([StructField(f.name, f.dataType, True, {_PARTITION_MARK: f.name in partition_by}) for f in schema.fields])


def _joined_schema(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> StructType:
    """Schema of a table after the frame's rows join it; ``partition_by`` counts for a new table only."""
    old = _declared(df.sparkSession, path)
    schema = merged_schema(old, df.schema)
    if old is None and partition_by:
        schema = _marked(schema, partition_by)
    missing = [c for c in partition_columns(schema) if c not in df.columns]
    if missing:
        raise SchemaConflict("the table's folders are named by columns the rows lack: " + ", ".join(missing))
    return schema


def append_evolve(
    df: DataFrame, path: str, max_records_per_file: int | None = None, partition_by: Sequence[str] = ()
) -> WriteResult:
    """Append a batch; new columns join the table, conflicting types are refused up front.

    ``partition_by`` lays out a new table; one that exists keeps its layout.
    """
    spark = df.sparkSession
    restore(spark, path)
    schema = _joined_schema(df, path, partition_by)
    _save_schema(spark, path, schema)
    folders = partition_columns(schema)
    # Dealt out by folder, rows are neither sorted in whole file splits nor in a file per task and folder.
    rows = df.hint("rebalance", *folders) if folders else df
    metrics = _write_files(rows, path, "append", partition_by=folders, max_records_per_file=max_records_per_file)
    return WriteResult(path, int(metrics.get("rows", 0)), metrics)


def land_batch(df: DataFrame, path: str, name: str, partition_by: Sequence[str] = ()) -> None:
    """Append a batch as the folder ``name`` of the table, unless it is there already.

    The folder appears at once when all rows are written; a cut-off try leaves only hidden files.
    A table laid out by columns takes a folder ``name`` in each folder that the batch has rows for.
    They appear one after the other, and landing the same rows again adds those still missing.
    ``partition_by`` lays out a new table.
    """
    spark = df.sparkSession
    restore(spark, path)
    root = path.rstrip("/")
    landed, done = f"{root}/{name}", f"{root}/_landed/{name}"
    if fs.exists(spark, landed) or fs.exists(spark, done):
        return
    schema = _joined_schema(df, path, partition_by)
    _save_schema(spark, path, schema)
    attempt = f"{root}/_attempt-{uuid.uuid4().hex[:12]}"
    folders = partition_columns(schema)
    _write_files(df.hint("rebalance", *folders) if folders else df, attempt, "errorifexists", partition_by=folders)
    if not folders:
        fs.rename(spark, attempt, landed)
        return
    parts = [part for part in _partition_folders(spark, attempt, len(folders)) if not fs.exists(spark, f"{root}/{part}/{name}")]
    fs.rename_all(spark, [(f"{attempt}/{part}", f"{root}/{part}/{name}") for part in parts])
    fs.write_text(spark, done, "")
    fs.delete_tree(spark, attempt)


def _partition_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Folders ``depth`` levels of 'column=value' names below ``path``, relative to it."""
    names = [c.rstrip("/").rsplit("/", 1)[1] for c in fs.children(spark, path)]
    names = [n for n in names if "=" in n]
    if depth == 1:
        return names
    return [f"{n}/{rest}" for n in names for rest in _partition_folders(spark, f"{path}/{n}", depth - 1)]


def replace_partitions(df: DataFrame, path: str, column: str) -> list[str]:
    """Replace the stored rows of exactly those values of ``column`` that the frame holds.

    The table has a folder for each value (few values, such as dates).  Others stay untouched, file
    by file.  Replaced folders are kept as a retired copy, and one whose successor cannot take its
    place is put back.  Returns the names of the replaced folders.
    """
    spark = df.sparkSession
    restore(spark, path)
    root = path.rstrip("/")
    schema = _joined_schema(df, path, [column])
    if partition_columns(schema) != [column]:
        raise SchemaConflict(f"the table is not laid out by {column}")
    staging = f"{root}.staging-{uuid.uuid4().hex[:12]}"
    try:
        _write_files(df.hint("rebalance", column), staging, "errorifexists", partition_by=[column])
        _save_schema(spark, path, schema)
        parts = _partition_folders(spark, staging, 1)
        retired = retire_dir(path, run_time())
        old = sorted(set(parts) & set(_partition_folders(spark, root, 1)))
        try:
            fs.rename_all(spark, [(f"{root}/{part}", f"{retired}/{part}") for part in old])
            fs.rename_all(spark, [(f"{staging}/{part}", f"{root}/{part}") for part in parts])
        except Exception:
            lost = set(_partition_folders(spark, retired, 1)) - set(_partition_folders(spark, root, 1))
            fs.rename_all(spark, [(f"{retired}/{part}", f"{root}/{part}") for part in sorted(lost)])
            raise
    finally:
        fs.delete_tree(spark, staging)
    return parts


def replace_files(df: DataFrame, path: str, files: Sequence[str], schema: StructType) -> int:
    """Replace some of a table's data files by the frame's rows and return their number; other files stay.

    The new files are complete before the first old one is retired.  What is to be moved is noted
    beforehand, so that the next write to the table finishes an exchange that was cut off.
    """
    spark = df.sparkSession
    root = path.rstrip("/")
    attempt = f"{root}/_attempt-{uuid.uuid4().hex[:12]}"
    rows = int(_write_files(df, attempt, "errorifexists").get("rows", 0))
    plan = {"files": list(files), "retired": retire_dir(path, run_time()), "attempt": attempt, "schema": schema.json()}
    fs.write_text(spark, f"{root}/{_EXCHANGE}", json.dumps(plan))
    _finish_exchange(spark, root)
    return rows


def _finish_exchange(spark: SparkSession, root: str) -> None:
    note = f"{root}/{_EXCHANGE}"
    text = fs.read_text(spark, note)
    if not text:
        return
    plan = json.loads(text)
    for file in plan["files"]:
        if fs.exists(spark, file):
            fs.rename(spark, file, f"{plan['retired']}/{file.rsplit('/', 1)[1]}")
    for file in fs.children(spark, plan["attempt"]):
        name = file.rsplit("/", 1)[1]
        if not name.startswith(("_", ".")):
            fs.rename(spark, file, f"{root}/{name}")
    _save_schema(spark, root, StructType.fromJson(json.loads(plan["schema"])))
    fs.write_text(spark, note, "")


def restore(spark: SparkSession, path: str) -> None:
    """Put back the newest retired copy of a table whose overwrite was cut off, and finish a cut-off exchange of files."""
    current = current_folder(spark, path)
    if current != path and fs.exists(spark, current):
        fs.rename(spark, current, path)
    _finish_exchange(spark, path.rstrip("/"))


def retire_dir(path: str, when: datetime) -> str:
    stamp = when.strftime("%Y%m%dT%H%M%S%fZ")
    return f"{path.rstrip('/')}{RETIRED_SUFFIX}/{stamp}"


def _staged_replace(
    df: DataFrame,
    path: str,
    schema: StructType,
    prepare=None,
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
    observe: Sequence[Column] = (),
) -> WriteResult:
    """Write the rows to a staging folder, then swap it in place of the live table.

    The live folder is kept as a retired copy, and put back if the new one cannot take its
    place, so a failure at any point leaves the old rows readable at the table's path.  The
    input may be the table itself.  A table laid out by partition columns stays so.
    """
    spark = df.sparkSession
    partition_by = partition_by or partition_columns(schema)
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    try:
        out = df.select(
            *[
                F.col(f"`{n}`") if n in df.columns else F.lit(None).cast(schema[n].dataType).alias(n)
                for n in schema.names
            ]
        )
        if prepare is not None:
            out = prepare(out)
        metrics = _write_files(
            out,
            staging,
            "errorifexists",
            partition_by=partition_by,
            max_records_per_file=max_records_per_file,
            observe=observe,
            dealt=prepare is not None,
        )
        _save_schema(spark, staging, schema)
    except Exception:
        fs.delete_tree(spark, staging)
        raise
    retired = retire_dir(path, run_time())
    replaced = fs.exists(spark, path)
    try:
        if replaced:
            fs.rename(spark, path, retired)
        fs.rename(spark, staging, path)
    except Exception:
        if replaced and not fs.exists(spark, path):
            fs.rename(spark, retired, path)
        fs.delete_tree(spark, staging)
        raise
    return WriteResult(path, int(metrics.get("rows", 0)), metrics)


def _declared(spark: SparkSession, path: str) -> StructType | None:
    current = current_folder(spark, path)
    old = stored_schema(spark, current)
    if old is None and fs.exists(spark, current):
        old = read_table(spark, path).schema
    return old


def overwrite_evolve(df: DataFrame, path: str, prepare=None, observe: Sequence[Column] = ()) -> WriteResult:
    """Replace all rows; the stored schema becomes the union of old and new columns.

    ``observe`` names aggregates over the rows that the write computes and reports as metrics.
    """
    schema = merged_schema(_declared(df.sparkSession, path), df.schema)
    return _staged_replace(df, path, schema, prepare=prepare, observe=observe)


def overwrite_enforce(df: DataFrame, path: str, prepare=None) -> WriteResult:
    """Replace all rows and keep the stored schema; new or retyped columns are refused."""
    old = _declared(df.sparkSession, path)
    if old is None:
        schema = merged_schema(None, df.schema)
    else:
        merged_schema(old, df.schema, allow_new=False)
        schema = old
    return _staged_replace(df, path, schema, prepare=prepare)


def target_file_count(total_bytes: int, target_bytes: int) -> int:
    """Files a table of ``total_bytes`` needs at ``target_bytes`` each (at least one)."""
    return max(1, math.ceil(total_bytes / max(1, target_bytes)))


def sized_write(
    df: DataFrame,
    path: str,
    target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    estimated_bytes: int | None = None,
    max_records_per_file: int | None = None,
) -> WriteResult:
    """Overwrite a table in files near the target size, also when one key dominates.

    With ``estimated_bytes`` (for instance the bytes of the input files) the rows are spread
    round-robin over ceil(bytes / target) partitions, so a hot key is split like any other.
    Without it Spark's REBALANCE hint lets adaptive execution split skewed and merge small
    shuffle partitions toward the advisory size.  ``max_records_per_file`` caps a file.
    """

    def prepare(out: DataFrame) -> DataFrame:
        if estimated_bytes:
            return out.repartition(target_file_count(estimated_bytes, target_bytes))
        return out.hint("rebalance")

    schema = merged_schema(_declared(df.sparkSession, path), df.schema)
    return _staged_replace(df, path, schema, prepare=prepare, max_records_per_file=max_records_per_file)


def partitioned_write(df: DataFrame, path: str, column: str, partition_column: str = DATE_PARTITION) -> WriteResult:
    """Overwrite a table laid out by the UTC date of a timestamp column, one folder per date.

    An empty input is written unpartitioned so the table still reads back with its columns.
    """
    from layerworks.functions.times import utc_date

    out = df.withColumn(partition_column, utc_date(F.col(column)))
    partition_by = () if out.isEmpty() else (partition_column,)
    schema = _marked(merged_schema(None, out.schema), partition_by)
    return _staged_replace(
        out, path, schema, prepare=lambda d: d.hint("rebalance", partition_column) if partition_by else d,
        partition_by=partition_by,
    )
