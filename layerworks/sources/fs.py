"""Thin access to Hadoop's FileSystem through the session's JVM.

Only metadata operations run here (exists, rename, listing sizes, small text files); row data
is always read and written by Spark jobs.  Using Hadoop's FileSystem keeps every operation valid
for whatever store the cluster is configured with (HDFS, S3A, ABFS, local).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def children(spark: SparkSession, path: str) -> list[str]:
    """Entries directly under a folder; none if it does not exist."""
    fs, p = _fs(spark, path), _path(spark, path)
    return [str(s.getPath().toString()) for s in fs.listStatus(p)] if fs.exists(p) else []


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs = _fs(spark, src)
    parent = _path(spark, dst).getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(_path(spark, src), _path(spark, dst)):
        raise OSError(f"could not move {src} to {dst}")


def rename_all(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Move many entries of one file system, in order; each target folder is made once."""
    if not moves:
        return
    fs, path = _fs(spark, moves[0][0]), _jvm(spark).org.apache.hadoop.fs.Path
    for parent in {dst.rstrip("/").rsplit("/", 1)[0] for _, dst in moves}:
        fs.mkdirs(path(parent))
    for src, dst in moves:
        if not fs.rename(path(src), path(dst)):
            raise OSError(f"could not move {src} to {dst}")


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a directory this library created itself (staging output of a failed write)."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs = _fs(spark, path)
    out = fs.create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def data_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Bytes of each data file under a table directory.

    Hidden entries ('_' or '.' names, except 'k=v' partition folders) are excluded, as Spark
    excludes them when reading.  Only file metadata is listed.
    """
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    sizes = []
    root = str(fs.makeQualified(p).toString())
    files = fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        rel = str(status.getPath().toString())[len(root):]
        if any(part.startswith(("_", ".")) and "=" not in part for part in rel.split("/") if part):
            continue
        sizes.append(int(status.getLen()))
    return sizes


def data_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of the data files under a table directory."""
    return sum(data_file_sizes(spark, path))

