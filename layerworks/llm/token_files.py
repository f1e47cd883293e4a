"""Compressed files of token ids that can be read from any place.

A file set is a Parquet folder.  Each row is a block: some whole documents, tokenised, joined and
compressed by a grammar of its own (:mod:`layerworks.llm.repair`).

========= ==================================================================================
part      number of the task that wrote the block; parts follow each other in document order
start     tokens of the same part before the block
n_tokens  tokens of the block
ids       its documents' ids, in order
ends      where each document ends, in tokens from the block's start
base      first grammar symbol: smaller ones are token ids
rules     pairs of symbols, as little-endian unsigned 32-bit integers
lengths   tokens that each rule stands for, as little-endian unsigned 64-bit integers
symbols   the compressed sequence, as little-endian unsigned 32-bit integers
========= ==================================================================================

The lengths tell where in the sequence a token lies, so a reader expands only what it is asked for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerworks.llm import repair
from layerworks.llm.tokenizing import encoder
from layerworks.llm.words import as_bytes

#: Bytes of text in a block; a longer document forms a block by itself.
BLOCK_BYTES = 5 << 20


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and texts of neighbouring documents, about ``BLOCK_BYTES`` at a time."""
    ids, texts, held = [], [], 0
    for batch in batches:
        start = 0
        found = as_bytes(batch.column(1))
        for i, text in enumerate(found):
            if held and held + len(text) > BLOCK_BYTES:
                yield pa.concat_arrays([*ids, batch.column(0).slice(start, i - start)]), texts
                ids, texts, held, start = [], [], 0, i
            texts.append(text)
            held += len(text) + 1
        ids.append(batch.column(0).slice(start))
    if texts:
        yield pa.concat_arrays(ids), texts


def _with_ends(tokens: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens with ``end_id`` after each document, and where each document then ends."""
    ends = np.cumsum(counts)
    return np.insert(tokens, ends, end_id), ends + np.arange(1, len(ends) + 1)


def _writer(settings: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for ids, texts in _blocks(batches):
            tokens, ends = _with_ends(*encoder(settings).encode(texts), end_id)
            grammar = repair.compress(tokens)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": part,
                        "start": start,
                        "n_tokens": len(tokens),
                        "ids": ids,
                        "ends": ends,
                        "base": grammar.base,
                        "rules": grammar.rules.astype("<u4").tobytes(),
                        "lengths": grammar.lengths.astype("<u8").tobytes(),
                        "symbols": grammar.symbols.astype("<u4").tobytes(),
                    }
                ],
                schema=pa.schema(
                    [("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(ids.type))]
                    + [("ends", pa.list_(pa.int64())), ("base", pa.int64())]
                    + [(name, pa.binary()) for name in ("rules", "lengths", "symbols")]
                ),
            )
            start += len(tokens)

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write the token ids of all documents, in ascending order of ``doc_id``, as files under ``path``.

    ``tokenizer_file`` is a local file of the ``tokenizers`` library; its content travels to the tasks.
    ``end_id`` follows each document.  A NULL text counts as empty; documents without an id come first
    and those that share one are ordered by text.  An empty table gives a folder without blocks.
    """
    settings = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    blocks = ordered.mapInArrow(
        _writer(settings, end_id),
        f"part int, start bigint, n_tokens bigint, ids array<{id_type}>, ends array<bigint>, base bigint, "
        "rules binary, lengths binary, symbols binary",
    )
    blocks.write.option("compression", "zstd").parquet(path)


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The blocks, with ``start`` counted from the first token of all files."""
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # a row per writing task
    before, rows = 0, []
    for r in sizes:
        rows.append((r["part"], before))
        before += r["n"]
    offsets = spark.createDataFrame(rows, "part int, before bigint")
    return blocks.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def _grammar(row: dict) -> repair.Grammar:
    rules = np.frombuffer(row["rules"], dtype="<u4").reshape(-1, 2).astype(np.int64)
    lengths = np.frombuffer(row["lengths"], dtype="<u8").astype(np.int64)
    return repair.Grammar(row["base"], rules, lengths, np.frombuffer(row["symbols"], dtype="<u4").astype(np.int64))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, dict]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch.column(n)[i] for n in batch.schema.names}
            yield row["ids"].values, {n: v.as_py() for n, v in row.items() if n not in ("ids", "ends")} | {
                "ends": row["ends"].values.to_numpy()
            }


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, row in _rows(batches):
        grammar = _grammar(row)
        raw = grammar.expand(grammar.symbols).astype("<u4")
        bounds = np.concatenate(([0], row["ends"]))
        tokens = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(4 * bounds), pa.py_buffer(raw)])
        starts = pa.array(row["start"] + bounds[:-1])
        yield pa.RecordBatch.from_arrays([ids, starts, tokens.cast(pa.binary())], ["doc_id", "start", "tokens"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (tokens before it) and tokens, as little-endian unsigned 32-bit integers."""
    blocks = _placed(spark, path)
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(_documents, f"doc_id {id_type}, start bigint, tokens binary")


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Tokens ``start`` to ``stop`` of all files, in pieces: start and tokens, as in :func:`read_documents`.

    Only blocks that hold some of them are read, and only the symbols that cover them are expanded.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, row in _rows(batches):
            first = max(0, start - row["start"])
            tokens = _grammar(row).span(first, stop - row["start"])
            yield pa.RecordBatch.from_pylist([{"start": row["start"] + first, "tokens": tokens.astype("<u4").tobytes()}])

    held = _placed(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
    return held.mapInArrow(pieces, "start bigint, tokens binary")
