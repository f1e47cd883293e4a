"""Find benchmark passages in training documents by winnowed fingerprints.

Both sides are split into lower-case words of letters, digits and non-ASCII characters.  A window
is ``window`` consecutive benchmark words; an item with fewer words is one window.  The smallest
``GRAM``-word hash of every ``window - GRAM + 1`` neighbours is a fingerprint, so a shared window
always shares one.  Benchmark fingerprints go into a bitmap of fixed size; a document keeps only
the positions whose fingerprint may be in it, extends each to the windows around it, and joins
those windows' hashes with the benchmark's.

NULL and empty texts have no words and are never hit.  Documents that share an id, or have none,
count as one document.  Benchmark rows without an id still mark words but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerworks.llm.words import ALNUM_LOWER, Words, shingles, text_chunks

WINDOW = 10
GRAM = 5
FILTER_BITS = 1 << 24
_BITS_PER_ROW = 32768


def _inside(words: Words, width: int) -> np.ndarray:
    """Whether a run of ``width`` words starting at each word stays within its text."""
    n = max(0, len(words.hashes) - width + 1)
    return np.arange(n) + width <= np.repeat(words.first[1:], words.counts())[:n]


def _fingerprints(words: Words, grams: np.ndarray, window: int) -> np.ndarray:
    """Positions whose gram is the smallest of some window lying within its text."""
    span = window - GRAM + 1
    whole = _inside(words, window)
    n = len(whole)
    lowest = grams[:n].copy()
    for k in range(1, span):
        np.minimum(lowest, grams[k : k + n], out=lowest)
    chosen = np.zeros(len(grams), dtype=bool)
    for k in range(span):
        chosen[k : k + n] |= whole & (grams[k : k + n] == lowest)
    return np.flatnonzero(chosen)


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per item window and per item fingerprint: item_id, width, hash, fingerprint.

    ``width`` is the window's number of words, or NULL on rows that carry a fingerprint only.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            words = Words(texts, ALNUM_LOWER)
            owner, counts = words.owner(), words.counts()
            at, width, value, mark = [], [], [], []
            whole = np.flatnonzero(_inside(words, window))
            at.append(owner[whole])
            width.append(np.full(len(whole), window))
            value.append(shingles(words.hashes, window)[whole])
            mark.append(np.zeros(len(whole), dtype=bool))
            prints = _fingerprints(words, shingles(words.hashes, GRAM), window)
            at.append(owner[prints])
            width.append(np.zeros(len(prints), dtype=np.int64))
            value.append(shingles(words.hashes, GRAM)[prints])
            mark.append(np.ones(len(prints), dtype=bool))
            for short in range(1, window):
                texts_of = np.flatnonzero(counts == short)
                if len(texts_of):
                    at.append(texts_of)
                    width.append(np.full(len(texts_of), short))
                    value.append(shingles(words.hashes, short)[words.first[texts_of]])
                    mark.append(np.ones(len(texts_of), dtype=bool))
            at = np.concatenate(at)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("item_id").take(pa.array(at)),
                    pa.array(np.concatenate(width).astype(np.int32)),
                    pa.array(np.concatenate(value).view(np.int64)),
                    pa.array(np.concatenate(mark)),
                ],
                ["item_id", "width", "hash", "fingerprint"],
            )

    kind = items.schema["item_id"].dataType.simpleString()
    return (
        items.select("item_id", "text")
        .mapInArrow(scan, f"item_id {kind}, width int, hash bigint, fingerprint boolean")
        .withColumn("width", F.when(F.col("width") > 0, F.col("width")))
    )


def _bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits, whatever the number of hashes: at most bits / 8 bytes come back."""
    place = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1  # the bitmap functions count from 1
    rows = (
        hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))
        .collect()
    )
    out = np.zeros(bits // 8, dtype=np.uint8)
    step = _BITS_PER_ROW // 8
    for r in rows:
        part = np.frombuffer(bytes(r["bitmap"]), dtype=np.uint8)
        at = (r["bucket"] - 1) * step
        out[at : at + len(part)] = part
    return out


def _maybe(bitmap: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    place = hashes & np.uint64(bits - 1)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def contaminated_words(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Per document: doc_id, n_words, spans (word ranges found in the benchmark) and items (their ids)."""
    marks = benchmark_windows(items, window)
    bitmap = _bitmap(marks.where("fingerprint"), filter_bits)
    short = sorted(r[0] for r in marks.where(F.col("width") < window).select("width").distinct().collect())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            words = Words(texts, ALNUM_LOWER)
            grams = shingles(words.hashes, GRAM)
            prints = _fingerprints(words, grams, window)
            prints = prints[_maybe(bitmap, grams[prints], filter_bits)]
            near = np.zeros(len(words.hashes), dtype=bool)
            for back in range(window - GRAM + 1):
                near[np.maximum(prints - back, 0)] = True
            whole = _inside(words, window)
            starts = [np.flatnonzero(near[: len(whole)] & whole)]
            values = [shingles(words.hashes, window)[starts[0]]]
            for width in short:
                runs = shingles(words.hashes, width)
                found = np.flatnonzero(_inside(words, width))
                found = found[_maybe(bitmap, runs[found], filter_bits)]
                starts.append(found)
                values.append(runs[found])
            start, value = np.concatenate(starts), np.concatenate(values)
            order = np.argsort(start, kind="stable")
            start, value = start[order], value[order]
            text = np.searchsorted(words.first, start, side="right") - 1
            ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(words.counts()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array((start - words.first[text]).astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(value.view(np.int64))),
                ],
                ["doc_id", "n_words", "starts", "hashes"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    candidates = (
        docs.select("doc_id", "text")
        .mapInArrow(scan, f"doc_id {kind}, n_words bigint, starts array<int>, hashes array<bigint>")
        .select("doc_id", "n_words", F.explode_outer(F.arrays_zip("starts", "hashes")).alias("at"))
        # Documents without candidates meet no window; their own key keeps them apart in the join.
        .select(
            "doc_id",
            "n_words",
            F.col("at.starts").alias("start"),
            F.coalesce("at.hashes", F.xxhash64("doc_id", "n_words")).alias("hash"),
        )
    )
    windows = (
        marks.where(F.col("width").isNotNull())
        .groupBy("hash", "width")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )
    hit = F.col("start").isNotNull() & F.col("width").isNotNull()
    span = F.struct(F.col("start"), (F.col("start") + F.col("width")).alias("end"))
    return (
        candidates.join(windows, "hash", "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.collect_set(F.when(hit, span))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(hit, F.col("items")))))).alias("items"),
        )
    )


def covered(spans: Column) -> Column:
    """Number of words inside at least one of the sorted ``spans``."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reached"))
    return F.aggregate(
        spans,
        start,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["reached"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], acc["reached"]).alias("reached"),
        ),
        lambda acc: acc["n"],
    )


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Contaminated words and benchmark items per document, with a digest of the item ids."""
    found = contaminated_words(docs, items)
    n_hit = covered(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents without any benchmark passage; columns and order of columns stay.

    Each row is judged by its own text, whatever its id; rows without text stay.
    """
    digest = F.sha2(F.col("text").cast("binary"), 256)
    hit = contaminated_words(docs.where("text is not null").select(digest.alias("doc_id"), "text"), items)
    hit = hit.where(F.size("spans") > 0).select(F.col("doc_id").alias("_hit"))
    return docs.join(hit, digest == hit["_hit"], "left_anti")
