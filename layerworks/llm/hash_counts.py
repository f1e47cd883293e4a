"""Which 64-bit hashes are frequent in the whole corpus.

Tasks count hashes in packs and send them by leading bits, as sorted arrays; a task then adds up one
bucket at a time.  The frequent ones end as a table of bits of bounded size, which tells every task what
it can skip.  A bit set for another hash costs work but changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerworks.llm.lineage import checkpointed

#: Hashes that a task gathers before it counts them.
GATHERED = 2_000_000
#: Text per bucket of hashes, in bytes.
BUCKET_BYTES = 8 << 20
#: Most bits of the table (128 MB), and the size of its segments.
MOST_BITS = 1 << 30
SEGMENT_BITS = 1 << 20


class Frequent:
    """Which hashes may be frequent: one bit for each remainder."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bucket_shift(docs: DataFrame) -> int:
    """How far to shift a hash for its bucket, so that a bucket holds the hashes of about ``BUCKET_BYTES`` of text."""
    size = docs.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    return 64 - min(40, (size // BUCKET_BYTES).bit_length())


def _packer(hashes: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]], shift: int):
    def sent(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        bucket = (found >> np.uint64(shift)).astype(np.int64) if shift < 64 else np.zeros(len(found), dtype=np.int64)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(first[1:], len(found)).tolist()
        cells = [[a[i:j].tobytes() for i, j in zip(first.tolist(), ends)] for a in (found, counts.astype("<i8"))]
        return pa.RecordBatch.from_arrays([pa.array(bucket[first]), *(pa.array(c, pa.binary()) for c in cells)], ["bucket", "hashes", "counts"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for found in hashes(batches):
            held.append(found)
            size += len(found)
            if size >= GATHERED:
                yield sent(held)
                held, size = [], 0
        if size:
            yield sent(held)

    return run


def _adder(least: int):
    def run(bucket: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(bucket.column(n).to_pylist()), dtype="<i8") for n in ("hashes", "counts"))
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        return pa.table({"hash": hashes[first][np.add.reduceat(counts[order], first) >= least]})

    return run


def frequent_hashes(docs: DataFrame, hashes: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]], least: int, shift: int) -> DataFrame:
    """The hashes that ``hashes`` finds ``least`` times or more in all batches of ``docs``: hash."""
    packed = docs.mapInArrow(_packer(hashes, shift), "bucket bigint, hashes binary, counts binary")
    return checkpointed(packed.groupBy("bucket").applyInArrow(_adder(least), "hash bigint"))


def frequent_bits(hashes: DataFrame, bits_each: int = 16) -> Frequent:
    """The table of bits for a column of hashes; it has at least ``bits_each`` for each, up to ``MOST_BITS`` in all."""
    size = min(MOST_BITS, max(SEGMENT_BITS, 1 << (bits_each * hashes.count()).bit_length()))

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            place = batch.column("place").to_numpy()
            for s in np.unique(place // SEGMENT_BITS).tolist():
                bits = held.setdefault(s, np.zeros(SEGMENT_BITS, dtype=bool))
                bits[place[place // SEGMENT_BITS == s] % SEGMENT_BITS] = True
        for s, bits in held.items():
            yield pa.RecordBatch.from_pylist([{"segment": s, "bits": np.packbits(bits, bitorder="little").tobytes()}])

    places = hashes.toDF("hash").select(F.col("hash").bitwiseAND(F.lit(size - 1)).alias("place"))
    places = places.repartition(F.floor(F.col("place") / SEGMENT_BITS))
    bits = np.zeros(size // 8, dtype=np.uint8)
    for r in places.mapInArrow(segments, "segment bigint, bits binary").toLocalIterator():
        at = r["segment"] * SEGMENT_BITS // 8
        bits[at : at + SEGMENT_BITS // 8] = np.frombuffer(r["bits"], dtype=np.uint8)
    return Frequent(bits)
