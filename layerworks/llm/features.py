"""Hashed n-gram features of texts, as slots of a weight table, and sparse dot products with it.

A text's features are a run of slots, one per n-gram occurrence.  Its score is the sum of the
slots' weights over the square root of the run's length, so long and short texts compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerworks.llm.words import Words, byte_table, shingles, text_chunks

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS


def _shape(byte: int) -> int:
    if 0x41 <= byte <= 0x5A:
        return 0x41
    if 0x61 <= byte <= 0x7A or byte >= 0x80:
        return 0x61
    return 0x30 if 0x30 <= byte <= 0x39 else byte


#: White-space words with letters reduced to their case and digits to 0.
SHAPES = bytes(0x20 if b == 0x20 or 0x09 <= b <= 0x0D else _shape(b) for b in range(256))
#: Words in lower case without punctuation.
PLAIN = byte_table(lambda b: 0x61 <= b <= 0x7A or b >= 0x80, lower=True)


def slots(hashes: np.ndarray, kind: int) -> np.ndarray:
    """Slot of each n-gram hash; ``kind`` keeps n-grams of different kinds apart."""
    spread = (hashes + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return (spread >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


@dataclass
class Runs:
    """Slots of each text: text ``t`` owns ``slots[first[t]:first[t + 1]]``."""

    slots: np.ndarray
    first: np.ndarray

    def take(self, texts: np.ndarray) -> Runs:
        parts = [self.slots[self.first[t] : self.first[t + 1]] for t in texts]
        return Runs(np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts]))))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0.0], np.cumsum(weights[self.slots], dtype=np.float64)))
        length = np.diff(self.first)
        return (total[self.first[1:]] - total[self.first[:-1]]) / np.sqrt(np.maximum(length, 1))


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two-word hashes and the first word's text, within texts only."""
    owner = words.owner()
    same = owner[1:] == owner[:-1]
    return shingles(words.hashes, 2)[same], owner[:-1][same]


def gather(parts: list[tuple[np.ndarray, np.ndarray]], texts: int) -> Runs:
    """Group (slots, owning text) pairs by text."""
    slot = np.concatenate([p[0] for p in parts])
    owner = np.concatenate([p[1] for p in parts])
    order = np.argsort(owner, kind="stable")
    return Runs(slot[order], np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=texts)))))


def word_features(texts: list[bytes]) -> Runs:
    """One- and two-word n-grams of the words and of their shapes.

    A word that repeats the one before it has a shape of its own, so stuttering text shows.
    """
    parts = []
    for kind, table in ((1, PLAIN), (3, SHAPES)):
        words = Words(texts, table)
        if kind == 3:
            again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
            words.hashes[again] = 1
        two, owner = _pairs(words)
        parts += [(slots(words.hashes, kind), words.owner()), (slots(two, kind + 1), owner)]
    return gather(parts, len(texts))


def learnable(doc_id: str = "doc_id"):
    """Rows whose labels may be learned from; the rest (crc32 of the id, modulo 3, is 1) measures."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 != 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` documents with a learnable label, the same ones on every run.

    Ids are drawn by hash, so the sample is bounded whatever the table's size, and small enough
    to broadcast: ``rows`` ids and labels.
    """
    known = labels.where(F.col(label).isNotNull() & learnable()).select("doc_id", F.col(label).cast("int").alias("_label"))
    total = known.agg(F.count(F.lit(1))).first()[0]
    share = min(1.0, rows / max(total, 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    drawn = drawn.groupBy("doc_id").agg(F.max("_label").alias("_label"))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def train_in_one_task(sample: DataFrame, featurize, fit) -> list[np.ndarray]:
    """Features are made where the sample's rows are; one task then fits on them.

    ``featurize(texts) -> Runs``; ``fit(runs, labels, order) -> list of float arrays``, where
    ``order`` is a fixed shuffle.  The sample is bounded, and so is that task.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            runs = featurize(texts)
            lists = pa.ListArray.from_arrays(pa.array(runs.first.astype(np.int32)), pa.array(runs.slots))
            yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("_label"), lists], ["key", "label", "slots"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, labels, slot, lengths = [], [], [], []
        for b in batches:
            keys.append(b.column("key").to_numpy())
            labels.append(b.column("label").to_numpy())
            slot.append(b.column("slots").flatten().to_numpy())
            lengths.append(b.column("slots").value_lengths().to_numpy())
        if not keys:
            return
        runs = Runs(np.concatenate(slot), np.concatenate(([0], np.cumsum(np.concatenate(lengths)))))
        fitted = fit(runs, np.concatenate(labels).astype(np.float64), np.argsort(np.concatenate(keys), kind="stable"))
        parts = pa.array([x.astype(np.float64) for x in fitted], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(fitted)), pa.int32()), parts], ["place", "part"])

    rows = (
        sample.select(F.xxhash64("doc_id").alias("key"), "_label", "text")
        .mapInArrow(features, "key bigint, label int, slots array<int>")
        .repartition(1)
        .mapInArrow(learn, "place int, part array<double>")
        .collect()
    )
    return [np.array(r["part"]) for r in sorted(rows, key=lambda r: r["place"])]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))
