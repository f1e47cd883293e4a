"""Find passages that repeat within and across documents, and cut all but their first occurrence.

Texts are divided twice.  Layout gives paragraphs: lines, and blocks of lines between blank lines.
They are long enough to stay similar when words change.  Content gives short pieces: one starts where
a word pair's hash is the smallest of its neighbourhood, so a passage inside a paragraph is divided
alike wherever it stands.  Its ends can share a piece with what surrounds it and stay outside.

Equal paragraphs are a class.  A first scan finds the classes and MinHash bands that occur more than
once.  Classes whose bands collide are all compared by the exact Jaccard similarity of their word
n-grams.  Those that reach ``SIMILARITY`` are linked, and what is linked forms a component.  The first
of a component (by document id, then place) stays.  Where repeated pieces and paragraphs overlap, the
shortest decides, so a piece that occurs first inside a later paragraph stays.  Neighbouring repeats
are joined, also across a short gap (an edited word and the rest of its piece) if they repeat the same
place in the same order.  Runs of at least ``MIN_WORDS`` words are passages.

NULL and empty texts have no paragraphs; documents without an id are left out, and ids must be
distinct whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerworks.llm.hash_counts import bucket_shift, frequent_bits, frequent_hashes
from layerworks.llm.lineage import checkpointed, stored
from layerworks.llm.similarity_join import PERCENT, linked_sets, rows_by_key
from layerworks.llm.words import SPACED_LOWER, Words, mix, shingles, text_chunks

WIDTH = 5
SIMILARITY = PERCENT / 100
RECALL = 0.99
NEIGHBOURS = 5
MIN_WORDS = 20
#: A smaller set of n-grams reaches the similarity with its equals only.
LEAST_GRAMS = math.ceil(SIMILARITY / (1 - SIMILARITY) - 1e-9)
#: Classes that a task remembers as sent before it starts anew.
REMEMBERED = 1 << 19
#: Longest gap between repeats of one place, in words, and by how many words its two sides may differ.
GAP = 24
SHIFT = 2
PIECE, LINE, BLOCK = range(3)


def bands_for(similarity: float, recall: float) -> int:
    """One-row bands needed to find a pair of this similarity with this chance."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity)))


def _piece_starts(words: Words) -> np.ndarray:
    n = len(words.hashes)
    pairs = np.append(shingles(words.hashes, 2), np.zeros(min(n, 1), dtype=np.uint64))
    # A text's last word starts no pair, and pairs are compared within their text only.
    pairs[words.first[1:][words.counts() > 0] - 1] = np.iinfo(np.uint64).max
    text = words.owner()
    lowest = np.ones(n, dtype=bool)
    for k in range(1, min(NEIGHBOURS, n - 1) + 1):
        apart = text[k:] != text[:-k]
        lowest[k:] &= apart | (pairs[k:] < pairs[:-k])
        lowest[:-k] &= apart | (pairs[:-k] < pairs[k:])
    start = lowest
    start[words.first[:-1][words.counts() > 0]] = True
    return np.flatnonzero(start)


def paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and kind of every paragraph that holds an n-gram, by first word, then kind."""
    n = len(words.hashes)
    breaks = np.flatnonzero(np.frombuffer(words.raw, dtype=np.uint8) == 0x0A)
    down = np.diff(np.searchsorted(breaks, words.starts), prepend=-2)
    down[words.first[:-1][words.counts() > 0]] = 2
    lines, blocks = np.flatnonzero(down > 0), np.flatnonzero(down > 1)
    found = []
    for kind, starts in ((PIECE, _piece_starts(words)), (LINE, lines), (BLOCK, blocks)):
        ends = np.append(starts[1:], n)[: len(starts)]
        kept = ends - starts >= WIDTH
        if kind == BLOCK:
            # One line is no block, nor is a text without blank lines.
            kept &= np.searchsorted(lines, ends) - np.searchsorted(lines, starts) > 1
            text = np.searchsorted(words.first, starts, side="right") - 1
            kept &= (starts > words.first[text]) | (ends < words.first[text + 1])
        found.append((starts[kept], ends[kept], np.full(kept.sum(), kind)))
    starts, ends, kinds = map(np.concatenate, zip(*found))
    order = np.lexsort((kinds, starts))
    return starts[order], ends[order], kinds[order]


def _grams(words: Words, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of all words, once for pieces and once for other kinds, which never equal, and where each kind's begin."""
    grams = shingles(words.hashes, WIDTH) >> np.uint64(1)
    return np.concatenate((grams, grams | np.uint64(1 << 63))), np.where(kinds == PIECE, 0, len(grams))


def _band_keys(words: Words, starts: np.ndarray, ends: np.ndarray, kinds: np.ndarray, bands: int) -> np.ndarray:
    """MinHash of each paragraph's n-grams for every band, one row per band."""
    grams, begin = _grams(words, kinds)
    order = np.argsort(begin, kind="stable")
    cuts = np.stack([starts + begin, ends + begin - WIDTH + 1], 1)[order].ravel()
    back = np.argsort(order)
    grams = np.append(grams, np.uint64(0))
    return np.stack(
        [mix(np.minimum.reduceat(mix(grams + np.uint64(b * 7919)), cuts)[::2][back] + np.uint64(b)) for b in range(1, bands + 1)]
    )


def _classes(words: Words, starts: np.ndarray, ends: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Class of each paragraph: equal for equal runs of n-grams, whatever their order."""
    grams, begin = _grams(words, kinds)
    total = np.zeros(len(grams) + 1, dtype=np.uint64)
    np.cumsum(mix(grams), out=total[1:])
    return mix(total[ends + begin - WIDTH + 1] - total[starts + begin]) >> np.uint64(1)


def _keys(bands: int):
    """The band keys and the class of every paragraph."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, texts in text_chunks(batches, "text"):
            words = Words(texts, SPACED_LOWER)
            found = paragraphs(words)
            if len(found[0]):
                yield from _band_keys(words, *found, bands)
                yield mix(_classes(words, *found))

    return run


def _class_bands(bands: int, repeated):
    """Repeated bands of the classes that can be similar to another one; a task seldom sends a class twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, texts in text_chunks(batches, "text"):
            words = Words(texts, SPACED_LOWER)
            found = paragraphs(words)
            found = [x[found[1] - found[0] - WIDTH + 1 >= LEAST_GRAMS] for x in found]
            if not len(found[0]):
                continue
            classes, first = np.unique(_classes(words, *found), return_index=True)
            new = [i for i, c in enumerate(classes.tolist()) if c not in seen]
            classes, first = classes[new], first[new]
            if len(seen) > REMEMBERED:
                seen.clear()
            seen.update(classes.tolist())
            keys = _band_keys(words, *found, bands)[:, first]
            band, at = np.nonzero(repeated.value.holds(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys[band, at].view(np.int64)), pa.array(classes[at].view(np.int64))], ["band", "class"])

    return run


def _class_grams(wanted):
    """Distinct n-grams of the wanted classes; a task sends each class once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, texts in text_chunks(batches, "text"):
            words = Words(texts, SPACED_LOWER)
            starts, ends, kinds = paragraphs(words)
            if not len(starts):
                continue
            classes, first = np.unique(_classes(words, starts, ends, kinds), return_index=True)
            held = wanted.value.holds(classes)
            classes, first = classes[held].view(np.int64), first[held]
            new = [i for i, c in enumerate(classes.tolist()) if c not in seen]
            seen.update(classes[new].tolist())
            grams, begin = _grams(words, kinds[first[new]])
            spans = zip((starts[first[new]] + begin).tolist(), (ends[first[new]] + begin - WIDTH + 1).tolist())
            sets = [np.unique(grams[a:z]).view(np.int64) for a, z in spans]
            yield pa.RecordBatch.from_arrays([pa.array(classes[new]), pa.array(sets, pa.list_(pa.int64()))], ["class", "grams"])

    return run


def _occurrences(repeated, linked):
    """Place and extent of the paragraphs that occur again or are similar to another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            words = Words(texts, SPACED_LOWER)
            starts, ends, kinds = paragraphs(words)
            if not len(starts):
                continue
            classes = _classes(words, starts, ends, kinds)
            held = repeated.value.holds(mix(classes)) | linked.value.holds(classes)
            starts, ends, classes = starts[held], ends[held], classes[held]
            text = np.searchsorted(words.first, starts, side="right") - 1
            raw = np.frombuffer(words.raw, dtype=np.uint8)
            letters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
            offset = letters[words.text_at[text]]
            columns = [
                starts - words.first[text],
                ends - starts,
                letters[words.starts[starts]] - offset,
                letters[words.ends[ends - 1]] - offset,
                classes.view(np.int64),
            ]
            ids = rows.column("doc_id").take(pa.array(text))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc", "at", "words", "start", "end", "class"])

    return run


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Paragraphs that occur more than once: doc, at (first word), words, start, end (characters), component, kept,
    and where the component's first one stands (first_doc, first_at)."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    texts, context = docs.select("text"), docs.sparkSession.sparkContext
    bands = bands_for(SIMILARITY, RECALL)
    repeated = context.broadcast(frequent_bits(frequent_hashes(texts, _keys(bands), 2, bucket_shift(docs))))
    # Classes that share a band with another class are compared; the others only repeat themselves.
    banded = texts.mapInArrow(_class_bands(bands, repeated), "band bigint, class bigint")
    several = F.min("class").alias("low"), F.max("class").alias("high")
    banded = stored(banded)
    shared = banded.groupBy("band").agg(*several).where("low < high")
    colliding = checkpointed(banded.join(shared, "band", "left_semi").select("class").distinct())
    grams = texts.mapInArrow(_class_grams(context.broadcast(frequent_bits(colliding, 64))), "class bigint, grams array<bigint>")
    grams = grams.join(colliding, "class", "left_semi").groupBy("class").agg(F.first("grams").alias("grams"))
    linked = checkpointed(linked_sets(stored(grams)))
    found = _occurrences(repeated, context.broadcast(frequent_bits(linked.select("class"))))
    sets = docs.mapInArrow(found, "doc bigint, at bigint, words bigint, start bigint, end bigint, class bigint")
    placed = sets.join(linked, "class", "left")
    placed = stored(placed.select("doc", "at", "words", "start", "end", F.coalesce("grp", "class").alias("component")))
    # A line and the block around it can be one component; only what lies beyond its first place repeats it.
    first = placed.groupBy("component").agg(
        F.min(F.struct("doc", "at", "words")).alias("first"), F.max(F.struct("doc", "at")).alias("last")
    )
    beyond = lambda doc, at: (doc > F.col("first.doc")) | (at >= F.col("first.at") + F.col("first.words"))
    return (
        placed.join(first.where(beyond(F.col("last.doc"), F.col("last.at"))), "component")
        .select(
            "doc", "at", "words", "start", "end", "component", (~beyond(F.col("doc"), F.col("at"))).alias("kept"),
            F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_at"),
        )
    )


def _continues(passage: list[tuple], part: tuple, low: int) -> bool:
    """Whether a part follows a passage at once, or after a gap that the repeated text has too.

    The gap must be no longer than what matches beside it, and nearly as long on both sides.
    """
    (_, end, before), (start, stop, row) = passage[-1], part
    gap = start - end
    if gap == 0:
        return True
    if gap > GAP or before["first_doc"] != row["first_doc"] or before["kept"] != row["kept"]:
        return False
    there = (row["first_at"] + start + low - row["at"]) - (before["first_at"] + end + low - before["at"])
    return there >= 0 and abs(there - gap) <= SHIFT and gap <= stop - start + sum(z - a for a, z, _ in passage)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the repeated paragraphs of each document, which come sorted by it."""
    for doc, rows in rows_by_key(batches, "doc"):
        rows.sort(key=lambda r: (-r["words"], r["at"]))
        low = min(r["at"] for r in rows)
        held = np.full(max(r["at"] + r["words"] for r in rows) - low + 1, -1)
        for i, row in enumerate(rows):
            held[row["at"] - low : row["at"] - low + row["words"]] = i
        starts = {r["at"] - low: r["start"] for r in rows}
        ends = {r["at"] - low + r["words"]: r["end"] for r in rows}
        cuts = np.flatnonzero(np.diff(held, prepend=-1))
        parts = [(a, z, rows[held[a]]) for a, z in zip(cuts[:-1].tolist(), cuts[1:].tolist()) if held[a] >= 0]
        passages: list[list[tuple]] = []
        for part in parts:
            if passages and _continues(passages[-1], part, low):
                passages[-1].append(part)
            else:
                passages.append([part])
        out = []
        for passage in passages:
            if passage[-1][1] - passage[0][0] < MIN_WORDS:
                continue
            for kept, run in groupby(passage, key=lambda p: p[2]["kept"]):
                run = list(run)
                (a, _, head), (_, z, tail) = run[0], run[-1]
                # Where a shorter paragraph took a part's end, that one's bound holds, less the space between.
                start = head["start"] if a + low == head["at"] else ends[a] + 1
                end = tail["end"] if z + low == tail["at"] + tail["words"] else starts[z] - 1
                out.append((doc, a + low, z - a, start, end, sorted({p[2]["component"] for p in run}), not kept))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _PASSAGE.values())], list(_PASSAGE))


_PASSAGE = {
    "doc_id": pa.int64(),
    "first_word": pa.int64(),
    "n_words": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "components": pa.list_(pa.int64()),
    "removed": pa.bool_(),
}


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Repeated passages: doc_id, first_word, n_words, start, end (characters), components, removed.

    ``removed`` tells later occurrences from the first, which stays; a passage that is partly one
    and partly the other has a row for each part.
    """
    return (
        repeated_paragraphs(docs)
        .repartition("doc")
        .sortWithinPartitions("doc")
        .mapInArrow(
            _passages,
            "doc_id bigint, first_word bigint, n_words bigint, start bigint, end bigint, components array<bigint>, removed boolean",
        )
    )


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the later occurrences of repeated passages; other columns stay."""
    cuts = (
        repeated_passages(docs)
        .where("removed")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    )
    begin = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("reached"))

    def keep(done, cut):
        piece = F.substring(F.col("text"), (done["reached"] + 1).cast("int"), (cut["start"] - done["reached"]).cast("int"))
        return F.struct(F.concat(done["text"], piece).alias("text"), cut["end"].alias("reached"))

    def finish(done):
        return F.concat(done["text"], F.substring(F.col("text"), (done["reached"] + 1).cast("int"), F.length("text")))

    joined = docs.join(cuts, docs["doc_id"] == cuts["_id"], "left")
    text = F.when(F.col("_cuts").isNotNull(), F.aggregate("_cuts", begin, keep, finish)).otherwise(F.col("text"))
    return joined.withColumn("text", text).select(*docs.columns)
