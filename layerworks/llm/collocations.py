"""Phrases of two to four words that occur together more often than their parts would suggest.

Every n-gram gets a fingerprint from prefix polynomials over its words' hashes.  Tasks send each
distinct fingerprint once with its count, and only fingerprints that are frequent in all documents
are followed back to text.  There a task groups the occurrences by their actual words and reads the
phrase from one occurrence of each group, so that colliding fingerprints are told apart and rare
phrases never become text.

An n-gram is frequent only if its parts are.  What is known to be frequent is kept as a table of
bits, by which the tasks skip the rest: its size is bounded, and a bit set for another fingerprint
costs work but changes no count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerworks.llm.hash_counts import bucket_shift, frequent_bits, frequent_hashes
from layerworks.llm.lineage import checkpointed
from layerworks.llm.tokenizing import gather
from layerworks.llm.words import Words, byte_table, mix, text_chunks

LONGEST = 4
_GAPS = b" \t"
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORDS = byte_table(lambda b: b not in _GAPS + _BREAKS, lower=True)
_IS_BREAK = bytes(b in _BREAKS for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

#: Phrases that a task gathers before it adds them up.
PHRASES = 600_000


class Grams:
    """The n-grams of a chunk of texts: their fingerprints, by language, and their text."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        self.words = words = Words(texts, _WORDS)
        breaks = np.frombuffer(words.raw.translate(_IS_BREAK), dtype=np.uint8)
        self.piece = np.cumsum(breaks, dtype=np.int64)[words.starts]
        self.langs, code = np.unique(np.array(langs, dtype=object), return_inverse=True)
        self.lang = code[words.owner()]
        n = len(words.hashes)
        powers = np.full(n + 1, _BASE, dtype=np.uint64)
        self.inverse = np.full(n + 1, _INVERSE, dtype=np.uint64)
        for p in (powers, self.inverse):
            p[0] = 1
            np.multiply.accumulate(p, out=p)
        self.prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(words.hashes * powers[:n], out=self.prefix[1:])
        seeds = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs]
        self.seed = np.array(seeds, dtype=np.uint64)

    def fingerprints(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every n-gram of ``width`` words that lies in one piece of text."""
        n = len(self.piece) - width + 1
        if n <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        at = np.flatnonzero(self.piece[:n] == self.piece[width - 1 :])
        spans = (self.prefix[at + width] - self.prefix[at]) * self.inverse[at]
        return at, mix(spans + self.seed[self.lang[at]] * np.uint64(2 * width + 1))

    def word_ids(self) -> np.ndarray:
        """A number for each word: equal for equal words of one language."""
        w = self.words
        folded = np.frombuffer(w.raw.translate(_WORDS), dtype=np.uint8)
        sizes = w.ends - w.starts
        letters = gather(folded, w.starts, sizes)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        cells = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        return cells.dictionary_encode().indices.to_numpy().astype(np.int64) * len(self.langs) + self.lang

    def text(self, at: np.ndarray, width: int) -> list[str]:
        """The phrases that start at the words ``at``, in lower case with single spaces."""
        spans = zip(self.words.starts[at].tolist(), self.words.ends[at + width - 1].tolist())
        found = (self.words.raw[a:b].lower().decode().replace("\t", " ") for a, b in spans)
        return [" ".join(w for w in text.split(" ") if w) for text in found]


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Grams]:
    small = (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500))
    for batch, texts in text_chunks(small, "text"):
        yield Grams(texts, batch.column("lang").to_pylist())


def _fingerprints(widths: tuple[int, ...], parts):
    """Fingerprints of the given widths; with ``parts``, only of n-grams whose word pairs are all in it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for grams in _chunks(batches):
            good = None
            if parts is not None:
                at, prints = grams.fingerprints(2)
                good = np.zeros(len(grams.piece) + 1, dtype=np.int64)
                good[at[parts.value.holds(prints)] + 1] = 1
                good = np.cumsum(good)
            for width in widths:
                at, prints = grams.fingerprints(width)
                yield prints if good is None else prints[good[at + width - 1] - good[at] == width - 1]

    return run


def _phrase_counter(frequent):
    """Occurrences of the phrases whose fingerprints are frequent, grouped by their words; and all words, as phrase ''."""

    def groups(grams: Grams) -> Iterator[pa.Table]:
        for lang, n in zip(grams.langs, np.bincount(grams.lang, minlength=len(grams.langs)).tolist()):
            yield pa.table({"lang": [lang], "words": pa.array([0], pa.int32()), "phrase": [""], "n": [n]})
        ids = grams.word_ids()
        same = ids
        for width in range(1, LONGEST + 1):
            if width > 1:  # number the longer n-grams by those that are one word shorter and their last word
                n = max(0, len(ids) - width + 1)
                _, same = np.unique(same[:n] * (int(ids.max(initial=0)) + 1) + ids[width - 1 :][:n], return_inverse=True)
            at, prints = grams.fingerprints(width)
            at = at[frequent.value.holds(prints)]
            _, first, counts = np.unique(same[at], return_index=True, return_counts=True)
            at = at[first]
            yield pa.table(
                {
                    "lang": pa.array(grams.langs[grams.lang[at]], pa.string()),
                    "words": pa.array(np.full(len(at), width), pa.int32()),
                    "phrase": pa.array(grams.text(at, width), pa.string()),
                    "n": pa.array(counts.astype(np.int64)),
                }
            )

    def summed(tables: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(tables).group_by(["lang", "words", "phrase"]).aggregate([("n", "sum")])
        return total.rename_columns(["lang", "words", "phrase", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for grams in _chunks(batches):
            new = list(groups(grams))
            held += new
            size += sum(t.num_rows for t in new)
            if size >= PHRASES:
                held = [summed(held)]
                size = held[0].num_rows
                if size >= PHRASES // 2:
                    yield from held[0].to_batches()
                    held, size = [], 0
        if held:
            yield from summed(held).to_batches()

    return run


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Phrases of one to four words found ``least`` times or more in a language: lang, words, phrase, n.

    A row with the empty phrase and no words holds all words of the language.
    """
    context = docs.sparkSession.sparkContext
    shift = bucket_shift(docs)
    short = frequent_hashes(docs, _fingerprints((1, 2), None), least, shift)
    pairs = context.broadcast(frequent_bits(short))
    long = frequent_hashes(docs, _fingerprints(tuple(range(3, LONGEST + 1)), pairs), least, shift)
    found = context.broadcast(frequent_bits(short.unionByName(long)))
    counts = docs.mapInArrow(_phrase_counter(found), "lang string, words int, phrase string, n bigint")
    counts = counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return checkpointed(counts.where((F.col("n") >= least) | (F.col("words") == 0)))


def _part(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("parts", first, count), " ")


def score_cuts(counts: DataFrame) -> DataFrame:
    """Each phrase at the cut where it scores lowest: lang, phrase, words, a, l, r, score."""
    phrases = counts.where("words > 1").withColumn("parts", F.split("phrase", " ", -1))
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    left, right = _part(1, F.col("k")), _part(F.col("k") + 1, F.col("words"))
    cut = cut.select("lang", "phrase", "words", F.col("n").alias("a"), "k", left.alias("left"), right.alias("right"))
    parts = counts.where("words > 0")
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast((cast(a as decimal(25, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r) as bigint)")
    best = cut.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "words", "a", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "cut.words", "cut.a", "cut.l", "cut.r", "cut.score")


def _held_in_longer(counts: DataFrame) -> DataFrame:
    """For every phrase inside longer ones, the count of the most frequent of these: lang, phrase, longer."""
    longer = counts.where("words > 2").withColumn("parts", F.split("phrase", " ", -1))
    size = longer.select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    at = size.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
    return at.groupBy("lang", _part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer"))


def _first_of(rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` highest-scoring rows of each language, with their rank."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(64))
    near = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))).where(F.col("rank") <= most)
    return near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def collocations(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language, from those that occur ``least`` times or more.

    Returns lang, rank, phrase, a (its count), l and r (counts of its parts at the cut where it scores
    lowest), n (all words of the language) and score, floor(2000000 a / (l + r)).  A phrase is left
    out if a longer frequent one holds it in 80 % of its occurrences or more.

    Texts are cut into pieces at punctuation and line ends, and phrases lie within a piece.  Case of
    A-Z doesn't count.  NULL texts count as empty and NULL languages as ``und``; repeated rows count
    each time; an empty table gives no rows.
    """
    counts = phrase_counts(docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")), least)
    inside = F.coalesce(F.lit(100) * F.col("longer") >= F.lit(80) * F.col("a"), F.lit(False))
    kept = score_cuts(counts).join(_held_in_longer(counts), ["lang", "phrase"], "left").where(~inside)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    ranked = _first_of(kept, most).join(F.broadcast(totals), "lang")
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
