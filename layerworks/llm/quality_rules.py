"""Keep or reject documents by fixed rules and a calibrated quality probability.

Rules read the whole text: its number of words and the share of them inside repeated three-word
windows.  What passes is scored by logistic regression over hashed word and character n-grams,
fitted on labelled rows; a second, held-back part of those rows calibrates the score into a
probability, which is compared with a fixed threshold.

NULL and empty texts have no words and fail the rules.  Without labelled rows only the rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerworks.llm.features import SLOTS, Runs, gather, labelled_sample, logistic, slots, train_in_one_task, word_features
from layerworks.llm.words import SPACED, Words, mix, shingles, text_chunks

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
REPEAT_WINDOW = 3
CHARACTERS = 3
#: Most labelled rows that one training run learns from.
SAMPLE_ROWS = 6000
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def text_and_character_features(texts: list[bytes]) -> Runs:
    """Word n-grams, plus runs of three bytes of each text."""
    words = word_features(texts)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    n = max(0, len(raw) - CHARACTERS + 1)
    grams = sum(raw[k : k + n] << np.uint64(8 * k) for k in range(CHARACTERS)) if n else np.empty(0, dtype=np.uint64)
    same = owner[:n] == owner[CHARACTERS - 1 :][:n]
    return gather(
        [(words.slots, np.repeat(np.arange(len(texts)), np.diff(words.first))), (slots(grams[same], 5), owner[:n][same])],
        len(texts),
    )


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def measure(texts: list[bytes]) -> list[np.ndarray]:
    """The ``MEASURES`` of each text."""
    words = Words(texts, SPACED)
    at = words.text_at[:-1]
    raw = np.frombuffer(words.raw, dtype=np.uint8)
    space = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
    letters = np.add.reduceat((~space & ((raw & 0xC0) != 0x80)).astype(np.int64), at)
    symbols = np.add.reduceat(_IS_SYMBOL[raw].astype(np.int64), at)

    owner = words.owner()
    n = max(0, len(owner) - REPEAT_WINDOW + 1)
    whole = owner[:n] == owner[REPEAT_WINDOW - 1 :][:n]
    windows = mix(shingles(words.hashes, REPEAT_WINDOW)[whole] + owner[:n][whole].astype(np.uint64))
    repeated = np.zeros(len(owner), dtype=bool)
    found = np.flatnonzero(whole)[_repeats(windows)]
    for k in range(REPEAT_WINDOW):
        repeated[found + k] = True

    ends = np.flatnonzero(raw == 0x0A)
    starts = np.concatenate(([0], ends[:-1] + 1))
    ink = np.concatenate(([0], np.cumsum(~space)))
    filled = ink[ends] > ink[starts]
    lines: set[tuple[int, bytes]] = set()
    duplicates = np.zeros(len(texts), dtype=np.int64)
    line_owner = np.searchsorted(words.text_at, starts, side="right") - 1
    for t, a, z in zip(line_owner[filled].tolist(), starts[filled].tolist(), ends[filled].tolist()):
        line = (t, words.raw[a:z])
        if line in lines:
            duplicates[t] += 1
        lines.add(line)

    return [
        words.counts(),
        letters,
        symbols,
        duplicates,
        np.bincount(owner[repeated], minlength=len(texts)),
    ]


@dataclass(frozen=True)
class CalibratedRegression:
    """Logistic regression by adaptive gradient steps over batches, then a two-parameter calibration."""

    passes: int = 8
    batch: int = 64
    rate: float = 0.5
    l2: float = 1e-5
    calibration_share: float = 0.25

    def __call__(self, runs: Runs, labels: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
        """Weights of the slots, then (slope, offset) of the calibration."""
        cut = int(len(order) * self.calibration_share)
        held, fit = order[:cut], order[cut:]
        w, seen = np.zeros(SLOTS + 1), np.full(SLOTS + 1, 1e-8)
        for _ in range(self.passes):
            for start in range(0, len(fit), self.batch):
                texts = fit[start : start + self.batch]
                some = runs.take(texts)
                length = np.diff(some.first)
                error = (logistic(some.scores(w) + w[-1]) - labels[texts]) / len(texts)
                gradient = np.bincount(some.slots, np.repeat(error / np.sqrt(np.maximum(length, 1)), length), SLOTS + 1)
                gradient[-1] = error.sum()
                gradient += self.l2 * w
                seen += gradient**2
                w -= self.rate * gradient / np.sqrt(seen)
        scores = [runs.take(held[i : i + self.batch]).scores(w) for i in range(0, cut, self.batch)]
        return [w[:-1], self._calibrate(np.concatenate(scores or [np.empty(0)]) + w[-1], labels[held], w[-1])]

    @staticmethod
    def _calibrate(score: np.ndarray, label: np.ndarray, bias: float) -> np.ndarray:
        """Slope and offset by Newton steps, towards smoothed labels so that they stay finite."""
        good = label.sum()
        target = np.where(label > 0, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
        x = np.stack([score, np.ones(len(score))], axis=1)
        prior = np.array([1.0, 0.0])

        def loss(ab: np.ndarray) -> float:
            z = x @ ab
            return np.logaddexp(0, z).sum() - target @ z + 5e-4 * ((ab - prior) ** 2).sum()

        ab = prior
        for _ in range(50):
            p = logistic(x @ ab)
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
            step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (ab - prior))
            while loss(ab - step) > loss(ab) and np.abs(step).max() > 1e-9:
                step = step / 2
            ab = ab - step
        return np.array([ab[0], ab[1] + ab[0] * bias])


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    slope: float
    offset: float


def train_rule_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model | None:
    """The model of about ``rows`` labelled documents, or None if there are none."""
    sample = labelled_sample(docs, labels, "quality", rows)
    fitted = train_in_one_task(sample, text_and_character_features, CalibratedRegression())
    return Model(fitted[0].astype(np.float32), *fitted[1]) if fitted else None


def assess(text: Column, model: Model | None) -> Column:
    """Struct of the measures and the calibrated ``probability`` of each text."""
    fields = [*(f"{m} bigint" for m in MEASURES), "probability double"]

    @F.arrow_udf(f"struct<{', '.join(f.replace(' ', ':') for f in fields)}>")
    def apply(column: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([column], ["text"])
        parts = []
        for _, texts in text_chunks([rows], "text"):
            chance = np.ones(len(texts))
            if model is not None:
                chance = logistic(text_and_character_features(texts).scores(model.weights) * model.slope + model.offset)
            parts.append([*measure(texts), chance])
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0)] * len(fields)
        types = [pa.int64()] * len(MEASURES) + [pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*MEASURES, "probability"])

    return apply(text)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every document."""
    model = train_rule_model(docs, labels)
    found = docs.select("doc_id", assess(F.col("text"), model).alias("found")).select("doc_id", "found.*")
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return found.select(
        "doc_id",
        *MEASURES,
        failed.alias("base_failed"),
        (~failed & (F.col("probability") >= MIN_PROBABILITY)).alias("kept"),
        "probability",
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that pass the rules and the threshold; columns stay."""
    found = assess(docs["text"], train_rule_model(docs, labels))
    good = ~base_failed(found["n_words"], found["n_repeat_words"]) & (found["probability"] >= MIN_PROBABILITY)
    return docs.where(good)
