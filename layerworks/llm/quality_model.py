"""Score documents' quality with a linear model learned online.

The model is logistic regression over hashed word n-grams, trained by follow-the-regularised-
leader updates: each weight is recomputed from its summed gradients, with an L1 part that keeps
rare n-grams at zero.  A score is a sparse dot product.

NULL and empty texts get the score of the bias alone.  Without any labelled row every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerworks.llm.features import SLOTS, Runs, labelled_sample, learnable, logistic, train_in_one_task, word_features
from layerworks.llm.words import text_chunks

#: Most labelled rows that one training run learns from.
SAMPLE_ROWS = 8000


@dataclass(frozen=True)
class Ftrl:
    """Learning rate (alpha, beta), L1 and L2 strength, and passes over the sample."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    passes: int = 3

    def __call__(self, runs: Runs, labels: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
        """Weights of the slots, the bias last."""
        z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
        for _ in range(self.passes):
            for t in order:
                slot, count = np.unique(runs.slots[runs.first[t] : runs.first[t + 1]], return_counts=True)
                slot = np.append(slot, SLOTS)
                value = np.append(count / np.sqrt(max(count.sum(), 1)), 1.0)
                w = self._weights(z[slot], n[slot])
                gradient = (logistic(w @ value) - labels[t]) * value
                step = (np.sqrt(n[slot] + gradient**2) - np.sqrt(n[slot])) / self.alpha
                z[slot] += gradient - step * w
                n[slot] += gradient**2
        return [self._weights(z, n)]

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, ftrl: Ftrl = Ftrl()) -> np.ndarray:
    """Weights learned from at most about ``rows`` labelled documents."""
    fitted = train_in_one_task(labelled_sample(docs, labels, "quality", rows), word_features, ftrl)
    return fitted[0].astype(np.float32) if fitted else np.zeros(SLOTS + 1, dtype=np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Likelihood (0 to 1) that each text is of good quality."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([column], ["text"])
        parts = [word_features(texts).scores(weights) for _, texts in text_chunks([rows], "text")]
        return pa.array(logistic(np.concatenate(parts or [np.empty(0)]) + weights[-1]))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's score and predicted label, and whether its label was held out from training."""
    weights = train_quality_model(docs, labels)
    scored = docs.select("doc_id", (~learnable()).alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
