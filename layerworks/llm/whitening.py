"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are compared on a grid of 1/256.  Equal grid vectors are one vector with a multiplicity, so
each distinct one is fitted, projected and stored once and then joined back to its rows.  The fit
weighs a distinct vector by one or by its multiplicity.

Every task centres its vectors on the nearest whole mean before multiplying, so its products are
whole numbers that floating point holds exactly.  Their sums, and the correction for the rest of the
mean, are computed in whole numbers too: the components don't depend on how rows are dealt to tasks.
Only sums per dimension and pair of dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerworks.llm.lineage import checkpointed

GRID = 256
#: Grid values from here on count as not finite: their products would not be exact.
LARGEST = 1 << 26
_EXACT = 1 << 53
_ROWS = 4096


def grid_vectors(vectors: pa.Array) -> pa.Array:
    """Each vector on the grid, as little-endian 64-bit integers; NULL where an entry is missing or not finite."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.asarray(vectors.value_lengths().fill_null(0), dtype=np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    scaled = np.floor(values * GRID)
    good = np.abs(scaled) < LARGEST
    ends = np.cumsum(sizes)
    faults = np.concatenate(([0], np.cumsum(~good)))
    usable = (faults[ends] == faults[ends - sizes]) & (sizes > 0)
    raw = np.where(good, scaled, 0).astype("<i8").tobytes()
    cells = [raw[8 * (e - n) : 8 * e] if ok else None for e, n, ok in zip(ends.tolist(), sizes.tolist(), usable.tolist())]
    return pa.array(cells, pa.binary())


def _on_grid(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), grid_vectors(batch.column(1))], ["vec_id", "x"])


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Vectors of one length as the rows of a matrix, a bounded number at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            cells = part.column("x").to_pylist()
            yield part, np.frombuffer(b"".join(cells), dtype="<i8").reshape(len(cells), -1)


def _covariance_sums(mean: np.ndarray):
    """Per task: sum of weighted products of centred vectors, for each pair of dimensions."""
    dims = len(mean)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(dims)

        def sent(total: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], ["i", "j", "total"])

        total, bound = np.zeros((dims, dims), dtype=np.int64), 0
        for part, x in _matrices(batches):
            centred = x - mean
            weights = np.asarray(part.column("weight"))
            largest = max(1, int(np.abs(centred).max()) ** 2)
            order = np.argsort(weights, kind="stable")
            at = 0
            while at < len(x):
                heaviest = int(weights[order[min(len(x), at + _ROWS) - 1]])
                rows = order[at : at + max(1, _EXACT // (largest * heaviest))]
                block = centred[rows].astype(np.float64)
                product = ((block * weights[rows, None]).T @ block).astype(np.int64)
                bound += largest * int(weights[rows].sum())
                if bound >= 1 << 62:
                    yield sent(total)
                    total, bound = np.zeros_like(total), largest * int(weights[rows].sum())
                total += product
                at += len(rows)
        yield sent(total)

    return run


def fit(distinct: DataFrame, dims: int) -> tuple[int, list[int], np.ndarray]:
    """Number of fitted vectors, sum of each dimension and covariance of ``distinct`` (x, weight)."""
    spark = distinct.sparkSession

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(dims, dtype=np.int64)
        for part, x in _matrices(batches):
            weights = np.asarray(part.column("weight"))
            n += int(weights.sum())
            total += weights @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, dims)), pa.array([n, *total.tolist()], pa.int64())], ["i", "total"])

    exact = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    found = {r["i"]: int(r["total"]) for r in distinct.mapInArrow(sums, "i bigint, total bigint").groupBy("i").agg(exact).collect()}
    n, total = found.get(-1, 0), [found.get(i, 0) for i in range(dims)]
    if n == 0:
        return 0, total, np.zeros((dims, dims))
    mean = [(2 * s + n) // (2 * n) for s in total]
    pairs = distinct.mapInArrow(_covariance_sums(np.array(mean)), "i bigint, j bigint, total bigint").groupBy("i", "j").agg(exact)
    rest = [s - n * m for s, m in zip(total, mean)]
    covariance = np.zeros((dims, dims))
    for i, j, cell in pairs.toLocalIterator():
        covariance[i, j] = covariance[j, i] = float(Fraction(n * int(cell) - rest[i] * rest[j], n * n))
    return n, total, covariance


def components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors, as columns whose largest entry is positive."""
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:count]
    vectors = vectors[:, order]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return np.maximum(values[order], 0.0), vectors


def _dot(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Exact products of the rows of ``x`` with ``y``, or with the same row where ``y`` is a matrix too."""
    if int(np.abs(x).max(initial=0)) * max(map(abs, y.ravel().tolist()), default=0) * x.shape[1] >= 1 << 63:
        x, y = x.astype(object), y.astype(object)
    return (x * y).sum(axis=1).tolist()


def _projector(n: int, total: list[int], values: np.ndarray, vectors: np.ndarray):
    mean = np.array([s // n for s in total])
    rest = np.array([float(Fraction(s % n, n)) for s in total])
    flat = values <= 1e-12 * max(values.max(initial=0.0), 1e-300)
    scale = np.where(flat, 0.0, 1 / np.sqrt(np.where(flat, 1.0, values)))
    square, sums = sum(s * s for s in total), np.array(total)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches):
            white = ((x - mean) - rest) @ vectors * scale
            deviation = [str(n * n * q - 2 * n * c + square) for q, c in zip(_dot(x, x), _dot(x, sums))]
            yield pa.RecordBatch.from_arrays(
                [part.column("x"), part.column("weight"), pa.array(deviation), pa.array(list(white), pa.list_(pa.float64()))],
                ["x", "weight", "deviation", "white"],
            )

    return run


def whiten(embeddings: DataFrame, count: int = 4, weights: str = "one", id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Rows of ``embeddings`` on their ``count`` strongest uncorrelated components, one row each.

    ``weights`` is "one" to fit each distinct vector once, or "count" to weigh it by its rows.
    Returns the id, component (from 1), n (weight of all fitted vectors), deviation (squared distance
    from the mean times n squared, exact), whitened, explained (share of the variance) and
    identity_error (largest deviation of the fitted vectors' covariance from the identity).

    Vectors that are NULL or empty, or hold NULL, NaN, infinite or huge (2**18 and more) entries are
    left out; repeated rows and rows without an id stay.  Where vectors differ in length, those of the
    most frequent length (the longest on ties) are taken.  A direction without variance is whitened to 0.
    """
    if weights not in ("one", "count"):
        raise ValueError(f"weights must be 'one' or 'count', not {weights!r}")
    id_type = embeddings.schema[id_column].dataType.simpleString()
    rows = (
        embeddings.select(F.col(f"`{id_column}`").alias("vec_id"), F.col(f"`{vector_column}`").alias("vector"))
        .mapInArrow(_on_grid, f"vec_id {id_type}, x binary")
        .where("x is not null")
    )
    weight = F.lit(1).cast("bigint") if weights == "one" else F.count(F.lit(1))
    distinct = checkpointed(rows.groupBy("x").agg(weight.alias("weight"), F.count(F.lit(1)).alias("copies")))
    lengths = distinct.groupBy((F.length("x") / 8).cast("int").alias("dims")).agg(F.sum("copies").alias("copies"))
    first = lengths.orderBy(F.desc("copies"), F.desc("dims")).first()
    dims = first["dims"] if first else 1
    distinct = distinct.where(F.length("x") == 8 * dims)
    n, total, covariance = fit(distinct, dims)
    values, vectors = components(covariance, min(count, dims))
    white = checkpointed(
        distinct.select("x", "weight").mapInArrow(
            _projector(max(n, 1), total, values, vectors), "x binary, weight bigint, deviation string, white array<double>"
        )
    )
    shares = values / (np.trace(covariance) or 1.0)
    return (
        rows.join(white, "x")
        .select(F.col("vec_id").alias(id_column), "deviation", F.posexplode("white").alias("at", "whitened"))
        .select(
            id_column,
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("bigint").alias("n"),
            F.col("deviation").cast("decimal(38,0)").alias("deviation"),
            "whitened",
            F.element_at(F.array(*[F.lit(float(s)) for s in shares]), F.col("at") + 1).alias("explained"),
            F.lit(identity_error(white, len(values))).alias("identity_error"),
        )
    )


def identity_error(white: DataFrame, count: int) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity."""
    weight = F.col("weight")
    cells = [F.col("white")[i] for i in range(count)]
    means = white.agg(F.sum(weight).alias("n"), *[(F.sum(c * weight) / F.sum(weight)).alias(f"m{i}") for i, c in enumerate(cells)]).first()
    if not means["n"]:
        return 0.0
    centred = [c - F.lit(means[f"m{i}"]) for i, c in enumerate(cells)]
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    found = white.agg(*[(F.sum(centred[i] * centred[j] * weight) / means["n"]).alias(f"p{i}_{j}") for i, j in pairs]).first()
    return max(abs(found[f"p{i}_{j}"] - (i == j)) for i, j in pairs)
