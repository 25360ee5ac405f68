"""Whitening of embeddings: their strongest directions, scaled to unit variance.

The covariance matrix ``V`` is never formed.  Each pass over the vectors gives ``V Q`` for a
block ``Q`` of directions, and all that leaves a task are its sums.  A few single-vector passes
bound the spectrum of ``V`` from below.  Then cycles repeat until the wanted directions are
certified:

1. a Chebyshev polynomial of ``V``, one pass for each degree, damps the part of the spectrum
   below the block and lifts the rest;
2. QR makes the block orthonormal, and Rayleigh-Ritz turns it to the best directions in it;
3. the residuals ``V q - e q``, from a pass over the data, tell how far those are from eigenvectors.

Vectors are centred before any multiplication, in whole numbers: ``n x - S`` is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.session import ensure_checkpoint_dir

COMPONENTS = 16
SCALE = 64
SHIFT = 1_000_000
DEGREE = 8
BOUND_STEPS = 8
CERTIFIED = 1e-14
NO_VARIANCE = 1e-13
_CHUNK = 4096


@dataclass
class Vectors:
    """The fit list, packed for repeated passes, and its exact centre ``sums / n``."""

    packed: DataFrame
    n: int
    sums: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n x - sums``, exactly.  Taking off the rounded mean first keeps products small."""
        near = self.sums // self.n
        return self.n * (x - near) - (self.sums - self.n * near)


@dataclass
class Whitening:
    """Unit eigenvectors of the covariance in the columns of ``axes``, by falling ``variance``."""

    vectors: Vectors
    axes: np.ndarray
    variance: np.ndarray
    total_variance: float
    identity_error: float
    passes: int


def whole_numbers(embedding: str | Column) -> Column:
    """Each component ``c`` as the long ``floor(64 c) + 1000000``; null unless all are finite."""
    usable = F.col(embedding) if isinstance(embedding, str) else embedding
    bad = F.exists(usable, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(usable, lambda c: F.floor(SCALE * c.cast("double")) + SHIFT))


def usable_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``x``, in whole numbers, of the rows that can be used.

    Left out are null and empty vectors, those with null or non-finite components, and those
    whose length isn't the most common one (the longer, of equally common ones).
    """
    rows = embeddings.select(F.col(id_column).alias("id"), whole_numbers(vector_column).alias("x")).where(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("length")).count()
    usual = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return rows.where(F.size("x") == (usual or 0))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _CHUNK):
            x = _matrix(batch.column(0).slice(at, _CHUNK))
            row = {"n": len(x), "sums": x.sum(axis=0).tolist(), "data": x.tobytes()}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("n", pa.int64()), ("sums", pa.list_(pa.int64())), ("data", pa.binary())]))


def fit_list(rows: DataFrame) -> Vectors:
    """Each distinct vector ``x`` of the rows once."""
    ensure_checkpoint_dir(rows.sparkSession)
    packed = rows.select("x").distinct().mapInArrow(_pack, "n long, sums array<long>, data binary").checkpoint()
    n = packed.agg(F.sum("n")).first()[0] or 0
    sums = packed.select(F.posexplode("sums").alias("at", "s")).groupBy("at").agg(F.sum("s").alias("s")).orderBy("at").collect()
    return Vectors(packed, n, np.array([r.s for r in sums], np.int64))


def _product(vectors: Vectors) -> Callable[[np.ndarray], np.ndarray]:
    """The function that gives ``V q`` in one pass.  The driver receives one number per cell."""
    packed, n, shape = vectors.packed.select("data"), vectors.n, len(vectors.sums)

    def times(q: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(q)
            for batch in batches:
                for data in batch.column(0):
                    c = vectors_of(np.frombuffer(data.as_buffer(), np.int64).reshape(-1, shape)) / n
                    total += c.T @ (c @ q)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

        cells = packed.mapInArrow(multiply, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
        out = np.zeros(q.size)
        out[cells["cell"]] = cells["value"]
        return out.reshape(q.shape) / n

    vectors_of = Vectors(None, n, vectors.sums).centred
    return times


def _total_variance(vectors: Vectors) -> float:
    centred, n, shape = Vectors(None, vectors.n, vectors.sums).centred, vectors.n, len(vectors.sums)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [float(((centred(np.frombuffer(d.as_buffer(), np.int64).reshape(-1, shape)) / n) ** 2).sum()) for d in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.float64())], ["value"])

    return vectors.packed.select("data").mapInArrow(squares, "value double").agg(F.sum("value")).first()[0] / n


def _lowest(times: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator) -> float:
    """A lower bound of the spectrum, by a few Lanczos steps from a random vector."""
    q = rng.normal(size=(size, 1))
    basis, diagonal, beside = q / np.linalg.norm(q), [], []
    for _ in range(min(BOUND_STEPS, size)):
        new = times(basis[:, -1:])
        diagonal.append(float(basis[:, -1] @ new[:, 0]))
        for _ in range(2):
            new = new - basis @ (basis.T @ new)
        beside.append(float(np.linalg.norm(new)))
        if beside[-1] <= NO_VARIANCE * diagonal[0]:
            break
        basis = np.hstack([basis, new / beside[-1]])
    small = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, float(np.linalg.eigvalsh(small)[0]) - beside[-1])


def _filter(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """Apply the Chebyshev polynomial that is small between ``low`` and ``high`` and one at ``top``."""
    middle, half = (low + high) / 2, max((high - low) / 2, 1e-6 * top)
    first = scale = half / (top - middle)
    before, now = q, (times(q) - middle * q) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (times(now) - middle * now) - scale * following * before
        scale = following
    return now


def fit_whitening(rows: DataFrame, components: int = COMPONENTS, seed: int = 5) -> Whitening:
    """Find the ``components`` strongest directions of the distinct vectors ``x`` of the rows.

    There are fewer where the vectors have fewer dimensions or vary in fewer directions, and
    none for an empty table or if all vectors are equal.
    """
    vectors = fit_list(rows)
    size = len(vectors.sums)
    none = Whitening(vectors, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0, 0)
    total = _total_variance(vectors) if vectors.n > 1 else 0.0
    if not total:
        return none
    product, passes = _product(vectors), 0

    def times(q: np.ndarray) -> np.ndarray:
        nonlocal passes
        passes += 1
        return product(q)

    rng = np.random.default_rng(seed)
    width = min(size, 3 * components)
    low = _lowest(times, size, rng) if width < size else 0.0
    q, error = np.linalg.qr(rng.normal(size=(size, width)))[0], np.inf
    while True:
        image = times(q)
        ritz, turn = np.linalg.eigh(q.T @ image)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        before, error = error, float(np.abs((image - q * ritz)[:, :components]).max() / ritz[0])
        # near the limit of double precision the error stops falling
        if error <= CERTIFIED or (error <= 1e4 * CERTIFIED and error > before / 2):
            break
        q = np.linalg.qr(_filter(times, q, min(low, ritz[-1]), ritz[-1], ritz[0]))[0]
    kept = min(components, int((ritz > NO_VARIANCE * ritz[0]).sum()))
    axes, variance = q[:, :kept], ritz[:kept]
    scaled = axes / np.sqrt(variance)
    covariance = scaled.T @ times(scaled)
    return Whitening(vectors, axes, variance, total, float(np.abs(covariance - np.eye(kept)).max()), passes)


def whiten(rows: DataFrame, fit: Whitening) -> DataFrame:
    """Every row's value on every component: ``id``, ``component`` (from 1), ``whitened``,
    and ``deviation``, the exact sum of squares of ``n x - S`` (null if it exceeds a long).

    Rows that repeat, and null ids, give rows of their own.
    """
    centred, n = Vectors(None, fit.vectors.n, fit.vectors.sums).centred, fit.vectors.n
    scaled = fit.axes / np.sqrt(fit.variance)
    kept = scaled.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not kept:
                continue
            c = centred(_matrix(batch.column(1)))
            fits = (c.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.repeat((c * c).sum(axis=1), kept), pa.int64(), mask=np.repeat(~fits, kept))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(c)), kept)))
            component = np.tile(np.arange(1, kept + 1, dtype=np.int32), len(c))
            yield pa.RecordBatch.from_arrays([ids, pa.array(component), deviation, pa.array((c / n @ scaled).ravel())], ["id", "component", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "x").mapInArrow(project, f"id {kind}, component int, deviation long, whitened double")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding on the strongest directions of all, with how much each explains."""
    rows = usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    fit = fit_whitening(rows)
    shares = [float(v) for v in fit.variance / (fit.total_variance or 1.0)]
    explained = F.element_at(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("component"))
    return whiten(rows, fit).select(
        F.col("id").alias("vec_id"), "component", F.lit(fit.vectors.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )
