"""Whitening against a full eigendecomposition in numpy."""

import math

import numpy as np
import pytest

from txnflow.llm.whitening import fit_whitening, usable_vectors, whiten, whitened_embeddings


def expected(vectors):
    """vectors: usable ones.  Returns the distinct list, its covariance's eigenpairs, and the sums."""
    x = np.array([[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in vectors], np.int64)
    fit = np.unique(x, axis=0)
    centred = (fit - fit.mean(axis=0))
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    return x, len(fit), fit.sum(axis=0), values[::-1], axes[:, ::-1]


def check(got, ids, vectors, components=16):
    x, n, sums, values, axes = expected(vectors)
    by_row = {(r.vec_id, r.component): r for r in got}
    k = min(components, len(values))
    assert len(by_row) == len(got) == k * len(ids)
    for j in range(k):
        ours = np.array([by_row[i, j + 1].whitened for i in ids])
        theirs = (x - sums / n) @ axes[:, j] / np.sqrt(values[j])
        sign = np.sign(ours @ theirs)
        assert np.abs(sign * ours - theirs).max() < 1e-7
        assert by_row[ids[0], j + 1].explained == pytest.approx(values[j] / values.sum(), rel=1e-9)
    for i, row in zip(ids, x):
        assert by_row[i, 1].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums))
    assert got[0].n == n and got[0].identity_error < 1e-8


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_embeddings_table(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()}
    usable = {i: v for i, v in rows.items() if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    assert len(usable) > 100
    check(whitened_embeddings(spark, base).collect(), list(usable), list(usable.values()))


def test_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(1)
    good = [[float(c) for c in v] for v in rng.normal(size=(40, 5)) * [9, 5, 3, 2, 1]]
    bad = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0]]
    rows = [(i, v, "clash") for i, v in enumerate(good + bad + good[:3] + [good[0]] * 20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    usable = [(i, v) for i, v, _ in rows if not any(v is b for b in bad)]
    check(whitened_embeddings(spark, str(tmp_path)).collect(), [i for i, _ in usable], [v for _, v in usable])


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 4])
def test_no_variance_gives_no_components(spark, rows):
    table = usable_vectors(spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<float>"))
    assert whiten(table, fit_whitening(table)).collect() == []


def test_vectors_in_a_plane_have_two_components(spark):
    rng = np.random.default_rng(2)
    plane = np.zeros((60, 70))
    plane[:, [3, 50]] = rng.integers(-50, 50, (60, 2))
    table = usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(plane)], "vec_id long, embedding array<float>"))
    fit = fit_whitening(table)
    assert len(fit.variance) == 2 and fit.identity_error < 1e-9
    assert fit.variance.sum() == pytest.approx(fit.total_variance)
