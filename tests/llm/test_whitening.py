"""Whitening against the same calculation in numpy.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from cohortlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, row int"


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 7).astype("float32")
    odd = [None, [None] * 6, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6, [1.0, 2.0], []]
    rows = [(i // 2, v.tolist(), 0) for i, v in enumerate(vectors)] + [(None, vectors[0].tolist(), 0)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    fixed = whitening.fixed_point(spark.createDataFrame(rows, SCHEMA).repartition(5), "embedding", 64, 1_000_000)
    out, found, error = whitening.whiten(fixed, 4)

    x = np.floor(64 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(int) + 1_000_000
    n = len(x)
    exact = n * x - x.sum(0)
    e, axes = np.linalg.eigh(np.cov(exact / n, rowvar=False, bias=True))
    want = (exact / n) @ axes[:, ::-1][:, :4] / np.sqrt(e[::-1][:4])
    got = out.collect()
    order = np.argsort([int(r["deviation"]) for r in got])
    values, right = np.array([r["values"] for r in got])[order], np.argsort((exact**2).sum(1))
    assert [int(got[i]["deviation"]) for i in order] == (exact**2).sum(1)[right].tolist()
    want = want[right] * np.sign((values * want[right]).sum(0))
    assert found.n == n and error < 1e-9
    assert np.abs(values - want).max() < 1e-9
    assert np.allclose(found.explained, e[::-1][:4] / e.sum())


def test_components_without_variance_are_null(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0], 0) for i in range(5)]
    out, _, error = whitening.whiten(whitening.fixed_point(spark.createDataFrame(rows, SCHEMA), "embedding", 64))
    assert error < 1e-9
    for r in out.collect():
        assert r["values"][0] is not None and r["values"][1:] == [None, None]


def test_no_vectors(spark):
    none = whitening.fixed_point(spark.createDataFrame([(1, None, 0)], SCHEMA), "embedding", 64)
    out, found, error = whitening.whiten(none)
    assert out.count() == 0 and found is None and error == 0
