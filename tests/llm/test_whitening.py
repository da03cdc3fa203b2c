"""Whitening against numpy's eigenvectors of the covariance, on small made-up vectors."""

import numpy as np
import pytest

from quayside.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, n string"


def expected(vectors, components=8):
    x = np.floor(np.array(vectors) * 1024) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    top = np.argsort(-values)[:components]
    return centred @ axes[:, top] / np.sqrt(values[top]), values[top] / values.sum(), x


def test_equals_eigenvectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 12)) @ np.diag(np.geomspace(1, 1e-2, 12)) @ rng.normal(size=(12, 12)) + 5
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    white, share, x = expected(vectors)
    rows = sorted(whiten(df, "vec_id", "embedding").collect(), key=lambda r: (r.vec_id, r.component))
    assert len(rows) == 300 * 8
    found = np.array([r.whitened for r in rows]).reshape(300, 8)
    signs = np.sign((found * white).sum(axis=0))
    assert np.abs(found - white * signs).max() < 1e-9
    assert np.abs(np.array([r.explained for r in rows[:8]]) - share).max() < 1e-12
    assert max(r.identity_error for r in rows) < 1e-10
    whole = x.astype(int).astype(object)
    assert [int(r.deviation) for r in rows[::8]] == list(((whole * 300 - whole.sum(axis=0)) ** 2).sum(axis=1))


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, [0.0, 0.0, 1.0], ""), (1, [1.0, 0.0, 1.0], ""), (None, [0.0, 1.0, 1.0], ""), (4, [1.0, 1.0, 1.0], ""),
           (5, None, ""), (6, [], ""), (7, [nan, 1.0, 1.0], ""), (8, [None, 1.0, 1.0], ""), (9, [inf, 0.0, 0.0], ""), (10, [1.0], "")]
    rows = whiten(spark.createDataFrame(odd, SCHEMA), "vec_id", "embedding").collect()
    assert sorted((r.vec_id or 0, r.component) for r in rows) == sorted([(i, c) for i in (1, 1, 0, 4) for c in (1, 2)])
    assert {r.n for r in rows} == {4} and {round(r.explained, 9) for r in rows} == {0.5}


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None]])
def test_nothing_varies(spark, vectors):
    found = whiten(spark.createDataFrame([(1, v, "") for v in vectors], SCHEMA), "vec_id", "embedding")
    assert found.count() == 0 and dict(found.dtypes)["vec_id"] == "bigint"
