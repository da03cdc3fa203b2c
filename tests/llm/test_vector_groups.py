"""Embedding groups against a comparison of all pairs, on made-up vectors."""

import numpy as np
import pytest

from quayside.llm import vector_groups as vg

SCHEMA = "vec_id long, label int, embedding array<float>, row string"


def brute_force(rows, least=0.93):
    """(id, links, smallest id reachable) by comparing every pair of one label."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x = np.array([r[2] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = ids.copy()
    while True:
        least_of = np.minimum(group, np.where(linked, group, ids.max() + 1).min(axis=1))
        if (least_of == group).all():
            return {i: (int(n), int(g)) for i, n, g in zip(ids, linked.sum(axis=1), group)}
        group = least_of


def made_up(dense=600, seed=0):
    """Random vectors, chains of similar ones, and one dense group in a label."""
    rng = np.random.default_rng(seed)
    rows = [rng.normal(size=32) for _ in range(1500)]
    for i in range(0, 600, 3):
        rows.append(rows[i] + 0.05 * rng.normal(size=32) * np.linalg.norm(rows[i]))
        rows.append(rows[-1] + 0.05 * rng.normal(size=32) * np.linalg.norm(rows[i]))
    middle = rng.normal(size=32)
    middle /= np.linalg.norm(middle)
    rows += [middle + rng.uniform(0.005, 0.05) * rng.normal(size=32) for _ in range(dense)]
    return [(i, int(i % 2), (v * 3).tolist(), "x") for i, v in enumerate(rows)]


def found(spark, rows):
    out = vg.vector_groups(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in out)
    return {r.vec_id: (r.n_links, r.component_id) for r in out}


@pytest.mark.parametrize("tile_rows", [vg.TILE_ROWS, 150])
def test_one_list_equals_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vg, "TILE_ROWS", tile_rows)
    rows = made_up()
    assert found(spark, rows) == brute_force(rows)


def test_many_lists_find_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(vg, "LIST_ROWS", 100)
    monkeypatch.setattr(vg, "TILE_ROWS", 200)
    rows = made_up()
    got, wanted = found(spark, rows), brute_force(rows)
    assert all(got[i][0] <= wanted[i][0] for i in wanted)  # no link below the threshold
    assert sum(n for n, _ in got.values()) >= 0.97 * sum(n for n, _ in wanted.values())
    assert np.mean([got[i] == wanted[i] for i in wanted]) > 0.9


def test_dense_group_has_a_core():
    rows = np.array([r[2] for r in made_up()])
    index = vg.fit_index(rows, len(rows) * 40, 0.93)
    nearest = (rows / np.linalg.norm(rows, axis=1, keepdims=True)) @ index.centres.T
    assert (nearest.max(axis=1) >= index.within(0.5)).sum() > 200


def test_odd_rows(spark):
    nan, v = float("nan"), [1.0, 2.0, 3.0]
    rows = [(1, 1, v, ""), (2, 1, v, ""), (2, 1, v, ""), (3, None, v, ""), (4, 1, None, ""), (5, 1, [0.0] * 3, ""), (6, 1, [nan, 2.0, 3.0], ""),
            (7, 1, [None, 2.0, 3.0], ""), (None, 1, v, ""), (9, 2, v, ""), (10, 1, [], ""), (11, 1, [1.0], ""), (12, 1, [1e-30, 2e-30, 3e-30], "")]
    out = vg.vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in out if r.n_links} == {1: (3, 1), 2: (3, 1), 12: (3, 1)}
    assert vg.vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
