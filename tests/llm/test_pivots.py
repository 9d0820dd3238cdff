"""The pivot-permutation index against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from churnscope.llm import pivots
from tests.llm.test_simhash import plain_components


def brute_force(rows):
    usable = {}
    for i, label, vector in rows:
        if label is None or not vector or None in vector:
            continue
        v = np.array(vector, np.float32).astype(float)
        if np.isfinite(v).all() and v.any():
            usable[i] = (label, v / np.linalg.norm(v))
    ids = list(usable)
    return [
        (a, b)
        for n, a in enumerate(ids)
        for b in ids[:n]
        if usable[a][0] == usable[b][0] and len(usable[a][1]) == len(usable[b][1]) and usable[a][1] @ usable[b][1] >= 0.93
    ]


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    rows = []
    for i in range(400):
        base = draw.normal(size=32)
        for _ in range(draw.integers(1, 4)):
            rows.append((len(rows), i % 3, (base + draw.normal(scale=0.2, size=32)).tolist()))
    common = draw.normal(size=32)
    rows += [(len(rows) + i, 1, (common + draw.normal(scale=0.1, size=32)).tolist()) for i in range(150)]
    rows += [(len(rows) + i, 2, [0.5] * 32) for i in range(60)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 32, [nan] * 32, [inf] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0], [3e38, 3e38]]
    rows += [(len(rows) + i, 0, v) for i, v in enumerate(odd)]
    return [*rows, (9000, None, [0.5] * 32)]


@pytest.mark.parametrize("list_rows", [20, 2000])
def test_links_match_all_pairs(spark, monkeypatch, vectors, list_rows):
    monkeypatch.setattr(pivots, "LIST_ROWS", list_rows)
    table = spark.createDataFrame(vectors, "vec_id long, label int, embedding array<float>")
    found = {r["vec_id"]: r for r in pivots.near_vectors(table).collect()}
    assert sorted(found) == sorted(i for i, *_ in vectors)
    pairs = brute_force(vectors)
    wanted = dict.fromkeys(found, 0)
    for pair in pairs:
        for i in pair:
            wanted[i] += 1
    links = {i: r["n_links"] for i, r in found.items()}
    assert all(links[i] <= wanted[i] for i in found)
    assert sum(links.values()) >= 0.99 * sum(wanted.values())
    if links == wanted:
        assert {i: r["component_id"] for i, r in found.items()} == plain_components(found, pairs)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_recall_near_the_threshold(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = draw.normal(size=x.shape)
    side -= (side * x).sum(axis=1, keepdims=True) * x
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    y = 0.932 * x + np.sqrt(1 - 0.932**2) * side
    table = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(np.concatenate([x, y]))], "vec_id long, label int, embedding array<double>")
    assert pivots.near_vectors(table).where("n_links = 1").count() >= 0.98 * 3000


def test_empty_table_and_missing_ids(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert pivots.near_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = pivots.near_vectors(spark.createDataFrame([(None, 1, [1.0]), (2, 1, [1.0])], schema)).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in rows} == {(None, 0, None), (2, 0, 2)}
