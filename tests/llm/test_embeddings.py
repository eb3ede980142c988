"""Embedding near-duplicates against all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from thermocell.llm import embeddings


def test_links_are_those_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(32)
    rows = [rng.standard_normal(32) for _ in range(100)]
    rows += [centre + 0.2 * rng.standard_normal(32) for _ in range(60)]
    rows += [rows[0], rows[0], 2 * rows[1]]
    units = np.array([r / np.linalg.norm(r) for r in rows])
    near = units @ units.T >= 0.9
    low = np.arange(len(rows))
    for _ in rows:
        low = np.where(near, low, len(rows)).min(axis=1)
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, []]
    frame = spark.createDataFrame(
        list(enumerate([r.tolist() for r in rows] + odd)), "vec_id long, embedding array<double>"
    )
    monkeypatch.setattr(embeddings, "BLOCK", 20)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(frame).collect()}
    links = near.sum(axis=1) - 1
    want = {i: (links[i], low[i], low[i] == i) for i in range(len(rows))}
    assert got == want | {i: (0, i, True) for i in range(len(rows), len(rows) + len(odd))}


@pytest.mark.parametrize("vectors", [50_000, 10_000_000])
def test_near_pairs_share_a_cap_in_tables_of_any_size(vectors):
    rng = np.random.default_rng(4)
    one, other = rng.standard_normal((2, 1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other *= (1 - 0.9**2) ** 0.5 / np.linalg.norm(other, axis=1, keepdims=True)
    shape = embeddings.cap_shape(64, vectors, 0.9)
    missed = np.ones(1000, dtype=bool)
    for number in range(embeddings.CODES):
        code = embeddings.CapCode(number, 64, *shape)
        pairs = zip(code.caps(one), code.caps(0.9 * one + other), strict=True)
        missed &= [not len(np.intersect1d(a, b)) for a, b in pairs]
    assert missed.mean() <= 0.003
