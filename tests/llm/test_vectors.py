"""Links against comparing all pairs."""

from __future__ import annotations

import numpy as np

from launchbay.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, links long"


def clusters(rng, size=64):
    """Vectors around common centres, many of them near a cosine of 0.98."""
    found = []
    for _ in range(60):
        centre = rng.normal(size=size)
        for _ in range(12):
            noise = rng.normal(size=size) * np.linalg.norm(centre) / np.sqrt(size)
            found.append((centre + rng.uniform(0.05, 0.13) * noise).astype(np.float32))
    return found


def all_pairs(rows):
    keep = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    unit = np.array([np.array(r[1], float) / np.linalg.norm(np.array(r[1], float)) for r in keep])
    label = np.array([r[2] for r in keep])
    return keep, (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :]) & ~np.eye(len(keep), dtype=bool)


def test_links_and_components(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(1000 - i, [float(x) for x in v], i % 2, "clash", 1) for i, v in enumerate(clusters(rng))]
    rows += [((1 << 60) + i, rows[5][1], rows[5][2], None, None) for i in range(30)] + [(3000, rows[5][1], None, "", 0)]
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64]
    rows += [(4000 + i, v, 1, "", 0) for i, v in enumerate(odd)]
    keep, linked = all_pairs(rows)
    for block in (512, 16):
        monkeypatch.setattr(vectors, "BLOCK", block)
        got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert len(got) == len(rows)
        assert all(r.n_links == 0 and r.component_id == i and r.kept for i, r in got.items() if i in (3000, *range(4000, 4006)))
        want = dict(zip([r[0] for r in keep], linked.sum(axis=1)))
        assert all(got[i].n_links <= n for i, n in want.items())
        assert sum(got[i].n_links for i in want) >= 0.97 * linked.sum()
        component = [got[r[0]].component_id for r in keep]
        assert np.mean([component[a] == component[b] for a, b in zip(*np.nonzero(linked))]) >= 0.99
        assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_ids_may_be_null_and_large(spark):
    vector = [1.0, 2.0, 3.0]
    rows = [(None, [3.0, -1.0, 2.0], 1), ((1 << 60) + 1, vector, 1), ((1 << 60) + 3, vector, 1)]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 0, None, True), ((1 << 60) + 1, 1, (1 << 60) + 1, True), ((1 << 60) + 3, 1, (1 << 60) + 1, False)], key=str)


def test_empty_table(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], SCHEMA)).isEmpty()
