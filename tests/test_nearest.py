"""Nearest vectors against a comparison of every pair."""

import numpy as np
import pytest

from roomreel.jobs import embedding_neighbours

SCHEMA = "vec_id bigint, embedding array<double>"


def _share_right(rows, vectors, k):
    """Checks ids, ranks and similarities of ``rows``; the share that are among the true nearest."""
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    place = {i: n for n, i in enumerate(ids.tolist())}
    similar = x @ x.T
    np.fill_diagonal(similar, -2)
    lists = {}
    for r in sorted(rows, key=lambda r: (r.vec_id, r.rank)):
        lists.setdefault(r.vec_id, []).append(r)
    assert set(lists) == set(ids.tolist()) or len(ids) == 1
    right = 0
    for i, found in lists.items():
        assert [r.rank for r in found] == list(range(1, min(k, len(ids) - 1) + 1))
        assert len({r.neighbour_id for r in found} - {i}) == len(found)
        row = similar[place[i]]
        for before, r in zip([None, *found], found):
            true = row[place[r.neighbour_id]]
            assert abs(r.similarity - true) < 1e-4 and (before is None or r.similarity <= before.similarity)
            right += (row > true + 1e-4).sum() < k
    return right / max(len(rows), 1)


def test_job_finds_most_true_neighbours(spark, data_root):
    folder = f"{data_root}/sf0.1"
    table = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()
    vectors = {r.vec_id: r.embedding for r in table if r.embedding and None not in r.embedding
               and np.isfinite(r.embedding).all() and any(r.embedding)}
    assert _share_right(embedding_neighbours(spark, folder).collect(), vectors, 10) >= 0.9
