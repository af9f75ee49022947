"""Whitening and clustering of vectors against direct solutions, with odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from coolant.llm import clustering, whitening

SCHEMA = "vec_id long, steps array<long>, component string, n string, cluster string, distance string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [int(x) for x in v], "x", None, "y", None) for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Far from the origin, one direction without spread, a third of all rows equal."""
    rng = np.random.default_rng(5)
    made = np.floor(rng.normal(size=(300, 6)) * [1, 9, 9, 40, 200, 0]).astype(int) + 1_000_000
    made[::3] = made[0]
    return made


def test_whitening_matches_a_direct_solution(spark, vectors):
    n = len(vectors)
    rows = [*enumerate(vectors), (-1, None), (-2, []), (-3, [1, 2])]
    got = whitening.whiten(table(spark, rows).repartition(7), "steps").toPandas()
    assert len(got) == n * 6 and set(got["n"]) == {n} and got["vec_id"].min() == 0
    deviation = ((n * vectors - vectors.sum(0)) ** 2).sum(1)
    assert (got[got["component"] == 1].set_index("vec_id")["deviation"].sort_index() == deviation).all()

    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (vectors - vectors.mean(0)) @ axes[:, :5] / np.sqrt(values[:5])
    want *= np.sign((want * white[:, :5]).sum(0))
    assert np.allclose(white[:, :5], want, atol=1e-9) and (white[:, 5] == 0).all()
    explained = got.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(explained, np.maximum(values, 0) / values.sum(), atol=1e-12)


def test_spectra_of_parts_merge_to_that_of_the_whole(vectors):
    parts = [whitening.add_rows(vectors[a:b]) for a, b in ((0, 1), (1, 4), (4, 120), (120, 300))]
    merged = parts[0]
    for part in parts[1:]:
        merged = whitening.merge(merged, part)
    scatter = np.cov(vectors.T, bias=True) * len(vectors)
    assert merged.count == 300 and merged.sums == tuple(vectors.sum(0))
    assert np.allclose(merged.vectors * merged.values @ merged.vectors.T, scatter, rtol=1e-9, atol=1e-6)
    assert np.allclose(merged.vectors.T @ merged.vectors, np.eye(6), atol=1e-9)


def test_whitening_of_few_or_no_vectors(spark):
    assert whitening.whiten(table(spark, []), "steps").collect() == []
    one = whitening.whiten(table(spark, [(7, [3, 4])]), "steps").collect()
    assert [(r.vec_id, r.component, r.deviation, r.whitened, r.explained) for r in one] == [(7, 1, 0, 0, 0), (7, 2, 0, 0, 0)]


def plain_clusters(x, centroids, rounds):
    nearest = lambda: np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)
    for _ in range(rounds):
        own = nearest().argmin(1)
        for k in range(len(centroids)):
            if (own == k).any():
                centroids[k] = x[own == k].sum(0) // (own == k).sum()
    return nearest().argmin(1), nearest().min(1), centroids


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_equal_plain_rounds(spark, rounds):
    rng = np.random.default_rng(6)
    x = rng.integers(-9, 9, (400, 3))  # few values, so many ties and repeated vectors
    start = np.concatenate([x[:4], x[:1], [[900, 900, 900]]])  # one centroid twice, one that stays empty
    rows = [*enumerate(x), (-1, None), (-2, [1, 2])]
    got = clustering.cluster(table(spark, rows).repartition(5), start.tolist(), rounds, vector_col="steps").toPandas().set_index("vec_id").sort_index()
    own, distance, centroids = plain_clusters(x, start.copy(), rounds)
    assert got.index.tolist() == list(range(400))
    assert (got["cluster"] == own).all() and (got["distance"] == distance).all() and set(got["inertia"]) == {distance.sum()}
    for k, part in got.groupby("cluster"):
        assert set(part["cluster_inertia"]) == {distance[own == k].sum()}
        assert set(part["centroid_sha256"]) == {hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()}


def test_only_vectors_with_a_used_up_gap_are_scanned_again():
    block = clustering.Block(np.array([[0], [1], [9], [10]], np.int32), 2)
    block.assign(np.array([[0], [10]]), [0.0, 0.0])
    assert [len(h) for h in block.heaps] == [2, 2]
    assert not block.assign(np.array([[0], [11]]), [1.0, 1.0]).any() and block.cluster.tolist() == [0, 0, 1, 1]
    changes = block.assign(np.array([[5], [30]]), [30.0, 30.0])
    assert block.cluster.tolist() == [0] * 4 and changes.tolist() == [[2, 19], [-2, -19]]


def test_clustering_without_vectors_or_centroids(spark):
    assert clustering.cluster(table(spark, []), [[1, 2]], 3, vector_col="steps").collect() == []
    assert clustering.cluster(table(spark, [(1, [1, 2])]), [], 3, vector_col="steps").collect() == []
