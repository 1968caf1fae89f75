"""Components of sparse rows against the eigenvectors of the whole covariance matrix."""

import numpy as np

from petrel.operators.sparse_components import fit_sparse_components, sparse_scores
from petrel.plans.reduction import TERM_WIDTH, post_term_components

SCHEMA = "id long, indices array<int>, values array<double>"


def dense(rows, width):
    out = np.zeros((len(rows), width))
    for i, (_, indices, values) in enumerate(rows):
        out[i, indices] = values
    return out


def test_random_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, sorted(rng.choice(100, size, replace=False).tolist()), rng.poisson(3, size).astype(float).tolist())
            for i, size in enumerate(rng.integers(0, 20, 300).tolist())]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = fit_sparse_components(table, 100, tolerance=1e-9)
    x = dense(rows, 100)
    variances, vectors = np.linalg.eigh(np.cov(x.T))
    want = vectors[:, ::-1][:, :2]
    want = want * np.sign(want[np.abs(want).argmax(axis=0), [0, 1]])
    assert np.allclose(got.loadings, want, atol=1e-5)
    assert np.allclose(got.shares, variances[::-1][:2] / variances.sum())
    scores = {r.id: (r.score1, r.score2) for r in sparse_scores(table, got).collect()}
    assert np.allclose([scores[i] for i in range(len(rows))], x @ want, atol=1e-3)


def test_few_or_equal_rows(spark):
    for rows in ([], [(1, [0], [1.0])], [(1, [0, 3], [1.0, 2.0])] * 4):
        table = spark.createDataFrame(rows, SCHEMA)
        found = fit_sparse_components(table, 5)
        assert not found.loadings.any() and sparse_scores(table, found).count() == len(rows)
    # One direction only: the second component has no variance.
    found = fit_sparse_components(spark.createDataFrame([(1, [2], [1.0]), (2, [2], [3.0])], SCHEMA), 5)
    assert np.allclose(found.loadings[:, 0], [0, 0, 1, 0, 0]) and np.allclose(found.shares, [1, 0])


def test_posts(spark, tiny_dir, scratch):
    scores = {}
    for r in post_term_components(spark, tiny_dir, scratch).collect():
        scores.setdefault(r.post_id, []).append((r.score1, r.score2))
    rows = [tuple(r) for r in spark.read.parquet(f"{scratch}/terms").collect()]
    used = sorted({i for _, indices, _ in rows for i in indices})
    assert used[-1] < TERM_WIDTH
    x = dense([(k, np.searchsorted(used, i), v) for k, i, v in rows], len(used))
    vectors = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)[2][:2].T
    exact = x @ (vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), [0, 1]]))
    for (post, _, _), want in zip(rows, exact):
        assert min(np.abs(np.subtract(s, want)).max() for s in scores[post]) < 0.01 * exact.std(axis=0).min()
