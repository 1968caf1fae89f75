"""Principal components of wide sparse rows, such as term counts in hundreds of thousands of buckets.

The covariance matrix would have as many rows and columns as there are buckets, so it is never built.
Spark multiplies it with a few vectors at a time, in one pass over the rows, and the driver looks for
the leading components among all vectors seen so far (a block Krylov method). The driver holds some
tens of vectors of the given width, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrel.operators.pca import Components


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, index and value of every entry of a batch's ``indices`` and ``values`` columns."""
    indices, values = batch.column("indices"), batch.column("values")
    row = np.repeat(np.arange(batch.num_rows), indices.value_lengths().to_numpy(zero_copy_only=False))
    return row, indices.flatten().to_numpy(), values.flatten().to_numpy()


def _projections(batch: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
    """Dot products of every row with every column of ``vectors``."""
    row, index, value = _entries(batch)
    return np.stack([np.bincount(row, value * v[index], batch.num_rows) for v in vectors.T], axis=1)


def _weighted_sum(rows: DataFrame, width: int, vectors: np.ndarray | None, columns: int) -> np.ndarray:
    """Sum over all rows x of x times its projections; without ``vectors``, the plain sum of rows."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((columns, width))
        for batch in batches:
            row, index, value = _entries(batch)
            weights = np.ones((batch.num_rows, 1)) if vectors is None else _projections(batch, vectors)
            for c in range(columns):
                total[c] += np.bincount(index, value * weights[row, c], width)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in total)],
                                         ["bucket", *(f"s{c}" for c in range(columns))])

    names = [f"s{c}" for c in range(columns)]
    sums = rows.select("indices", "values").mapInArrow(
        part, ", ".join(["bucket bigint", *(f"{s} double" for s in names)])).groupBy("bucket").agg(
        *(F.sum(s).alias(s) for s in names)).toArrow()
    out = np.zeros((width, columns))
    out[sums["bucket"].to_numpy()] = np.stack([sums[s].to_numpy() for s in names], axis=1)
    return out


def _new_directions(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal ``basis``."""
    scale = np.linalg.norm(block)
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-10 * scale]
        scale = 1.0
    return block


def fit_sparse_components(rows: DataFrame, width: int, k: int = 2, block: int = 8,
                          tolerance: float = 1e-6, max_passes: int = 60, max_vectors: int = 64) -> Components:
    """Top ``k`` components of the sample covariance of sparse rows.

    ``rows`` has ``indices`` (array of whole numbers below ``width``, each once) and ``values`` (array
    of doubles); it is read once per pass, so it should be a stored table. The search ends when the
    covariance times each component differs from a multiple of it by at most ``tolerance`` of the
    largest variance. With fewer than two rows, or rows that are all equal, every loading is 0.
    Components are flipped so that their largest loading is positive.
    """
    square = F.aggregate("values", F.lit(0.0), lambda s, v: s + v * v)
    n, squares = rows.agg(F.count("*"), F.coalesce(F.sum(square), F.lit(0.0))).first()
    mean = _weighted_sum(rows, width, None, 1)[:, 0] / max(n, 1)
    trace = (squares - n * mean @ mean) / max(n - 1, 1)
    if n < 2 or trace <= 1e-12 * squares:
        return Components(np.zeros((width, k)), np.zeros(k), np.zeros(k), 0.0, n)

    basis = images = np.zeros((width, 0))
    fresh = _new_directions(np.random.default_rng(0).normal(size=(width, min(block, width))), basis)
    for _ in range(max_passes):
        image = _weighted_sum(rows, width, fresh, fresh.shape[1])
        image = (image - n * np.outer(mean, mean @ fresh)) / (n - 1)
        basis, images = np.hstack([basis, fresh]), np.hstack([images, image])
        small = basis.T @ images
        variances, mix = np.linalg.eigh((small + small.T) / 2)
        variances, mix = variances[::-1], mix[:, ::-1]
        top = basis @ mix[:, :k]
        rest = images @ mix[:, :k] - top * variances[:k]
        fresh = _new_directions(image, basis)
        if np.linalg.norm(rest, axis=0).max() <= tolerance * variances[0] or not fresh.shape[1]:
            break
        if basis.shape[1] >= max_vectors:
            keep = mix[:, :max_vectors // 2]
            basis, images = basis @ keep, images @ keep
    else:
        raise RuntimeError(f"no components after {max_passes} passes; their variances may be equal")
    top *= np.where(top[np.abs(top).argmax(axis=0), np.arange(top.shape[1])] < 0, -1, 1)
    loadings, found = np.zeros((width, k)), np.zeros(k)
    loadings[:, :top.shape[1]], found[:top.shape[1]] = top, variances[:k]
    return Components(loadings, found / trace, found, float(trace), n)


def sparse_scores(rows: DataFrame, components: Components) -> DataFrame:
    """``rows`` without its vectors, with the dot products ``score1``, ``score2``, ... of each row with
    the components. The mean is not subtracted."""
    others = [c for c in rows.columns if c not in ("indices", "values")]
    names = [f"score{c + 1}" for c in range(components.loadings.shape[1])]
    loadings = components.loadings

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), *map(pa.array, _projections(batch, loadings).T)],
                [*others, *names])

    schema = rows.select(*others, *(F.lit(0.0).alias(s) for s in names)).schema
    return rows.mapInArrow(project, schema)
