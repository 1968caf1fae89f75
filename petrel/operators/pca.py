"""Principal components of numeric columns with ``pyspark.ml.feature.PCA``.

The covariance is accumulated by the executors (Spark ML's distributed Gramian) and only the
d x d matrix and its eigenvectors live on the driver, so d must stay modest; rows can be
unbounded. Eigenvector signs are arbitrary, so each component is flipped to make its
largest-magnitude loading positive; projections use the flipped loadings and are not centred.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType


@dataclass
class Components:
    loadings: np.ndarray        # d x k, one column per component
    shares: np.ndarray          # eigenvalue / trace, per component
    eigenvalues: np.ndarray     # sample-covariance eigenvalues, per component
    trace: float
    n_rows: int


def well_formed(values: Column, d: int) -> Column:
    """A non-null array of exactly ``d`` non-null, finite numbers."""
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    return values.isNotNull() & (F.size(values) == d) & finite


def malformed_kinds(values: Column, d: int) -> Column:
    """Why a row is malformed: 'null', 'wrong_length', 'null_element', 'not_finite', or null."""
    null_elem = F.exists(values, lambda x: x.isNull())
    not_finite = F.exists(values, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (F.when(values.isNull(), F.lit("null"))
            .when(F.size(values) != d, F.lit("wrong_length"))
            .when(null_elem, F.lit("null_element"))
            .when(not_finite, F.lit("not_finite")))


def fit_components(rows: DataFrame, values: str, d: int, k: int = 2) -> Components:
    """Top-``k`` components of the sample covariance of an ``array<double>`` column of width ``d``
    (rows must be well formed)."""
    vec = rows.select(array_to_vector(F.col(values).cast("array<double>")).alias("v"))
    model = PCA(k=k, inputCol="v", outputCol="p").fit(vec)
    stats = rows.agg(F.count(F.lit(1)).alias("n"),
                     *[F.var_samp(F.col(values)[j]).alias(f"v{j}") for j in range(d)]).first()
    trace = float(sum(stats[f"v{j}"] or 0.0 for j in range(d)))
    loadings = model.pc.toArray().copy()
    for c in range(loadings.shape[1]):
        col = loadings[:, c]
        if col[int(np.argmax(np.abs(col)))] < 0:
            loadings[:, c] = -col
    shares = model.explainedVariance.toArray().copy()
    return Components(loadings, shares, shares * trace, trace, int(stats["n"]))


def loadings_table(spark: SparkSession, comp: Components, feature_names: list,
                   feature_type=StringType()) -> DataFrame:
    """``(feature, component, loading, variance_share)``, components numbered from 1."""
    rows = [(feature_names[j], c + 1, float(comp.loadings[j, c]), float(comp.shares[c]))
            for j in range(comp.loadings.shape[0]) for c in range(comp.loadings.shape[1])]
    schema = StructType([StructField("feature", feature_type, False),
                         StructField("component", IntegerType(), False),
                         StructField("loading", DoubleType(), False),
                         StructField("variance_share", DoubleType(), False)])
    return spark.createDataFrame(rows, schema)


def variance_table(spark: SparkSession, comp: Components) -> DataFrame:
    rows = [(c + 1, float(comp.eigenvalues[c]), float(comp.shares[c]))
            for c in range(len(comp.shares))]
    schema = StructType([StructField("component", IntegerType(), False),
                         StructField("eigenvalue", DoubleType(), False),
                         StructField("variance_share", DoubleType(), False)])
    return spark.createDataFrame(rows, schema)


def scores(values: Column, comp: Components) -> list[Column]:
    """Uncentred projections of an array column on every component, as column expressions."""
    out = []
    for c in range(comp.loadings.shape[1]):
        s = None
        for j in range(comp.loadings.shape[0]):
            term = values[j] * F.lit(float(comp.loadings[j, c]))
            s = term if s is None else s + term
        out.append(s)
    return out
