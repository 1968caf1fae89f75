"""Feature reduction: well-formed numeric vectors and their principal components."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from petrel.functions.labels import FLOWER_FEATURES
from petrel.functions.text import tokens, with_term_counts
from petrel.operators.pca import (fit_components, loadings_table, malformed_kinds, scores,
                                  variance_table, well_formed)
from petrel.operators.sparse_components import fit_sparse_components, sparse_scores
from petrel.plans.flowers import complete
from petrel.session import fresh_dir
from petrel.sources.tables import read_table, spread

POINT_WIDTH = 6
EMBEDDING_WIDTH = 64
TERM_WIDTH = 1 << 18


def _points(spark: SparkSession, data_dir: str, d: int = POINT_WIDTH) -> DataFrame:
    df = read_table(spark, data_dir, "points")
    return df.where(well_formed(F.col("features"), d)).select(
        "point_id", F.col("features").cast("array<double>").alias("features"))


def point_vectors(spark: SparkSession, data_dir: str, d: int = POINT_WIDTH,
                  report_path: str | None = None) -> DataFrame:
    """Points whose features are exactly ``d`` finite numbers, as ``array<double>``.

    The number of malformed rows by kind is written to ``report_path`` (a new folder under the
    checkpoint root when not given).
    """
    target = report_path or fresh_dir(spark, "malformed_points")
    malformed_point_counts(spark, data_dir, d).write.mode("errorifexists").parquet(target)
    return _points(spark, data_dir, d)


def malformed_point_counts(spark: SparkSession, data_dir: str,
                           d: int = POINT_WIDTH) -> DataFrame:
    """Rows left out by ``point_vectors``, counted by kind: null, wrong length, null element,
    not finite."""
    df = read_table(spark, data_dir, "points")
    kind = malformed_kinds(F.col("features"), d)
    return df.where(kind.isNotNull()).groupBy(kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n"))


def point_pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two leading principal directions of the well-formed six-wide points, with variance
    shares."""
    comp = fit_components(_points(spark, data_dir), "features", POINT_WIDTH, 2)
    return loadings_table(spark, comp, list(range(POINT_WIDTH)), IntegerType())


def point_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed point projected on its two leading components, without centring."""
    pts = _points(spark, data_dir)
    comp = fit_components(pts, "features", POINT_WIDTH, 2)
    s1, s2 = scores(F.col("features"), comp)
    return pts.select("point_id", s1.alias("score1"), s2.alias("score2"))


def flower_pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two leading principal directions of the four flower measurements (any species)."""
    rows = complete(read_table(spark, data_dir, "flowers")).select(
        F.array(*FLOWER_FEATURES).alias("x"))
    comp = fit_components(rows, "x", len(FLOWER_FEATURES), 2)
    return loadings_table(spark, comp, list(FLOWER_FEATURES))


def embedding_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues and variance shares of the two leading components of the 64-wide
    embeddings."""
    df = read_table(spark, data_dir, "embeddings")
    rows = df.where(well_formed(F.col("embedding").cast("array<double>"), EMBEDDING_WIDTH))
    rows = rows.select(F.col("embedding").cast("array<double>").alias("x"))
    comp = fit_components(rows, "x", EMBEDDING_WIDTH, 2)
    return variance_table(spark, comp)


_WELL_FORMED_SQL = """features IS NOT NULL AND len(features) = 6
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))"""

POINT_VECTORS_SQL = f"""
SELECT point_id, CAST(features AS DOUBLE[]) AS features FROM points WHERE {_WELL_FORMED_SQL}
"""

MALFORMED_POINT_COUNTS_SQL = """
SELECT kind, count(*) AS n FROM (
  SELECT CASE WHEN features IS NULL THEN 'null'
              WHEN len(features) <> 6 THEN 'wrong_length'
              WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_element'
              WHEN NOT list_bool_and(list_transform(features, lambda x: isfinite(x)))
                THEN 'not_finite' END AS kind
  FROM points) WHERE kind IS NOT NULL GROUP BY kind
"""


def post_term_components(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two numbers for every post with text: its hashed term counts, at full width, projected on the two
    leading components.

    The term counts are written to ``out_dir/terms``, the loadings that are not 0 to ``out_dir/loadings``
    and the components' shares of the variance to ``out_dir/variance``.
    """
    target = out_dir or fresh_dir(spark, "post_term_components")
    rows = spread(read_table(spark, data_dir, "posts").where(F.col("text").isNotNull()).select("post_id", "text"))
    with_term_counts(rows.select("post_id", tokens(F.col("text")).alias("words")), TERM_WIDTH).select(
        "post_id", F.col("terms.bucket").alias("indices"), F.col("terms.tf").alias("values"),
    ).write.parquet(f"{target}/terms")
    terms = spark.read.parquet(f"{target}/terms")
    found = fit_sparse_components(terms, TERM_WIDTH)
    bucket, component = found.loadings.nonzero()
    spark.createDataFrame(pa.table({
        "bucket": bucket, "component": component + 1, "loading": found.loadings[bucket, component],
    })).write.parquet(f"{target}/loadings")
    variance_table(spark, found).write.parquet(f"{target}/variance")
    return sparse_scores(terms, found)
