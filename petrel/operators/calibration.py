"""Probabilities that match how often the positive class really occurs.

A model's score orders rows well but may be too sure or too timid. The calibration curve is the
never-falling function of the score that is closest to the labels (isotonic regression). Each row is
judged by a curve that was fitted without its own fold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Whether a number is neither null, NaN nor infinite."""
    return F.coalesce(~F.isnan(value) & (F.abs(value) != float("inf")), F.lit(False))


def held_out_curves(scored: DataFrame, run: str, fold: str, score: str, label: str,
                    num_folds: int) -> dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]:
    """For each run and fold, the corners of the curve fitted on the run's other folds.

    Rows with equal scores are counted before anything else. Only the corners of the curves come to
    the driver: one or two for each level of the fitted steps. A fold without rows to fit on has no
    curve. There is one fit per run and fold, so runs should be few, as model versions are.
    """
    counted = scored.where(F.col(label).isin(0.0, 1.0) & finite(F.col(score))).groupBy(
        run, fold, score).agg(F.count("*").alias("_n"), F.sum(label).alias("_positive")).persist()
    curves = {}
    try:
        filled = [tuple(r) for r in counted.select(run, fold).distinct().collect()]
        for name in {r for r, _ in filled}:
            for held_out in range(num_folds):
                if not any(r == name and f != held_out for r, f in filled):
                    continue
                rows = counted.where((F.col(run) == name) & (F.col(fold) != held_out)).groupBy(score).agg(
                    F.sum("_n").cast("double").alias("_weight"),
                    (F.sum("_positive") / F.sum("_n")).alias("_share"))
                model = IsotonicRegression(featuresCol=score, labelCol="_share", weightCol="_weight").fit(rows)
                curves[name, held_out] = model.boundaries.toArray(), model.predictions.toArray()
    finally:
        counted.unpersist()
    return curves


def with_calibrated(scored: DataFrame, run: str = "run_id", fold: str = "fold", score: str = "probability",
                    label: str = "label", num_folds: int = 3, name: str = "calibrated") -> DataFrame:
    """``scored`` with the calibrated probability of every row.

    Between neighbouring scores of the curve the value is linear, beyond its ends constant. It is null
    where the score is not finite or the run has no labelled rows in other folds.
    """
    curves = held_out_curves(scored, run, fold, score, label, num_folds)

    @F.pandas_udf("double")
    def value(runs: pd.Series, folds: pd.Series, scores: pd.Series) -> pd.Series:
        out = np.full(len(scores), np.nan)
        for key, places in pd.Series(range(len(scores))).groupby([runs.values, folds.values]):
            if key in curves:
                out[places] = np.interp(scores.values[places], *curves[key])
        return pd.Series(out)

    found = value(F.col(run), F.col(fold), F.col(score))
    return scored.withColumn(name, F.when(finite(F.col(score)), F.nanvl(found, F.lit(None).cast("double"))))


def reliability(scored: DataFrame, run: str, scores: list[str], label: str) -> DataFrame:
    """How well probabilities match the labels: for each run, probability column and tenth of the scale,
    the labelled rows, their mean probability and their positive share."""
    kinds = F.explode(F.array(*(F.struct(F.lit(s).alias("score"), F.col(s).alias("p")) for s in scores)))
    rows = scored.where(F.col(label).isin(0.0, 1.0)).select(run, label, kinds.alias("_k")).select(
        run, label, "_k.score", "_k.p").where(finite(F.col("p")))
    tenth = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    return rows.groupBy(run, "score", tenth.alias("tenth")).agg(
        F.count("*").alias("n"), F.avg("p").alias("mean_probability"), F.avg(label).alias("positive_share"))
