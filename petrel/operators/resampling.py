"""Intervals from resampling, in one pass over the rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resampled_sums(units: DataFrame, values: list[str], draws: int = 4000, seed: int = 0) -> DataFrame:
    """Sums of whole-number columns over ``draws`` random redraws of the rows, with replacement.

    One row per draw: ``draw`` and the sums. Rows with equal values are interchangeable, so they are
    counted first, and a draw takes each kind a Poisson number of times around its count. The numbers
    depend on the values, the count and the seed alone, never on row order or partitioning.
    """
    kinds = units.groupBy(*values).agg(F.count("*").alias("_n"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(values), draws), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                own = [row[v] for v in values]
                times = np.random.default_rng([seed, row["_n"], *own]).poisson(row["_n"], draws)
                sums += np.outer(own, times)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws)), *map(pa.array, sums)], ["draw", *values])

    schema = ", ".join(["draw bigint", *(f"{v} bigint" for v in values)])
    return kinds.mapInArrow(draw, schema).groupBy("draw").agg(*(F.sum(v).alias(v) for v in values))


def accuracy_difference(scored: DataFrame, first: str, second: str, key: str = "post_id",
                        run: str = "run_id", label: str = "label", prediction: str = "prediction",
                        level: float = 0.95, draws: int = 4000) -> DataFrame:
    """Accuracy of run ``second`` minus that of run ``first``, with an interval for it.

    Keys are redrawn, each with all its rows of both runs, so that copies and paired predictions stay
    together. Rows without label or prediction are left out. One row: ``n_keys``, ``difference``,
    ``lower``, ``upper``; the last three are null if a run has no rows.
    """
    rows = scored.where(F.col(run).isin(first, second) & F.col(label).isNotNull()
                        & F.col(prediction).isNotNull())
    right = F.col(label) == F.col(prediction)
    keys = rows.groupBy(key).agg(*(
        F.count_if((F.col(run) == name) & test).alias(f"{what}{k}")
        for k, name in enumerate((first, second)) for what, test in (("rows", F.lit(True)), ("right", right))))
    values = ["rows0", "right0", "rows1", "right1"]
    difference = F.try_divide(F.col("right1"), F.col("rows1")) - F.try_divide(F.col("right0"), F.col("rows0"))
    whole = keys.agg(F.count("*").alias("n_keys"), *(F.sum(v).alias(v) for v in values)).select(
        "n_keys", difference.alias("difference"))
    tail = (1 - level) / 2
    drawn = resampled_sums(keys, values, draws).select(difference.alias("d")).agg(
        F.percentile("d", [tail, 1 - tail]).alias("ends"))
    ends = F.when(F.col("difference").isNotNull(), F.col("ends"))
    return whole.crossJoin(drawn).select("n_keys", "difference", ends[0].alias("lower"), ends[1].alias("upper"))
