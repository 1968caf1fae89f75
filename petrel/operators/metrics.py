"""Evaluation of scored rows: accuracy, confusion counts, micro metrics and ROC AUC.

Every metric is one or two aggregations over the scored rows, so it runs where the rows are and
combines partial results before any shuffle. Only bounded summaries reach the driver: the cut
points of the exact ROC AUC, at most a few thousand numbers, and the row count of the binned
ROC AUC's per-group cut table.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest per-group cut table that the binned ROC AUC broadcasts: about 8 MB, 1,000 groups of
# 1,000 bins.
MAX_BROADCAST_CUT_BYTES = 8 * 1024 * 1024


def _cols(names: list[str] | tuple[str, ...] | None) -> list[str]:
    return list(names) if names else []


def accuracy_table(df: DataFrame, label: str = "label", prediction: str = "prediction",
                   by: list[str] | None = None) -> DataFrame:
    """Correct count, wrong count and share correct per group.

    Rows with a null label or prediction count as neither; a group with no others has a null share.
    A label outside the predicted classes is simply wrong.
    """
    correct = F.col(label) == F.col(prediction)
    agg = df.groupBy(*_cols(by)).agg(
        F.count_if(correct).alias("n_correct"),
        F.count_if(~correct).alias("n_wrong"),
    )
    share = F.try_divide(F.col("n_correct").cast("double"),
                         (F.col("n_correct") + F.col("n_wrong")).cast("double"))
    return agg.select(*_cols(by), "n_correct", "n_wrong", share.alias("accuracy"))


def micro_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                  by: list[str] | None = None) -> DataFrame:
    """Accuracy with micro-averaged precision and recall per group.

    Pooled over all classes, every row adds one true positive (when right) or one false
    positive and one false negative (when wrong), so both micro averages equal accuracy; they are
    computed from those pooled counts rather than assumed.
    """
    correct = F.col(label) == F.col(prediction)
    agg = df.groupBy(*_cols(by)).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(correct).alias("n_correct"),
    )
    tp = F.col("n_correct").cast("double")
    fp = (F.col("n") - F.col("n_correct")).cast("double")
    fn = fp
    return agg.select(
        *_cols(by), "n", "n_correct",
        F.try_divide(tp, F.col("n").cast("double")).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("micro_precision"),
        F.try_divide(tp, tp + fn).alias("micro_recall"),
    )


def confusion_counts(df: DataFrame, classes: list[float] | None = None,
                     label: str = "label", prediction: str = "prediction",
                     by: list[str] | None = None,
                     actual_name: str = "actual", predicted_name: str = "predicted") -> DataFrame:
    """Counts per (actual, predicted) cell, zero cells included.

    With ``classes`` given, every group gets the fixed square of those classes and rows outside
    it are ignored. Without it, each group's class set is the distinct values seen in its label
    or prediction columns, so a class that is only ever predicted still gets a row and a column.
    The grid is built from the small per-group class list, never by pairing rows.
    """
    keys = _cols(by)
    counts = df.groupBy(*keys, F.col(label).alias(actual_name),
                        F.col(prediction).alias(predicted_name)).agg(F.count(F.lit(1)).alias("n"))
    if classes is not None:
        class_list = F.array(*[F.lit(float(c)) for c in classes])
        counts = counts.where(F.col(actual_name).isin(*[float(c) for c in classes])
                              & F.col(predicted_name).isin(*[float(c) for c in classes]))
        if keys:
            grid_base = counts.select(*keys).distinct().withColumn("_classes", class_list)
        else:
            grid_base = counts.sparkSession.range(1).select(class_list.alias("_classes"))
    else:
        seen = counts.select(*keys, F.col(actual_name).alias("_c")).unionByName(
            counts.select(*keys, F.col(predicted_name).alias("_c")))
        grid_base = seen.groupBy(*keys).agg(F.array_sort(F.collect_set("_c")).alias("_classes"))
    grid = (grid_base
            .select(*keys, F.explode("_classes").alias(actual_name), "_classes")
            .select(*keys, actual_name, F.explode("_classes").alias(predicted_name)))
    joined = grid.join(counts, keys + [actual_name, predicted_name], "left")
    return joined.select(*keys, actual_name, predicted_name,
                         F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def _per_score(df: DataFrame, score: str, label: str, keys: list[str]) -> DataFrame:
    """Positives ``_p`` and negatives ``_q`` per group and distinct score ``_s``.

    Rows without a score or a label of 0 or 1 count as neither, under a null score, so that a group
    that has only such rows stays.
    """
    usable = F.col(label).isin(0.0, 1.0) & F.col(score).isNotNull()
    return df.groupBy(*keys, F.when(usable, F.col(score).cast("double")).alias("_s")).agg(
        F.count_if(usable & (F.col(label) == 1.0)).alias("_p"),
        F.count_if(usable & (F.col(label) == 0.0)).alias("_q"))


def _auc_value(pos: Column, neg: Column, pairs: Column) -> Column:
    return F.when((pos > 0) & (neg > 0),
                  pairs / (pos.cast("double") * neg.cast("double")))


def _bucketed(df: DataFrame, score: str, label: str, keys: list[str], coarse_buckets: int,
              relative_error: float) -> DataFrame:
    """``_per_score`` with a bucket ``_cb`` of about equal depth that never falls as the score
    rises."""
    per_score = _per_score(df, score, label, keys)
    probs = [i / coarse_buckets for i in range(1, coarse_buckets)]
    quantiles = df.select(F.col(score).cast("double").alias("_s")).approxQuantile(
        "_s", probs, relative_error)
    cuts = sorted({c for c in quantiles if math.isfinite(c)})
    # NaN scores sort above every number, so keeping them in the extra last bucket keeps the
    # bucket non-decreasing in the score.
    if cuts:
        per_score = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_s",
                               outputCol="_cb", handleInvalid="keep").transform(per_score)
    else:
        per_score = per_score.withColumn("_cb", F.lit(0.0))
    return per_score


def counts_from_above(df: DataFrame, keys: list[str], score: str, label: str,
                      coarse_buckets: int = 4096, relative_error: float = 1e-4) -> DataFrame:
    """For each group and distinct score ``_s``: rows and positives with at least that score.

    ``n_flagged`` and ``n_true_positive`` come from a running sum inside the score's bucket and one
    over the buckets above it, so no task holds a whole group. ``_pos`` and ``_neg`` are the group's
    totals. Rows must have a score and a label of 0 or 1.
    """
    per_score = _bucketed(df, score, label, keys, coarse_buckets, relative_error)
    group = Window.partitionBy(*keys)
    higher = group.orderBy(F.desc("_cb")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = per_score.groupBy(*keys, "_cb").agg(
        F.sum("_p").alias("_pb"), F.sum("_q").alias("_qb")).select(
        *keys, "_cb", F.sum("_pb").over(group).alias("_pos"), F.sum("_qb").over(group).alias("_neg"),
        F.coalesce(F.sum("_pb").over(higher), F.lit(0)).alias("_ph"),
        F.coalesce(F.sum("_qb").over(higher), F.lit(0)).alias("_qh"))
    inside = Window.partitionBy(*keys, "_cb").orderBy(F.desc("_s")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    positives = F.col("_ph") + F.col("_pi")
    return per_score.withColumns({
        "_pi": F.sum("_p").over(inside), "_qi": F.sum("_q").over(inside)}).join(
        buckets, [*keys, "_cb"]).select(
        *keys, "_s", "_pos", "_neg", positives.alias("n_true_positive"),
        (positives + F.col("_qh") + F.col("_qi")).alias("n_flagged"))


def pairs_across(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Positives, negatives and pairs across buckets per group, from the positives ``_pb`` and
    negatives ``_qb`` of each bucket ``_cb``."""
    across = Window.partitionBy(*keys).orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_qb").over(across), F.lit(0))
    return totals.withColumn("_x", F.col("_pb").cast("double") * below).groupBy(*keys).agg(
        F.sum("_pb").cast("bigint").alias("n_pos"), F.sum("_qb").cast("bigint").alias("n_neg"),
        F.sum("_x").alias("_cross"))


def roc_auc(df: DataFrame, score: str = "probability", label: str = "label",
            by: list[str] | None = None, coarse_buckets: int = 4096,
            relative_error: float = 1e-4) -> DataFrame:
    """Exact area under the ROC curve per group, ties counted half.

    ``auc = sum over positives of (negatives with a lower score + half the negatives with the
    same score) / (P * N)``. Rows are first reduced to one row per distinct score with positive
    and negative counts (combined before the shuffle, so heavy ties cost nothing). The distinct
    scores are then cut into about ``coarse_buckets`` buckets of equal depth: cut points are
    approximate quantiles of the scores (``approxQuantile``, a mergeable sketch and one pass; at
    most ``coarse_buckets - 1`` numbers reach the driver, like a model) and ``Bucketizer``
    places each distinct score by binary search. The bucket is a non-decreasing function of the
    score, which keeps the result exact, and equal depth keeps scores that crowd together
    (probabilities near 0 or 1) from filling one bucket:

    - pairs inside a bucket come from a window over each (group, bucket), which holds the
      distinct scores of about ``1 / coarse_buckets`` of the rows, so no task holds a whole
      group;
    - pairs across buckets come from the bucket totals (at most ``coarse_buckets`` rows per
      group) with a running sum over the buckets.

    Both halves read the same per-score aggregate, so its shuffle is computed once and reused.
    """
    keys = _cols(by)
    if not keys:
        rows = df.withColumn("_all", F.lit(0))
        return roc_auc(rows, score, label, ["_all"], coarse_buckets,
                       relative_error).drop("_all")
    per_score = _bucketed(df, score, label, keys, coarse_buckets, relative_error)
    inside = Window.partitionBy(*keys, "_cb").orderBy("_s").rowsBetween(
        Window.unboundedPreceding, -1)
    below_in = F.coalesce(F.sum("_q").over(inside), F.lit(0))
    within = (per_score.withColumn("_w", F.col("_p") * (below_in + 0.5 * F.col("_q")))
              .groupBy(*keys).agg(F.sum(F.col("_w").cast("double")).alias("_within")))

    totals = per_score.groupBy(*keys, "_cb").agg(F.sum("_p").alias("_pb"),
                                                 F.sum("_q").alias("_qb"))
    cross = pairs_across(totals, keys)
    joined = cross.join(within, keys)
    pairs = F.col("_cross") + F.col("_within")
    return joined.select(*keys, "n_pos", "n_neg",
                         _auc_value(F.col("n_pos"), F.col("n_neg"), pairs).alias("auc"))


def _bin_index(cuts: Column, value: Column, steps: int) -> Column:
    """Number of cut points below ``value`` in a sorted array, by binary search."""
    init = F.struct(F.lit(0).alias("lo"), F.size(cuts).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        below = F.element_at(cuts, mid + 1) < value
        return F.when(acc["lo"] >= acc["hi"], acc).when(
            below, F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))
        ).otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step, lambda acc: acc["lo"])


def roc_auc_binned(df: DataFrame, score: str = "probability", label: str = "label",
                   by: list[str] | None = None, num_bins: int = 1000,
                   relative_error: float = 1e-4) -> DataFrame:
    """Approximate ROC AUC per group from at most ``num_bins`` ordered score bins.

    Cut points are approximate quantiles of the negatives' scores (a mergeable sketch, one pass).
    Every cut point has a bin of its own, beside those between them, so a score that very many
    negatives tie on shares its bin with no other; the other bins hold about ``2 / num_bins`` of the
    negatives each. Treating the pairs inside a bin as ties then moves the area by about
    ``1 / num_bins`` at most. Rows are reduced to one row per distinct score before they meet the
    cut points, then counted per bin (combined before the shuffle), and the area comes from a window
    over at most ``num_bins`` rows per group. Positive and negative counts are exact.
    """
    keys = _cols(by)
    if not keys:
        return roc_auc_binned(df.withColumn("_all", F.lit(0)), score, label, ["_all"], num_bins,
                              relative_error).drop("_all")
    num_cuts = (num_bins - 1) // 2
    probs = F.array(*[F.lit(i / (num_cuts + 1)) for i in range(1, num_cuts + 1)])
    cuts = (df.where((F.col(label) == 0.0) & F.col(score).isNotNull())
            .groupBy(*keys)
            .agg(F.percentile_approx(F.col(score).cast("double"), probs,
                                     int(1 / relative_error)).alias("_cuts"))
            .select(*keys, F.array_sort(F.array_distinct("_cuts")).alias("_cuts")))
    # The cut table has one row per group. It is kept once and counted; when that proves it
    # small it is broadcast, so the scores are never shuffled on the group keys (a run holding
    # most rows would otherwise land in one task). Beyond the bound the join shuffles, and
    # adaptive execution splits a hot group.
    cuts = cuts.persist()
    if cuts.count() * num_bins * 8 <= MAX_BROADCAST_CUT_BYTES:
        cuts = F.broadcast(cuts)
    steps = max(1, int(num_bins).bit_length() + 1)
    # Copies and tied scores collapse to one row per (group, score) before the join, combined
    # before the shuffle, so the join sees distinct scores rather than rows.
    per_score = _per_score(df, score, label, keys)
    below = _bin_index(F.col("_cuts"), F.col("_s"), steps)
    binned = per_score.join(cuts, keys, "left").withColumn("_below", below).withColumn(
        "_bin", F.coalesce(2 * F.col("_below") + (
            F.get(F.col("_cuts"), F.col("_below")) == F.col("_s")).cast("int"),
            2 * F.col("_below"), F.lit(0)))
    per_bin = binned.groupBy(*keys, "_bin").agg(F.sum("_p").alias("_p"), F.sum("_q").alias("_q"))
    below = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_q_below", F.coalesce(F.sum("_q").over(below), F.lit(0)))
    pairs = F.col("_p") * (F.col("_q_below") + 0.5 * F.col("_q"))
    agg = per_bin.groupBy(*keys).agg(
        F.sum("_p").cast("bigint").alias("n_pos"),
        F.sum("_q").cast("bigint").alias("n_neg"),
        F.sum(pairs.cast("double")).alias("_pairs"),
    )
    return agg.select(*keys, "n_pos", "n_neg",
                      _auc_value(F.col("n_pos"), F.col("n_neg"), F.col("_pairs")).alias("auc"))
