"""Evaluation of stored prediction runs: text runs in ``scored_posts``, flower runs in
``scored_flowers``.

Each job is an aggregation over the scored rows grouped by run. Runs are few and large (one run
may hold a third of all rows), so every aggregate combines partial counts before the shuffle and
no step gathers a run into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.functions.keys import fold_of
from petrel.functions.labels import decode
from petrel.operators.calibration import reliability, with_calibrated
from petrel.operators.metrics import (accuracy_table, confusion_counts, counts_from_above,
                                      micro_metrics, roc_auc, roc_auc_binned)
from petrel.operators.resampling import accuracy_difference
from petrel.plans.posts import source_key
from petrel.session import fresh_dir
from petrel.sources.tables import read_table


def correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts whose prediction equals their label; a null on either side never matches."""
    df = read_table(spark, data_dir, "scored_posts")
    return df.where(F.col("label") == F.col("prediction")).select(
        "run_id", "post_id", "label", "probability", "prediction")


CORRECT_PREDICTIONS_SQL = """
SELECT run_id, post_id, label, probability, prediction
FROM scored_posts WHERE label = prediction
"""


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct, wrong and share correct (fraction and percent) of each text scoring run."""
    df = read_table(spark, data_dir, "scored_posts")
    acc = accuracy_table(df, by=["run_id"])
    return acc.select("run_id", "n_correct", "n_wrong", "accuracy",
                      (F.col("accuracy") * 100.0).alias("accuracy_pct"))


RUN_ACCURACY_SQL = """
SELECT run_id,
       CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS n_correct,
       CAST(count(*) FILTER (WHERE label <> prediction) AS BIGINT) AS n_wrong,
       count(*) FILTER (WHERE label = prediction) / count(*)::DOUBLE AS accuracy,
       100.0 * count(*) FILTER (WHERE label = prediction) / count(*)::DOUBLE AS accuracy_pct
FROM scored_posts WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY run_id
"""


def post_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-by-two confusion counts of every binary run, zero cells included."""
    df = read_table(spark, data_dir, "scored_posts")
    rows = df.where(F.col("label").isin(0.0, 1.0) & F.col("prediction").isNotNull())
    cells = confusion_counts(rows, classes=[0.0, 1.0], by=["run_id"],
                             actual_name="label", predicted_name="prediction")
    runs = df.select("run_id").distinct()
    # Runs without a qualifying row still get their four zero cells.
    grid = (runs.withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
            .withColumn("prediction", F.explode(F.array(F.lit(0.0), F.lit(1.0)))))
    return (grid.join(cells, ["run_id", "label", "prediction"], "left")
            .select("run_id", "label", "prediction",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


POST_CONFUSION_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM scored_posts),
grid AS (SELECT run_id, l AS label, p AS prediction
         FROM runs, (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) a(l), (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) b(p)),
c AS (SELECT run_id, label, prediction, count(*) AS n FROM scored_posts
      WHERE label IN (0.0, 1.0) AND prediction IS NOT NULL GROUP BY ALL)
SELECT g.run_id, g.label, g.prediction, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN c USING (run_id, label, prediction)
"""


def post_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of every binary run, ties counted half."""
    df = read_table(spark, data_dir, "scored_posts")
    return roc_auc(df, score="probability", label="label", by=["run_id"])


POST_ROC_AUC_SQL = """
WITH r AS (SELECT run_id, probability AS s, label FROM scored_posts
           WHERE label IN (0.0, 1.0) AND probability IS NOT NULL),
per AS (SELECT run_id, s, count(*) FILTER (WHERE label = 1.0) AS p,
               count(*) FILTER (WHERE label = 0.0) AS q FROM r GROUP BY run_id, s),
cum AS (SELECT run_id, s, p, q,
               coalesce(sum(q) OVER (PARTITION BY run_id ORDER BY s
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM per)
SELECT run_id, CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(q) AS BIGINT) AS n_neg,
       CASE WHEN sum(p) > 0 AND sum(q) > 0
            THEN sum(p * (below + 0.5 * q)) / (sum(p)::DOUBLE * sum(q)::DOUBLE) END AS auc
FROM cum GROUP BY run_id
"""


def post_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC of every binary run from at most 1000 score bins."""
    df = read_table(spark, data_dir, "scored_posts")
    return roc_auc_binned(df, score="probability", label="label", by=["run_id"], num_bins=1000)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the untuned and tuned text runs side by side, with the difference and winner."""
    df = read_table(spark, data_dir, "scored_posts").where(
        F.col("run_id").isin("untuned", "tuned")
        & F.col("label").isNotNull() & F.col("prediction").isNotNull())
    correct = F.col("label") == F.col("prediction")

    def n(run):
        return F.count_if(F.col("run_id") == run)

    def ok(run):
        return F.count_if((F.col("run_id") == run) & correct)

    agg = df.agg(n("untuned").alias("n_untuned"), n("tuned").alias("n_tuned"),
                 ok("untuned").alias("_ok_u"), ok("tuned").alias("_ok_t"))
    u = F.try_divide(F.col("_ok_u").cast("double"), F.col("n_untuned").cast("double"))
    t = F.try_divide(F.col("_ok_t").cast("double"), F.col("n_tuned").cast("double"))
    out = agg.select("n_untuned", "n_tuned", u.alias("untuned_accuracy"),
                     t.alias("tuned_accuracy"))
    diff = F.col("tuned_accuracy") - F.col("untuned_accuracy")
    winner = (F.when(diff.isNull(), F.lit(None).cast("string"))
              .when(diff > 0, F.lit("tuned")).when(diff < 0, F.lit("untuned"))
              .otherwise(F.lit("tie")))
    return out.select("n_untuned", "n_tuned", "untuned_accuracy", "tuned_accuracy",
                      diff.alias("difference"), winner.alias("winner"))


def tuned_accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the tuned text run is more accurate than the untuned one beyond chance: the difference,
    its 95% interval over redrawn posts, and the run that the interval favours."""
    found = accuracy_difference(read_table(spark, data_dir, "scored_posts"), "untuned", "tuned")
    better = F.when(F.col("lower") > 0, "tuned").when(F.col("upper") < 0, "untuned").when(
        F.col("difference").isNotNull(), "undecided")
    return found.select(F.col("n_keys").alias("n_posts"), "difference", "lower", "upper",
                        better.alias("better"))


def post_probability_calibration(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Probabilities of every scored post beside ones that match how often posts really are positive.

    Each post is judged by a curve learnt from the labelled posts of its run's other two folds. The rows
    are written to ``out_dir/scores``, and to ``out_dir/reliability`` how well the probabilities match the
    labels before and after, per run and tenth of the scale.
    """
    rows = read_table(spark, data_dir, "scored_posts").select(
        "run_id", "post_id", "label", "probability", fold_of(F.col("post_id")).alias("fold"))
    target = out_dir or fresh_dir(spark, "post_probability_calibration")
    with_calibrated(rows).drop("fold").write.parquet(f"{target}/scores")
    scores = spark.read.parquet(f"{target}/scores")
    reliability(scores, "run_id", ["probability", "calibrated"], "label").write.parquet(f"{target}/reliability")
    return scores


COMPARE_RUNS_SQL = """
WITH r AS (SELECT * FROM scored_posts WHERE run_id IN ('untuned', 'tuned')
           AND label IS NOT NULL AND prediction IS NOT NULL),
a AS (SELECT count(*) FILTER (WHERE run_id = 'untuned') AS nu,
             count(*) FILTER (WHERE run_id = 'tuned') AS nt,
             count(*) FILTER (WHERE run_id = 'untuned' AND label = prediction) AS cu,
             count(*) FILTER (WHERE run_id = 'tuned' AND label = prediction) AS ct FROM r),
b AS (SELECT nu, nt, CASE WHEN nu > 0 THEN cu / nu::DOUBLE END AS ua,
             CASE WHEN nt > 0 THEN ct / nt::DOUBLE END AS ta FROM a)
SELECT CAST(nu AS BIGINT) AS n_untuned, CAST(nt AS BIGINT) AS n_tuned,
       ua AS untuned_accuracy, ta AS tuned_accuracy, ta - ua AS difference,
       CASE WHEN ta - ua > 0 THEN 'tuned' WHEN ta - ua < 0 THEN 'untuned'
            WHEN ta - ua = 0 THEN 'tie' END AS winner
FROM b
"""


def flower_micro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, micro precision and micro recall of every three-class run."""
    df = read_table(spark, data_dir, "scored_flowers")
    return micro_metrics(df, by=["run_id"])


FLOWER_MICRO_METRICS_SQL = """
SELECT run_id, count(*) AS n,
       count(*) FILTER (WHERE label = prediction) AS n_correct,
       count(*) FILTER (WHERE label = prediction) / count(*)::DOUBLE AS accuracy,
       count(*) FILTER (WHERE label = prediction) / count(*)::DOUBLE AS micro_precision,
       count(*) FILTER (WHERE label = prediction) / count(*)::DOUBLE AS micro_recall
FROM scored_flowers GROUP BY run_id
"""


def flower_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of every three-class run over every class seen in that run."""
    df = read_table(spark, data_dir, "scored_flowers")
    return confusion_counts(df, classes=None, by=["run_id"])


FLOWER_CONFUSION_SQL = """
WITH c AS (SELECT run_id, label AS actual, prediction AS predicted, count(*) AS n
           FROM scored_flowers GROUP BY ALL),
k AS (SELECT DISTINCT run_id, actual AS v FROM c UNION SELECT DISTINCT run_id, predicted FROM c),
g AS (SELECT a.run_id, a.v AS actual, b.v AS predicted FROM k a JOIN k b USING (run_id))
SELECT g.run_id, g.actual, g.predicted, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (run_id, actual, predicted)
"""


def _named_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "scored_flowers")
    return df.select("run_id", "sample_id", decode(F.col("label")).alias("actual_name"),
                     decode(F.col("prediction")).alias("predicted_name"))


def prediction_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species names of the actual and predicted class numbers of every flower prediction."""
    return _named_predictions(spark, data_dir)


_DECODE_SQL = """
CASE {c} WHEN 0.0 THEN 'Aster-minor' WHEN 1.0 THEN 'Aster-media' WHEN 2.0 THEN 'Aster-major' END
"""

PREDICTION_DECODE_SQL = f"""
SELECT run_id, sample_id, {_DECODE_SQL.format(c='label').strip()} AS actual_name,
       {_DECODE_SQL.format(c='prediction').strip()} AS predicted_name
FROM scored_flowers
"""


def misclassified_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flower predictions whose predicted name differs from the actual one, or has no name."""
    named = _named_predictions(spark, data_dir)
    return named.where(F.col("predicted_name").isNull()
                       | ~F.col("actual_name").eqNullSafe(F.col("predicted_name")))


MISCLASSIFIED_FLOWERS_SQL = f"""
SELECT * FROM ({PREDICTION_DECODE_SQL}) d
WHERE predicted_name IS NULL OR actual_name IS DISTINCT FROM predicted_name
"""


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five predictions of every flower run by sample_id, predicted name first."""
    from pyspark.sql import Window

    named = _named_predictions(spark, data_dir)
    w = Window.partitionBy("run_id").orderBy("sample_id")
    # row_number over a run is computed with a per-partition top-k before the shuffle
    # (Spark's WindowGroupLimit), so a large run is not sorted in one task.
    ranked = named.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 5)
    return ranked.select("run_id", "sample_id", "predicted_name", "actual_name")


PREDICTION_PREVIEW_SQL = f"""
SELECT run_id, sample_id, predicted_name, actual_name FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY sample_id) AS rn
  FROM ({PREDICTION_DECODE_SQL}) d) WHERE rn <= 5
"""


def predictions_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One readable line per scored post:
    ``(id) --> prob=[1-p,p], prediction=x.x, label=y.y``, nulls written as 'null'.

    The scored rows are written to ``out_dir/scored`` as Parquet and the lines to
    ``out_dir/lines`` as text files, both by the executors.
    """
    df = read_table(spark, data_dir, "scored_posts")

    def num(c, digits):
        # format_string turns a null into the text "null" cut to the precision ("n" for %.1f),
        # so nulls are spelled out before formatting.
        return F.when(c.isNull(), F.lit("null")).otherwise(F.format_string(f"%.{digits}f", c))

    p = F.col("probability")
    prob = F.when(p.isNull(), F.lit("prob=null")).otherwise(
        F.concat(F.lit("prob=["), num(F.lit(1.0) - p, 6), F.lit(","), num(p, 6), F.lit("]")))
    line = F.concat(F.lit("("), F.col("post_id").cast("string"), F.lit(") --> "), prob,
                    F.lit(", prediction="), num(F.col("prediction"), 1),
                    F.lit(", label="), num(F.col("label"), 1))
    report = df.select("run_id", "post_id", line.alias("line"))
    target = out_dir or fresh_dir(spark, "predictions_report")
    df.write.mode("errorifexists").parquet(f"{target}/scored")
    report.write.mode("errorifexists").parquet(f"{target}/report")
    spark.read.parquet(f"{target}/report").select("line").write.mode("errorifexists").text(
        f"{target}/lines")
    return spark.read.parquet(f"{target}/report")


def post_roc_auc_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each scoring run per normalised client source.

    Posts are reduced to the distinct sources of each id first, so re-delivered posts never multiply
    scored rows; a scored row without a post belongs to the null source.
    """
    sources = read_table(spark, data_dir, "posts").select(
        "post_id", source_key(F.col("source")).alias("source")).distinct()
    rows = read_table(spark, data_dir, "scored_posts").join(sources, "post_id", "left").select(
        "run_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), "label",
        F.nanvl("probability", F.lit(None).cast("double")).alias("probability"))
    source = F.when(F.col("_source") != "", F.substr("_source", F.lit(2)))
    return roc_auc(rows, by=["run_id", "_source"]).select(
        "run_id", source.alias("source"), "n_pos", "n_neg", "auc")


def post_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and false-positive rate of each run at every possible cut-off."""
    rows = read_table(spark, data_dir, "scored_posts").where(
        F.col("label").isin(0.0, 1.0) & F.col("probability").isNotNull()
        & ~F.isnan("probability"))
    flagged, hits = F.col("n_flagged"), F.col("n_true_positive")
    return counts_from_above(rows, ["run_id"], "probability", "label").select(
        "run_id", F.col("_s").alias("threshold"), "n_flagged", "n_true_positive",
        (hits / flagged).alias("precision"),
        F.try_divide(hits, F.col("_pos")).alias("recall"),
        F.try_divide(flagged - hits, F.col("_neg")).alias("false_positive_rate"))


POST_THRESHOLD_CURVE_SQL = """
WITH r AS (SELECT run_id, probability AS t, count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS p
           FROM scored_posts WHERE label IN (0.0, 1.0) AND probability IS NOT NULL
             AND NOT isnan(probability) GROUP BY ALL),
c AS (SELECT run_id, t, sum(n) OVER w AS f, sum(p) OVER w AS h, sum(p) OVER (PARTITION BY run_id) AS pos,
             sum(n - p) OVER (PARTITION BY run_id) AS neg
      FROM r WINDOW w AS (PARTITION BY run_id ORDER BY t DESC))
SELECT run_id, t AS threshold, f::BIGINT AS n_flagged, h::BIGINT AS n_true_positive, h / f AS precision,
       CASE WHEN pos > 0 THEN h / pos END AS recall,
       CASE WHEN neg > 0 THEN (f - h) / neg END AS false_positive_rate
FROM c
"""
