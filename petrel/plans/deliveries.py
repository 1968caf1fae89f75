"""Reports on delivered measurement files, made before anyone uses them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.functions.labels import FLOWER_FEATURES, decode, encode
from petrel.operators.linear import LinearModel, argmax_class, class_margins
from petrel.session import fresh_dir
from petrel.sources import measure_lines as ml


def delivery_report(lines: DataFrame, model: LinearModel, out_dir: str | None = None) -> DataFrame:
    """How many lines of each measurement file are readable, and how often a stored model names their species.

    ``lines`` has ``file_name``, ``line_no`` and ``line``, for example from ``read_text_lines``. Every line
    is written to ``out_dir/lines`` with the reason why it is unreadable or the predicted species. The
    report has one row per file: ``n_lines`` that are not empty, ``n_readable``, ``n_known`` readable ones of
    a species that the model knows, ``n_correct`` of them predicted as their own species, and ``accuracy``
    (null without known lines).
    """
    target = out_dir or fresh_dir(lines.sparkSession, "delivery_report")
    readable = F.col("reason").isNull()
    best = argmax_class(class_margins(model, [F.col(c) for c in FLOWER_FEATURES]), model.classes)
    ml.parse_lines(lines).select(
        "file_name", "line_no", "reason", F.when(readable, F.col("species")).alias("species"),
        F.when(readable, encode(F.col("species"))).alias("label"), F.when(readable, best).alias("prediction"),
    ).withColumn("predicted_name", decode(F.col("prediction"))).write.parquet(f"{target}/lines")
    counts = lines.sparkSession.read.parquet(f"{target}/lines").groupBy("file_name").agg(
        F.count_if(~F.col("reason").eqNullSafe("empty")).alias("n_lines"), F.count_if(readable).alias("n_readable"),
        F.count("label").alias("n_known"), F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"))
    return counts.select("*", F.try_divide("n_correct", "n_known").alias("accuracy"))


# The report, restated over the table of delivered lines.
DELIVERY_REPORT_SQL = """
WITH w AS (SELECT class_index AS c, list(weight ORDER BY feature_index) AS w
           FROM model_weights WHERE model_id = 201 GROUP BY class_index),
f AS (SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM raw_lines
      WHERE file_name LIKE 'landing/measures/%'),
r AS (SELECT *, len(f) = 5 AND f[5] <> '' AND list_bool_and(list_transform(f[1:4],
        lambda x: regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]+)?'))) AS ok FROM f),
x AS (SELECT file_name, line_no, list_transform(f[1:4], lambda v: v::DOUBLE) AS x,
             list_position(['aster-minor', 'aster-media', 'aster-major'], lower(trim(f[5]))) - 1 AS label
      FROM r WHERE ok),
p AS (SELECT file_name, line_no, any_value(label) AS label,
             first(c ORDER BY w[1] + w[2] * x[1] + w[3] * x[2] + w[4] * x[3] + w[5] * x[4] DESC, c) AS best
      FROM x, w GROUP BY ALL)
SELECT file_name, count(*) FILTER (WHERE f <> ['']) AS n_lines, count(*) FILTER (WHERE ok) AS n_readable,
       count(label) AS n_known, count(*) FILTER (WHERE label = best) AS n_correct,
       CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = best) / count(label) END AS accuracy
FROM r LEFT JOIN p USING (file_name, line_no) GROUP BY file_name
"""
