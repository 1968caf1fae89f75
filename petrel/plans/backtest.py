"""Would a text model have judged each month's posts well, had it learned from all earlier ones?"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.functions.keys import utc_date
from petrel.operators.metrics import roc_auc
from petrel.operators.train import text_stages
from petrel.plans.posts import posts, usable_posts
from petrel.session import fresh_dir, path_exists
from petrel.sources.tables import spread


def post_monthly_backtest(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Accuracy and ROC AUC of each month's posts under a model fitted on all earlier months.

    Months whose earlier posts lack a label are left out. Texts are hashed once for all fits. The
    scored posts of each month are written under ``out_dir`` (a new folder under the checkpoint root
    when not given), and the table is computed from there.
    """
    target = out_dir or fresh_dir(spark, "monthly_backtest")
    tokenizer, hashing, regression = text_stages()
    rows = usable_posts(posts(spark, data_dir)).where(F.col("created_at").isNotNull()).select(
        F.trunc(utc_date(F.col("created_at")), "month").alias("month"), "label", "text")
    features = hashing.transform(tokenizer.transform(spread(rows))).select(
        "month", "label", "features").persist()
    try:
        counts = features.groupBy("month").pivot("label", [0.0, 1.0]).count().na.fill(0).orderBy(
            "month").collect()
        negatives = positives = 0
        for month, n, p in counts:
            if negatives and positives:
                model = regression.fit(features.where(F.col("month") < month))
                model.transform(features.where(F.col("month") == month)).select(
                    F.lit(negatives + positives).cast("bigint").alias("n_train"), "label",
                    F.get(vector_to_array("probability"), F.lit(1)).alias("probability"),
                ).write.parquet(f"{target}/month={month}")
            negatives, positives = negatives + n, positives + p
    finally:
        features.unpersist()
    schema = "month date, n_train bigint, label double, probability double"
    if len(counts) < 2 or not path_exists(spark, target):
        scored = spark.createDataFrame([], schema)
    else:
        scored = spark.read.schema(schema).parquet(target)
    correct = (F.col("probability") > 0.5) == (F.col("label") == 1.0)
    accuracy = scored.groupBy("month").agg(
        F.max("n_train").alias("n_train"), F.count("*").alias("n_test"),
        F.count_if(correct).alias("n_correct"))
    return accuracy.join(roc_auc(scored, by=["month"]), "month").select(
        "month", "n_train", "n_test", "n_correct",
        (F.col("n_correct") / F.col("n_test")).alias("accuracy"), "auc")
