"""A scoring stream that changes to a new model version while it runs.

A release folder holds every published version and the order in which they became current:

- ``versions/<name>``: the weights of one version, written once and never changed;
- ``current/<number>.<model id>.<name>``: an empty file per release. The last one names the current
  version. It is created in one step, after its weights are complete, so readers see the old version or
  the new one, never half of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.operators.linear import LinearModel, load_linear_model, sigmoid, with_text_margins
from petrel.plans.posts import MURMUR_100_MODEL, MURMUR_1000_MODEL
from petrel.session import create_empty_file, file_names, fresh_dir
from petrel.sources.tables import read_table
from petrel.streaming.jobs import DEFAULT_FILES_PER_TRIGGER, read_batches, table_stream

SCORE_SCHEMA = "post_id bigint, created_at timestamp, model_id bigint, probability double, prediction double"


def released(spark: SparkSession, releases: str) -> list[tuple[int, str]]:
    """Model id and weights folder of every release, the current one last."""
    names = [name.split(".") for name in sorted(file_names(spark, f"{releases}/current"))]
    return [(int(model), f"{releases}/versions/{version}") for _, model, version in names]


def release(spark: SparkSession, releases: str, weights: DataFrame, model_id: int) -> None:
    """Store one model of a weights table as a new version and make it the current one."""
    version = uuid.uuid4().hex
    weights.where(F.col("model_id") == model_id).write.parquet(f"{releases}/versions/{version}")
    number = len(released(spark, releases)) + 1
    create_empty_file(spark, f"{releases}/current/{number:09d}.{model_id}.{version}")


def current_model(spark: SparkSession, releases: str) -> LinearModel:
    """The version that was released last."""
    model_id, path = released(spark, releases)[-1]
    return load_linear_model(spark.read.parquet(path), model_id)


def score_with_current(spark: SparkSession, releases: str, path: str):
    """A ``foreachBatch`` function that scores posts with the model current at the batch's start.

    Each batch has a folder of its own under ``path``, replaced whole if the batch runs again after a
    failure, so no row is lost or repeated and all rows of a batch have the same model.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        model = current_model(spark, releases)
        p = sigmoid(F.col("_margin"))
        with_text_margins(batch.where(F.col("text").isNotNull()), {"_margin": model}).select(
            "post_id", F.col("created_at").cast("timestamp").alias("created_at"),
            F.lit(model.model_id).cast("bigint").alias("model_id"), p.alias("probability"),
            F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"),
        ).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def post_model_rollout_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Arriving posts scored by the stored 1000-bucket text model, until the 100-bucket one replaces it.

    The second model is released while the stream runs, once its first micro-batch is done; later
    micro-batches use it. Scores go to ``out_dir/scores``, versions to ``out_dir/releases``.
    """
    target = out_dir or fresh_dir(spark, "post_model_rollout_stream")
    releases = f"{target}/releases"
    weights = read_table(spark, data_dir, "model_weights")
    if not released(spark, releases):
        release(spark, releases, weights, MURMUR_1000_MODEL)
    query = (table_stream(spark, data_dir, "posts", max_files_per_trigger).writeStream
             .foreachBatch(score_with_current(spark, releases, f"{target}/scores"))
             .option("checkpointLocation", f"{target}/_checkpoint").trigger(availableNow=True).start())
    while not query.lastProgress and not query.awaitTermination(0.1):
        pass
    if released(spark, releases)[-1][0] != MURMUR_100_MODEL:
        release(spark, releases, weights, MURMUR_100_MODEL)
    query.awaitTermination()
    return read_batches(spark, f"{target}/scores", SCORE_SCHEMA)
