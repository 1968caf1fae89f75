"""Fitting jobs: the text model's weights, a stored pipeline, and the numeric classifiers."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from petrel.functions.keys import is_training
from petrel.operators.metrics import confusion_counts
from petrel.operators.train import (binary_weights_table, fit_multiclass, fit_text_classifier,
                                    predict_multiclass, save_model)
from petrel.plans.posts import posts, usable_posts
from petrel.session import fresh_dir
from petrel.sources.tables import read_table

MEASUREMENT_FEATURES = ["f1", "f2", "f3", "f4"]
LINEITEM_FEATURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def training_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_posts(posts(spark, data_dir), "train").select("post_id", "label", "text")


def post_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit tokenizer, 1000-bucket term hashing and L2 logistic regression (0.01, 10 iterations)
    on the training posts and export ``(feature_index, weight)``, -1 being the intercept."""
    model = fit_text_classifier(training_posts(spark, data_dir), check=False)
    return binary_weights_table(spark, model.stages[-1])


def post_model_save(spark: SparkSession, data_dir: str, path: str | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Fit the text model and store all of its stages at ``path`` (an existing path fails unless
    ``overwrite``). Returns the stored stages as ``(path, stage, stage_type, uid)``."""
    model = fit_text_classifier(training_posts(spark, data_dir), check=False)
    target = path or fresh_dir(spark, "post_model")
    save_model(model, target, overwrite)
    rows = [(target, i, type(s).__name__, s.uid) for i, s in enumerate(model.stages)]
    schema = StructType([StructField("path", StringType(), False),
                         StructField("stage", IntegerType(), False),
                         StructField("stage_type", StringType(), False),
                         StructField("uid", StringType(), False)])
    return spark.createDataFrame(rows, schema)


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-feature labelled measurements derived from the embeddings: the class ``c`` is the
    embedding label modulo 3, planted into the first four elements with known offsets."""
    df = read_table(spark, data_dir, "embeddings")
    e = [F.col("embedding")[i].cast("double") for i in range(4)]
    c = (F.col("label") % 3).cast("double")
    ok = F.col("label").isNotNull() & (F.size("embedding") >= 4)
    for x in e:
        ok = ok & x.isNotNull()
    return df.where(ok).select(
        F.col("vec_id").alias("id"),
        (8 * e[0] + c).alias("f1"), (4 * e[1] - 0.5 * c).alias("f2"),
        (2 * e[2] + 0.25 * c).alias("f3"), (e[3] + 0.125 * c).alias("f4"),
        c.alias("label"))


def measurements_fixture_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised three-class logistic regression on the derived measurements, split by id;
    returns training and test sizes and held-out accuracy."""
    rows = measurements(spark, data_dir).withColumn("_train", is_training(F.col("id")))
    model = fit_multiclass(rows.where("_train"), MEASUREMENT_FEATURES)
    test = predict_multiclass(model, rows.where(~F.col("_train")), MEASUREMENT_FEATURES)
    res = test.agg(F.count(F.lit(1)).alias("n_test"),
                   F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
    n_train = rows.where("_train").count()
    return res.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test",
                      "n_correct",
                      F.try_divide(F.col("n_correct").cast("double"),
                                   F.col("n_test").cast("double")).alias("accuracy"))


def lineitem_flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised multinomial logistic regression of the return flag on quantity, price,
    discount and tax; confusion counts of the held-out line items, zeros included.

    Classes are the distinct flags in ascending order. The split hashes
    ``orderkey:linenumber`` so that repeated rows of one line item stay on one side.
    """
    df = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", *LINEITEM_FEATURES, "l_returnflag")
    cond = F.col("l_returnflag").isNotNull()
    for c in LINEITEM_FEATURES:
        cond = cond & F.col(c).isNotNull()
    df = df.where(cond)
    indexer = StringIndexer(inputCol="l_returnflag", outputCol="label",
                            stringOrderType="alphabetAsc").fit(df)
    rows = indexer.transform(df).withColumn(
        "_train", is_training([F.col("l_orderkey"), F.col("l_linenumber")]))
    model = fit_multiclass(rows.where("_train"), LINEITEM_FEATURES, max_iter=100, tol=1e-6)
    test = predict_multiclass(model, rows.where(~F.col("_train")), LINEITEM_FEATURES)
    classes = [float(i) for i in range(len(indexer.labels))]
    return confusion_counts(test, classes=classes)


def saved_model_rescore(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the text pipeline, store it, load the stored copy and score the test posts with it.

    Returns ``(post_id, label, probability, prediction, abs_diff)`` where ``abs_diff`` is the
    difference between the stored copy's and the in-memory model's class-1 probability for the
    row (zero when the round trip is exact).
    """
    from pyspark.ml.functions import vector_to_array

    from petrel.operators.train import load_model
    from petrel.plans.posts import test_posts

    model = fit_text_classifier(training_posts(spark, data_dir), check=False)
    target = path or fresh_dir(spark, "saved_model")
    save_model(model, target)
    reloaded = load_model(target)
    rows = test_posts(spark, data_dir).select("post_id", "label", "text")
    a = reloaded.transform(rows).select(
        "post_id", "label", "text", vector_to_array("probability").alias("probability"),
        "prediction")
    # The in-memory model scores the same rows in the same projection for the comparison.
    b = model.transform(a.withColumnRenamed("probability", "_p_reloaded")
                        .withColumnRenamed("prediction", "_pred_reloaded"))
    diff = F.abs(F.col("_p_reloaded")[1] - vector_to_array("probability")[1])
    return b.select("post_id", "label", F.col("_p_reloaded").alias("probability"),
                    F.col("_pred_reloaded").alias("prediction"), diff.alias("abs_diff"))
