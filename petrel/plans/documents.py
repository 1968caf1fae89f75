"""How well a document's text predicts its quality label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.functions.keys import is_training
from petrel.operators.metrics import confusion_counts
from petrel.operators.train import fit_text_classifier, score_text
from petrel.session import fresh_dir
from petrel.sources.tables import read_table


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with a quality label of 0 or 1 and non-null text: ``(id, label, text)``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    joined = docs.join(labels, "doc_id")
    return (joined.where(F.col("text").isNotNull() & F.col("quality").isin(0, 1))
            .select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label"),
                    "text"))


def document_quality_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hashed-term text model on a key split of labelled documents and count held-out
    outcomes as the four (label, prediction) cells, zeros included.

    The joined rows are written once, to a new folder under the checkpoint root; the fit's passes
    and the scoring read them from there.
    """
    path = fresh_dir(spark, "labelled_documents")
    labelled_documents(spark, data_dir).write.parquet(path)
    rows = spark.read.parquet(path)
    train = rows.where(is_training(F.col("id")))
    test = rows.where(~is_training(F.col("id")))
    model = fit_text_classifier(train, check=False)
    scored = score_text(model, test, ["id", "label"])
    return confusion_counts(scored, classes=[0.0, 1.0], actual_name="label",
                            predicted_name="prediction")
