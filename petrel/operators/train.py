"""Fitting with ``pyspark.ml``: the hashed-term text classifier and the multiclass model.

The estimators are Spark's own (distributed L-BFGS / OWL-QN over tree-aggregated gradients); this
module fixes their settings, checks inputs before fitting and turns fitted models into tables.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Tokenizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from petrel.session import ensure_writable
from petrel.sources.tables import spread

# Settings of the text classifier: hashing width, L2 penalty and iteration cap.
TEXT_WIDTH = 1000
TEXT_REG_PARAM = 0.01
TEXT_MAX_ITER = 10


def usable_binary_rows(df: DataFrame, text: str = "text", label: str = "label") -> DataFrame:
    """Rows a binary text model may learn from: non-null text and a label of exactly 0 or 1."""
    return df.where(F.col(text).isNotNull() & F.col(label).isin(0.0, 1.0))


def check_binary_rows(df: DataFrame, text: str = "text", label: str = "label") -> None:
    """Fail when a table that is about to be fitted holds a row that must be rejected."""
    bad = df.where(F.col(text).isNull() | ~F.coalesce(F.col(label).isin(0.0, 1.0), F.lit(False)))
    if not bad.isEmpty():
        raise ValueError("training rows include null text or a label other than 0/1; "
                         "filter them with usable_binary_rows first")


def text_stages(width: int = TEXT_WIDTH, reg_param: float = TEXT_REG_PARAM,
                max_iter: int = TEXT_MAX_ITER, text: str = "text", label: str = "label"):
    """Tokenizer, term hashing and logistic regression, unfitted."""
    tok = Tokenizer(inputCol=text, outputCol="words")
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=width)
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                            regParam=reg_param, family="binomial")
    return tok, tf, lr


def fit_text_classifier(train: DataFrame, width: int = TEXT_WIDTH,
                        reg_param: float = TEXT_REG_PARAM, max_iter: int = TEXT_MAX_ITER,
                        text: str = "text", label: str = "label",
                        check: bool = True) -> PipelineModel:
    """Fit tokenizer, term hashing and binary logistic regression as one pipeline."""
    if check:
        check_binary_rows(train, text, label)
    tok, tf, lr = text_stages(width, reg_param, max_iter, text, label)
    # The estimator goes over its rows twice before it keeps them in its own form.
    hashed = tf.transform(tok.transform(spread(train))).select(label, "features").persist()
    try:
        return PipelineModel(stages=[tok, tf, lr.fit(hashed)])
    finally:
        hashed.unpersist()


def score_text(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Scored rows: the kept columns, ``probability`` as ``[1-p, p]`` and ``prediction``."""
    from pyspark.ml.functions import vector_to_array

    out = model.transform(df)
    return out.select(*keep, vector_to_array("probability").alias("probability"),
                      F.col("prediction").cast("double").alias("prediction"))


def with_probabilities(df: DataFrame, models: list[LogisticRegressionModel], column: str) -> DataFrame:
    """``df`` with the class-1 probability by each of the binary models as an array, in their order."""
    from pyspark.ml.functions import vector_to_array

    names = [f"_{column}_{k}" for k in range(len(models))]
    found = df
    for name, model in zip(names, models):
        # Without names for its other outputs a model writes the probability only.
        found = model.copy({model.probabilityCol: name, model.rawPredictionCol: "",
                            model.predictionCol: ""}).transform(found)
    return found.withColumn(column, F.array(*(vector_to_array(n)[1] for n in names))).drop(*names)


def binary_weights_table(spark: SparkSession, lr_model: LogisticRegressionModel) -> DataFrame:
    """``(feature_index, weight)``: -1 for the intercept, then one row per feature."""
    rows = [(-1, float(lr_model.intercept))]
    rows += [(i, float(w)) for i, w in enumerate(lr_model.coefficients.toArray())]
    schema = StructType([StructField("feature_index", IntegerType(), False),
                         StructField("weight", DoubleType(), False)])
    return spark.createDataFrame(rows, schema)


def fit_multiclass(train: DataFrame, features: list[str], label: str = "label",
                   max_iter: int = 100, tol: float = 1e-6,
                   reg_param: float = 0.0) -> LogisticRegressionModel:
    """Unpenalised multinomial logistic regression with intercepts.

    The defaults suit predictions. Where the coefficients themselves are the product, ask for more
    iterations and a smaller tolerance: each iteration is a pass over the data.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid="error").transform(spread(train))
    lr = LogisticRegression(featuresCol="features", labelCol=label, family="multinomial",
                            regParam=reg_param, maxIter=max_iter, tol=tol, fitIntercept=True)
    return lr.fit(assembled)


def predict_multiclass(model: LogisticRegressionModel, df: DataFrame,
                       features: list[str]) -> DataFrame:
    """Rows with ``prediction`` (the highest-scoring class) appended."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid="error").transform(df)
    return model.transform(assembled).drop("features", "rawPrediction", "probability")


def likelihood_slope(model: LogisticRegressionModel, df: DataFrame, features: list[str],
                     label: str = "label") -> float:
    """The steepest partial derivative of the mean log-likelihood by a weight or intercept.

    Each feature is measured in its standard deviations, so that units do not matter.
    """
    from pyspark.ml.functions import vector_to_array

    scored = VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
    scored = model.transform(scored).withColumn("_p", vector_to_array("probability"))
    slopes = []
    for c in range(model.numClasses):
        miss = (F.col(label) == c).cast("double") - F.col("_p")[c]
        slopes += [F.abs(F.avg(miss)), *(
            F.abs(F.try_divide(F.avg(miss * F.col(f)), F.stddev_samp(f))) for f in features)]
    return max(x or 0.0 for x in scored.agg(*(s.alias(f"s{k}") for k, s in enumerate(slopes))).first())


def fit_to_slope(train: DataFrame, features: list[str], slope: float = 1e-4, label: str = "label"
                 ) -> LogisticRegressionModel:
    """An unpenalised fit that went on until ``likelihood_slope`` is at most ``slope``.

    This rule also ends where a class is separable and its weights would grow for ever.
    """
    tol = 1e-6
    while tol > 1e-15:
        model = fit_multiclass(train, features, label, max_iter=1000, tol=tol)
        if likelihood_slope(model, train, features, label) <= slope:
            return model
        tol /= 100
    raise RuntimeError(f"the fit does not reach a slope of {slope}")


def multiclass_pipeline(model: LogisticRegressionModel, features: list[str]) -> PipelineModel:
    """The fitted model with the step that packs its features, to store and load as one."""
    return PipelineModel(stages=[VectorAssembler(inputCols=list(features), outputCol="features",
                                                 handleInvalid="error"), model])


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel,
                      terms: list[str], relative_to: int | None = None) -> DataFrame:
    """``(class_index, term, weight)`` with the intercept as term 'intercept'.

    With ``relative_to`` set, every other class is exported as its difference from that class,
    the form of older exports that fix one class at zero.
    """
    mat = model.coefficientMatrix.toArray()
    icp = model.interceptVector.toArray()
    rows = []
    for c in range(mat.shape[0]):
        if relative_to is not None and c == relative_to:
            continue
        base_w = mat[relative_to] if relative_to is not None else 0.0 * mat[c]
        base_i = icp[relative_to] if relative_to is not None else 0.0
        rows.append((c, "intercept", float(icp[c] - base_i)))
        for t, w in zip(terms, mat[c] - base_w):
            rows.append((c, t, float(w)))
    schema = StructType([StructField("class_index", IntegerType(), False),
                         StructField("term", StringType(), False),
                         StructField("weight", DoubleType(), False)])
    return spark.createDataFrame(rows, schema)


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Store every fitted stage so another job can load the pipeline and score without refitting."""
    spark = SparkSession.getActiveSession()
    ensure_writable(spark, path, overwrite)
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
