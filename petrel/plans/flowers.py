"""Labelled flower measurements: profile, encode, split, score with the stored model, fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrel.functions.keys import SPLIT_SALT, split_part
from petrel.functions.labels import FLOWER_FEATURES, encode, strict_encode
from petrel.operators.linear import argmax_class, class_margins, load_linear_model, softmax
from petrel.operators.metrics import confusion_counts
from petrel.sources.tables import read_table

FLOWER_MODEL_ID = 201

_SPECIES_CASE_SQL = """CASE lower(regexp_replace(species, '^\\s+|\\s+$', '', 'g'))
  WHEN 'aster-minor' THEN 0.0 WHEN 'aster-media' THEN 1.0 WHEN 'aster-major' THEN 2.0 END"""
_SPLIT_SQL = ("CASE WHEN ('0x' || substr(md5('11:' || CAST(sample_id AS VARCHAR)), 1, 8))"
              "::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END")
_COMPLETE_SQL = ("sepal_length IS NOT NULL AND sepal_width IS NOT NULL "
                 "AND petal_length IS NOT NULL AND petal_width IS NOT NULL")


def flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flowers")


def complete(df: DataFrame) -> DataFrame:
    """Rows whose four measurements are all present."""
    cond = None
    for c in FLOWER_FEATURES:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def labelled_flowers(df: DataFrame) -> DataFrame:
    """Rows of a known species with all four measurements, with ``label``; copies stay."""
    return complete(df).withColumn("label", encode(F.col("species"))).where(
        F.col("label").isNotNull())


def flower_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows, copies included, beside the number of distinct samples."""
    df = flowers(spark, data_dir)
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.countDistinct("sample_id").alias("n_samples"))


FLOWER_ROW_COUNT_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples FROM flowers
"""


def flower_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per species value exactly as stored; a null species is its own group."""
    return flowers(spark, data_dir).groupBy("species").agg(F.count(F.lit(1)).alias("n"))


FLOWER_CLASS_COUNTS_SQL = "SELECT species, count(*) AS n FROM flowers GROUP BY species"


def flower_class_counts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The species grouping as Spark SQL over a named view; ``COUNT(species)`` gives the null
    group 0."""
    flowers(spark, data_dir).createOrReplaceTempView("flowers")
    return spark.sql(FLOWER_CLASS_COUNTS_BY_COLUMN_SQL)


FLOWER_CLASS_COUNTS_BY_COLUMN_SQL = (
    "SELECT species, COUNT(species) AS n FROM flowers GROUP BY species")


def flower_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five measurement rows by sample_id (a top-k, not a full sort)."""
    return flowers(spark, data_dir).orderBy("sample_id").limit(5).select(
        "sample_id", *FLOWER_FEATURES, "species")


FLOWER_PREVIEW_SQL = """
SELECT sample_id, sepal_length, sepal_width, petal_length, petal_width, species
FROM flowers ORDER BY sample_id LIMIT 5
"""


def species_encoding(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None,
                     strict: bool = False) -> DataFrame:
    """Class number of every row whose species matches the dictionary after trimming and
    ignoring case. Rows with a null or unknown species are written to ``quarantine_dir`` (a new
    folder under the checkpoint root when not given) or, with ``strict=True``, fail the job."""
    from petrel.session import fresh_dir

    label = strict_encode(F.col("species")) if strict else encode(F.col("species"))
    df = flowers(spark, data_dir).withColumn("label", label)
    if not strict:
        target = quarantine_dir or fresh_dir(spark, "species_quarantine")
        df.where(F.col("label").isNull()).drop("label").write.mode("errorifexists").parquet(
            target)
    return df.where(F.col("label").isNotNull()).select("sample_id", "species", "label")


SPECIES_ENCODING_SQL = f"""
SELECT sample_id, species, label FROM (SELECT sample_id, species, {_SPECIES_CASE_SQL} AS label
FROM flowers) WHERE label IS NOT NULL
"""


def flower_features(spark: SparkSession, data_dir: str,
                    quarantine_dir: str | None = None) -> DataFrame:
    """The four measurements packed into one feature array with the class label.

    Rows with a null measurement or an unknown species are rejected (written to
    ``quarantine_dir`` when given); implausible values stay.
    """
    df = flowers(spark, data_dir)
    if quarantine_dir:
        enc = df.withColumn("label", encode(F.col("species")))
        bad = enc.where(F.col("label").isNull() | F.greatest(
            *[F.col(c).isNull() for c in FLOWER_FEATURES]))
        bad.drop("label").write.mode("errorifexists").parquet(quarantine_dir)
    rows = labelled_flowers(df)
    return rows.select("sample_id", F.array(*FLOWER_FEATURES).alias("features"), "label")


FLOWER_FEATURES_SQL = f"""
SELECT sample_id, [sepal_length, sepal_width, petal_length, petal_width] AS features, label
FROM (SELECT *, {_SPECIES_CASE_SQL} AS label FROM flowers WHERE {_COMPLETE_SQL})
WHERE label IS NOT NULL
"""


def flower_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test part of every labelled sample, exactly 70% of each class, rounded down, training.

    Samples come in the order of their id's md5 hash. A class is ranked in parts, by the first digits of
    the hash, so that no task holds a large class whole.
    """
    samples = labelled_flowers(flowers(spark, data_dir)).select("sample_id", "label").distinct()
    code = F.md5(F.concat_ws(":", F.lit(SPLIT_SALT), F.col("sample_id").cast("string")))
    coded = samples.withColumn("code", code).withColumn("part_of_class", F.substring("code", 1, 4))
    sizes = coded.groupBy("label", "part_of_class").agg(F.count("*").alias("n"))
    in_class = Window.partitionBy("label")
    before = sizes.select(
        "label", "part_of_class", F.sum("n").over(in_class).alias("total"),
        (F.sum("n").over(in_class.orderBy("part_of_class")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.row_number().over(
        Window.partitionBy("label", "part_of_class").orderBy("code", "sample_id"))
    return coded.join(before, ["label", "part_of_class"]).select("sample_id", "label", F.when(
        rank <= F.floor(F.col("total") * 7 / 10), "train").otherwise("test").alias("part"))


FLOWER_STRATIFIED_SPLIT_SQL = f"""
WITH s AS (SELECT DISTINCT sample_id, label FROM (SELECT sample_id, {_SPECIES_CASE_SQL} AS label
           FROM flowers WHERE {_COMPLETE_SQL}) WHERE label IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('11:' || CAST(sample_id AS VARCHAR)))
        AS place, count(*) OVER (PARTITION BY label) AS n FROM s)
SELECT sample_id, label, CASE WHEN place <= 7 * n // 10 THEN 'train' ELSE 'test' END AS part FROM r
"""


def flower_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or test part of every distinct sample, by the md5 hash of its id."""
    ids = flowers(spark, data_dir).select("sample_id").distinct()
    return ids.select("sample_id", split_part(F.col("sample_id")).alias("part"))


FLOWER_SPLIT_SQL = f"SELECT DISTINCT sample_id, {_SPLIT_SQL} AS part FROM flowers"


def flower_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class in the training and test parts."""
    rows = labelled_flowers(flowers(spark, data_dir))
    return rows.groupBy(split_part(F.col("sample_id")).alias("part"), "label").agg(
        F.count(F.lit(1)).alias("n"))


FLOWER_SPLIT_COUNTS_SQL = f"""
SELECT part, label, count(*) AS n FROM (
  SELECT {_SPLIT_SQL} AS part, {_SPECIES_CASE_SQL} AS label FROM flowers WHERE {_COMPLETE_SQL})
WHERE label IS NOT NULL GROUP BY ALL
"""


def _stored_flower_scores(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    model = load_linear_model(read_table(spark, data_dir, "model_weights"), FLOWER_MODEL_ID)
    margins = class_margins(model, [F.col(c) for c in FLOWER_FEATURES])
    return rows.select("*", softmax(margins).alias("probability"),
                       argmax_class(margins, model.classes).alias("prediction"))


def flower_predictions_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and the highest-scoring class of the stored three-class model for
    every row with four measurements, whatever its species (unknown species get a null label)."""
    rows = complete(flowers(spark, data_dir)).withColumn("label", encode(F.col("species")))
    scored = _stored_flower_scores(spark, data_dir, rows)
    return scored.select("sample_id", "label", "probability", "prediction")


def flower_fixed_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of the stored three-class model on the test part of the split."""
    rows = labelled_flowers(flowers(spark, data_dir)).where(
        split_part(F.col("sample_id")) == "test")
    scored = _stored_flower_scores(spark, data_dir, rows)
    return confusion_counts(scored, classes=[0.0, 1.0, 2.0])


_FLOWER_MARGIN_SQL = """
WITH m AS (SELECT class_index AS c,
             max(weight) FILTER (WHERE feature_index = -1) AS b,
             max(weight) FILTER (WHERE feature_index = 0) AS w0,
             max(weight) FILTER (WHERE feature_index = 1) AS w1,
             max(weight) FILTER (WHERE feature_index = 2) AS w2,
             max(weight) FILTER (WHERE feature_index = 3) AS w3
           FROM model_weights WHERE model_id = 201 GROUP BY class_index)
"""

FLOWER_FIXED_MODEL_ACCURACY_SQL = _FLOWER_MARGIN_SQL + f""",
r AS (SELECT row_number() OVER () AS rid, * FROM (
        SELECT sample_id, {_SPECIES_CASE_SQL} AS label, {_SPLIT_SQL} AS part, sepal_length,
               sepal_width, petal_length, petal_width FROM flowers WHERE {_COMPLETE_SQL})
      WHERE label IS NOT NULL AND part = 'test'),
s AS (SELECT rid, label, c, b + w0 * sepal_length + w1 * sepal_width + w2 * petal_length
             + w3 * petal_width AS z FROM r, m),
q AS (SELECT rid, label, min(c) AS pred FROM (
        SELECT rid, label, c, z, max(z) OVER (PARTITION BY rid) AS zmax FROM s)
      WHERE z = zmax GROUP BY rid, label),
g AS (SELECT a::DOUBLE AS actual, b::DOUBLE AS predicted FROM range(3) x(a), range(3) y(b)),
c AS (SELECT label AS actual, pred::DOUBLE AS predicted, count(*) AS n FROM q GROUP BY ALL)
SELECT g.actual, g.predicted, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (actual, predicted)
"""


def relative_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored three-class model with classes 1 and 2 expressed relative to class 0."""
    weights = read_table(spark, data_dir, "model_weights").where(
        F.col("model_id") == FLOWER_MODEL_ID).select("class_index", "feature_index", "weight")
    w = weights.dropDuplicates(["class_index", "feature_index"])
    base = w.where(F.col("class_index") == 0).select(
        "feature_index", F.col("weight").alias("_base"))
    terms = F.element_at(F.array(*[F.lit(t) for t in ("intercept",) + FLOWER_FEATURES]),
                         F.col("feature_index") + 2)
    return (w.where(F.col("class_index") != 0).join(base, "feature_index")
            .select("class_index", terms.alias("term"),
                    (F.col("weight") - F.col("_base")).alias("weight")))


RELATIVE_COEFFICIENTS_SQL = """
WITH w AS (SELECT DISTINCT class_index, feature_index, weight FROM model_weights
           WHERE model_id = 201)
SELECT a.class_index,
       ['intercept', 'sepal_length', 'sepal_width', 'petal_length', 'petal_width'][a.feature_index + 2] AS term,
       a.weight - b.weight AS weight
FROM w a JOIN w b ON a.feature_index = b.feature_index AND b.class_index = 0
WHERE a.class_index <> 0
"""


def training_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_flowers(flowers(spark, data_dir))
    return rows.where(split_part(F.col("sample_id")) == "train")


def flower_coefficients_fit(spark: SparkSession, data_dir: str, out_path: str | None = None,
                            overwrite: bool = False) -> DataFrame:
    """Unpenalised multinomial logistic regression on the training part, exported as
    ``(class_index, term, weight)`` and written to ``out_path`` (a new folder under the
    checkpoint root when not given); an existing path fails unless ``overwrite``."""
    from petrel.operators.train import coefficient_table, fit_multiclass
    from petrel.session import ensure_writable, fresh_dir

    target = out_path or fresh_dir(spark, "flower_coefficients")
    mode = ensure_writable(spark, target, overwrite)
    model = fit_multiclass(training_flowers(spark, data_dir), list(FLOWER_FEATURES), max_iter=500,
                           tol=1e-10)
    coefficient_table(spark, model, list(FLOWER_FEATURES)).write.mode(mode).parquet(target)
    return spark.read.parquet(target)


def flower_coefficients_separable(spark: SparkSession, data_dir: str, out_path: str | None = None,
                                  overwrite: bool = False) -> DataFrame:
    """Unpenalised coefficients, marking classes that a plane separates from the others.

    The fit ends when the log-likelihood is nearly flat: no partial derivative above 1e-4, with
    measurements in standard deviations. The weights of a separable class would grow for ever, so they
    only tell where the fit stopped. Written to ``out_path`` (a new folder under the checkpoint root
    when not given); an existing path fails unless ``overwrite``.
    """
    from petrel.operators.separation import separable_classes
    from petrel.operators.train import coefficient_table, fit_to_slope
    from petrel.session import ensure_writable, fresh_dir

    target = out_path or fresh_dir(spark, "flower_coefficients")
    mode = ensure_writable(spark, target, overwrite)
    rows, features = training_flowers(spark, data_dir), list(FLOWER_FEATURES)
    apart = separable_classes(rows, features, [0.0, 1.0, 2.0])
    weights = coefficient_table(spark, fit_to_slope(rows, features), features)
    weights.withColumn("separable", F.col("class_index").isin([int(c) for c in apart if apart[c]])
                       ).write.mode(mode).parquet(target)
    return spark.read.parquet(target)


def flower_saved_model_scores(spark: SparkSession, data_dir: str, model_path: str | None = None,
                              overwrite: bool = False) -> DataFrame:
    """Held-out flowers scored by the three-class model after storing and loading it.

    The model goes to ``model_path`` (a new folder under the checkpoint root when not given); an
    existing path fails unless ``overwrite``. ``fitted_prediction`` is that of the model before it
    was stored.
    """
    from petrel.operators.train import (fit_multiclass, load_model, multiclass_pipeline,
                                        predict_multiclass, save_model)
    from petrel.session import fresh_dir

    features = list(FLOWER_FEATURES)
    target = model_path or fresh_dir(spark, "flower_model")
    fitted = fit_multiclass(training_flowers(spark, data_dir), features)
    save_model(multiclass_pipeline(fitted, features), target, overwrite)
    test = labelled_flowers(flowers(spark, data_dir)).where(split_part(F.col("sample_id")) == "test")
    before = predict_multiclass(fitted, test, features).withColumnRenamed(
        "prediction", "fitted_prediction")
    return load_model(target).transform(before).select(
        "sample_id", "label", "prediction", "fitted_prediction")


def reduced_flower_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the three-class model on the four measurements and on their two
    principal components, which are taken from the training rows alone."""
    from petrel.operators.pca import fit_components, scores
    from petrel.operators.train import fit_multiclass, predict_multiclass

    rows = labelled_flowers(flowers(spark, data_dir)).withColumn("x", F.array(*FLOWER_FEATURES))
    is_training = split_part(F.col("sample_id")) == "train"
    components = fit_components(rows.where(is_training), "x", len(FLOWER_FEATURES), 2)
    first, second = scores(F.col("x"), components)
    rows = rows.withColumns({"score1": first, "score2": second})
    found = None
    for name, features in {"measurements": list(FLOWER_FEATURES),
                           "components": ["score1", "score2"]}.items():
        model = fit_multiclass(rows.where(is_training), features, max_iter=500, tol=1e-9)
        result = predict_multiclass(model, rows.where(~is_training), features).agg(
            F.count("*").alias("n_test"),
            F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")).select(
            F.lit(name).alias("features"), F.lit(len(features)).alias("n_features"), "n_test",
            "n_correct", F.try_divide("n_correct", F.col("n_test").cast("double")).alias("accuracy"))
        found = result if found is None else found.unionAll(result)
    return found
