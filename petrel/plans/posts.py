"""Labelled posts: profiling, folds, tokens and term counts, and scoring with stored models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrel.functions.keys import fold_of
from petrel.functions.text import WHITE_SPACE, hashtags, tokens, with_term_counts
from petrel.operators.linear import binary_scores, load_linear_model, with_text_margins
from petrel.operators.metrics import roc_auc
from petrel.sources.tables import read_table, spread

# Stored text models: 1000 buckets with the current hashing, 1000 with the older string-hash
# buckets, 100 with the current hashing.
MURMUR_1000_MODEL = 101
JAVA_1000_MODEL = 102
MURMUR_100_MODEL = 103

_FOLD_SQL = "(('0x' || substr(md5('fold:' || CAST(post_id AS VARCHAR)), 1, 8))::BIGINT % 3)::INT"


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def source_key(source) -> F.Column:
    """Client source with surrounding white space removed and lower-cased; null stays null."""
    return F.lower(F.trim(source, F.lit(WHITE_SPACE)))


def post_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (dataset, label as delivered) with the share of the dataset's rows."""
    counts = posts(spark, data_dir).groupBy("dataset", "label").agg(
        F.count(F.lit(1)).alias("n"))
    # The window runs over the small grouped result, one row per label value.
    total = F.sum("n").over(Window.partitionBy("dataset"))
    return counts.select("dataset", "label", "n", (F.col("n") / total).alias("share"))


POST_LABEL_COUNTS_SQL = """
SELECT dataset, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM posts GROUP BY dataset, label
"""


def label_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and positive-label share per normalised client source."""
    df = posts(spark, data_dir)
    agg = df.groupBy(source_key(F.col("source")).alias("source")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label").isin(0.0, 1.0)).alias("n_labelled"),
        F.count_if(F.col("label") == 1.0).alias("n_positive"),
    )
    return agg.select("source", "n_rows", "n_labelled", "n_positive",
                      F.try_divide(F.col("n_positive").cast("double"),
                                   F.col("n_labelled").cast("double")).alias("positive_share"))


LABEL_SHARE_BY_SOURCE_SQL = """
SELECT lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')) AS source, count(*) AS n_rows,
       count(*) FILTER (WHERE label IN (0.0, 1.0)) AS n_labelled,
       count(*) FILTER (WHERE label = 1.0) AS n_positive,
       CASE WHEN count(*) FILTER (WHERE label IN (0.0, 1.0)) > 0 THEN
         (count(*) FILTER (WHERE label = 1.0)) / (count(*) FILTER (WHERE label IN (0.0, 1.0)))::DOUBLE
       END AS positive_share
FROM posts GROUP BY 1
"""


def post_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: rows, rows with null text, rows with an unusable label, usable rows."""
    df = posts(spark, data_dir)
    null_text = F.col("text").isNull()
    bad_label = ~null_text & ~F.coalesce(F.col("label").isin(0.0, 1.0), F.lit(False))
    return df.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(null_text).alias("n_null_text"),
        F.count_if(bad_label).alias("n_bad_label"),
        F.count_if(~null_text & ~bad_label).alias("n_usable"),
    )


POST_VALIDATION_REPORT_SQL = """
SELECT dataset, count(*) AS n_rows, count(*) FILTER (WHERE text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE text IS NOT NULL AND (label IS NULL OR label NOT IN (0.0, 1.0)))
         AS n_bad_label,
       count(*) FILTER (WHERE text IS NOT NULL AND label IN (0.0, 1.0)) AS n_usable
FROM posts GROUP BY dataset
"""


def usable_posts(df: DataFrame, dataset: str | None = None) -> DataFrame:
    """Rows with non-null text and a label of exactly 0 or 1, optionally of one dataset."""
    rows = df.where(F.col("text").isNotNull() & F.col("label").isin(0.0, 1.0))
    return rows.where(F.col("dataset") == dataset) if dataset else rows


def check_folds(fold_counts: DataFrame, num_folds: int = 3) -> None:
    """Fail when any fold lacks a class; ``fold_counts`` is the small (fold, label, n) table."""
    seen = {(r["fold"], r["label"]) for r in fold_counts.where(F.col("n") > 0).collect()}
    missing = [(f, c) for f in range(num_folds) for c in (0.0, 1.0) if (f, c) not in seen]
    if missing:
        raise ValueError(f"cross-validation folds lack a class: {missing}")


def post_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (fold, label) of the training posts; fails when a fold lacks a class."""
    rows = usable_posts(posts(spark, data_dir), "train")
    counts = rows.groupBy(fold_of(F.col("post_id")).alias("fold"), "label").agg(
        F.count(F.lit(1)).alias("n"))
    # At most one row per (fold, label): read once, checked, and handed back as a table.
    small = counts.collect()
    result = spark.createDataFrame(small, counts.schema)
    check_folds(result)
    return result


POST_FOLDS_SQL = f"""
SELECT {_FOLD_SQL} AS fold, label, count(*) AS n FROM posts
WHERE dataset = 'train' AND label IN (0.0, 1.0) AND text IS NOT NULL GROUP BY ALL
"""


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test posts whose exact text also occurs among training posts.

    Posts are reduced to one row per distinct text, with its test posts and whether training has
    it, so a text repeated a million times costs one row and the table is read once.
    """
    texts = posts(spark, data_dir).where(F.length("text") > 0).groupBy("text").agg(
        F.count_if(F.col("dataset") == "test").alias("n"),
        F.bool_or(F.col("dataset") == "train").alias("leaks"))
    return texts.where("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_test"),
        F.coalesce(F.sum(F.when(F.col("leaks"), F.col("n"))), F.lit(0)).alias("n_leaking"),
        F.count_if("leaks").alias("n_texts"))


TRAIN_TEST_OVERLAP_SQL = """
WITH p AS (SELECT * FROM posts WHERE text IS NOT NULL AND length(text) > 0),
t AS (SELECT text, count(*) AS n FROM p WHERE dataset = 'test' GROUP BY text),
l AS (SELECT * FROM t WHERE text IN (SELECT text FROM p WHERE dataset = 'train'))
SELECT (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM t) AS n_test,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM l) AS n_leaking,
       (SELECT count(*) FROM l) AS n_texts
"""


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token list and token count of every post with text."""
    df = posts(spark, data_dir).where(F.col("text").isNotNull())
    toks = tokens(F.col("text"))
    return df.select("post_id", toks.alias("tokens"), F.size(toks).alias("n_tokens"))


def _term_counts(spark: SparkSession, data_dir: str, scheme: str, width: int) -> DataFrame:
    df = spread(posts(spark, data_dir).where(F.col("text").isNotNull()))
    counted = with_term_counts(df.select("post_id", tokens(F.col("text")).alias("words")),
                               width, scheme)
    # explode alone would first filter on the size of the term list, which hashes every text again.
    entries = counted.select("post_id", F.explode_outer("terms").alias("_e"))
    return entries.where(F.col("_e").isNotNull()).select(
        "post_id", F.col("_e.bucket").alias("bucket"), F.col("_e.tf").alias("tf"))


def post_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts in 1000 buckets with the current term hashing; one row per bucket used."""
    return _term_counts(spark, data_dir, "murmur3", 1000)


def post_term_counts_java(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts in 1000 buckets with the older string-hash-code buckets."""
    return _term_counts(spark, data_dir, "java", 1000)


def bucket_collisions(spark: SparkSession, data_dir: str,
                      widths: tuple[int, ...] = (100, 500, 1000)) -> DataFrame:
    """For each hashing width, how many distinct tokens fall into each bucket.

    Distinct tokens come from an aggregation, combined per task before the shuffle, so a very
    common token costs one row per task.
    """
    df = posts(spark, data_dir).where(F.col("text").isNotNull())
    vocab = df.select(F.explode(tokens(F.col("text"))).alias("token")).distinct().select(
        F.array("token").alias("words"))
    for w in widths:
        vocab = with_term_counts(vocab, w, name=f"_{w}")
    per_width = vocab.select(F.explode(F.array(*[
        F.struct(F.lit(w).cast("int").alias("width"),
                 F.get(F.col(f"_{w}"), F.lit(0))["bucket"].alias("bucket")) for w in widths]))
        .alias("_wb"))
    return per_width.groupBy(F.col("_wb.width").alias("width"),
                             F.col("_wb.bucket").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_tokens"))


def post_weight_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms behind each hash bucket of the stored text model, the most frequent first.

    One row per distinct term of all posts, with the weight of its bucket, its occurrences and its
    share of the bucket. Terms are counted before anything else, so a common term is one row.
    """
    model = load_linear_model(read_table(spark, data_dir, "model_weights"), MURMUR_1000_MODEL)
    df = spread(posts(spark, data_dir).where(F.col("text").isNotNull()).select("text"))
    terms = df.select(F.explode(tokens(F.col("text"))).alias("term")).groupBy("term").agg(
        F.count("*").alias("n"))
    hashed = with_term_counts(terms.withColumn("words", F.array("term")), model.num_features)
    placed = hashed.select(F.get("terms", F.lit(0))["bucket"].alias("bucket"), "term", "n")
    bucket = Window.partitionBy("bucket")
    return placed.select(
        "bucket", F.get(F.lit(np.array(model.weights[1])), F.col("bucket")).alias("weight"), "term", "n",
        (F.col("n") / F.sum("n").over(bucket)).alias("share"),
        F.row_number().over(bucket.orderBy(F.desc("n"), "term")).alias("rank"))


def post_hashtag_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hashtag: how many the stored text model calls positive, how many are labelled so, and
    how often the two agree. A post counts once for each of its hashtags."""
    model = load_linear_model(read_table(spark, data_dir, "model_weights"), MURMUR_1000_MODEL)
    rows = spread(posts(spark, data_dir).where(F.col("text").isNotNull()).select("text", "label"))
    topics = with_text_margins(rows, {"_margin": model}).select(
        F.when(F.col("label").isin(0.0, 1.0), F.col("label") == 1.0).alias("actual"),
        (F.col("_margin") > 0).alias("predicted"),
        F.explode_outer(hashtags(tokens(F.col("text")))).alias("topic")).where(F.col("topic").isNotNull())
    counts = topics.groupBy("topic").agg(
        F.count("*").alias("n_posts"), F.count_if("predicted").alias("n_predicted_positive"),
        F.count("actual").alias("n_labelled"), F.count_if("actual").alias("n_positive"),
        F.count_if(F.col("actual") == F.col("predicted")).alias("n_correct"))
    return counts.select(
        "topic", "n_posts", "n_predicted_positive", "n_labelled", "n_positive",
        F.try_divide("n_positive", "n_labelled").alias("positive_share"), "n_correct")


def test_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(posts(spark, data_dir).where(
        (F.col("dataset") == "test") & F.col("text").isNotNull()))


def _score_with_stored(spark: SparkSession, data_dir: str, rows: DataFrame,
                       model_id: int) -> DataFrame:
    model = load_linear_model(read_table(spark, data_dir, "model_weights"), model_id)
    _, prob, pred = binary_scores(F.col("_margin"))
    return with_text_margins(rows, {"_margin": model}).select(
        *rows.columns, prob.alias("probability"), pred.alias("prediction"))


def post_scores_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test posts scored with the stored 1000-bucket model: ``[1-p, p]`` and the prediction."""
    scored = _score_with_stored(spark, data_dir, test_posts(spark, data_dir), MURMUR_1000_MODEL)
    return scored.select("post_id", "label", "text", "probability", "prediction")


def post_scores_java_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test posts scored with the stored model built on string-hash-code buckets."""
    scored = _score_with_stored(spark, data_dir, test_posts(spark, data_dir), JAVA_1000_MODEL)
    return scored.select("post_id", "label", "probability", "prediction")


def post_reload_and_score(spark: SparkSession, data_dir: str,
                          out_path: str | None = None) -> DataFrame:
    """Load the stored binary text model (no refit) and score the test posts; the scored rows are
    written to ``out_path`` (a new folder under the checkpoint root when not given) and returned
    from there."""
    from petrel.session import fresh_dir

    scored = _score_with_stored(spark, data_dir, test_posts(spark, data_dir), MURMUR_1000_MODEL)
    target = out_path or fresh_dir(spark, "post_scores")
    scored.select("post_id", "label", "text", "probability", "prediction").write.mode(
        "errorifexists").parquet(target)
    return spark.read.parquet(target)


def post_fixed_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every stored text model on the training and test posts, without fitting.

    The models are three margin columns of one projection over a single scan.
    """
    weights = read_table(spark, data_dir, "model_weights")
    models = {f"_z{m}": load_linear_model(weights, m)
              for m in (MURMUR_1000_MODEL, JAVA_1000_MODEL, MURMUR_100_MODEL)}
    rows = spread(usable_posts(posts(spark, data_dir)).select("dataset", "label", "text"))
    preds = [F.struct(F.lit(m.name).alias("model_name"),
                      F.when(F.col(z) > 0, 1.0).otherwise(0.0).alias("pred"))
             for z, m in models.items()]
    long = with_text_margins(rows, models).select("dataset", "label",
                                                  F.explode(F.array(*preds)).alias("_m"))
    agg = long.groupBy(F.col("_m.model_name").alias("model_name"), "dataset").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_m.pred") == F.col("label")).alias("n_correct"))
    return agg.select("model_name", "dataset", "n", "n_correct",
                      (F.col("n_correct") / F.col("n")).alias("accuracy"))


def fold_auc_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the stored murmur3 text models (1000 and 100 buckets) on every training fold.

    Margins are rounded to ten decimals, so that equal sums of weights tie however they were added.
    """
    weights = read_table(spark, data_dir, "model_weights")
    models = {f"_z{m}": load_linear_model(weights, m)
              for m in (MURMUR_1000_MODEL, MURMUR_100_MODEL)}
    rows = spread(usable_posts(posts(spark, data_dir), "train").select(
        fold_of(F.col("post_id")).alias("fold"), "label", "text"))
    margins = [F.struct(F.lit(m.model_id).cast("bigint").alias("model_id"),
                        F.round(z, 10).alias("z"))
               for z, m in models.items()]
    long = with_text_margins(rows, models).select(
        "fold", "label", F.explode(F.array(*margins)).alias("_m")).select(
        F.col("_m.model_id").alias("model_id"), "fold", "label", F.col("_m.z").alias("z"))
    auc = roc_auc(long, score="z", label="label", by=["model_id", "fold"])
    return auc.select("model_id", "fold", "n_pos", "n_neg", "auc")


_WS_SQL = "'[ \\t\\n\\x0B\\f\\r]'"
_TOKENS_CTE_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, post_id, text,
                  regexp_replace(lower(text), {_WS_SQL[:-1]}+$', '') AS s
           FROM posts WHERE text IS NOT NULL),
k AS (SELECT rid, post_id, CASE WHEN length(text) > 0 AND s = '' THEN []::VARCHAR[]
                                ELSE regexp_split_to_array(s, {_WS_SQL}) END AS tokens FROM t)
"""

POST_TOKENS_SQL = _TOKENS_CTE_SQL + """
SELECT post_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM k
"""

POST_TERM_COUNTS_JAVA_SQL = _TOKENS_CTE_SQL + """,
u AS (SELECT rid, post_id, unnest(tokens) AS token FROM k),
h AS (SELECT rid, post_id, list_reduce([0::BIGINT] || flatten(list_transform(
          regexp_extract_all(token, '.'), lambda c: CASE WHEN unicode(c) > 65535
            THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
            ELSE [unicode(c)] END)), lambda acc, x: (acc * 31 + x) % 4294967296) AS hu FROM u),
b AS (SELECT rid, post_id,
             CAST((((CASE WHEN hu >= 2147483648 THEN hu - 4294967296 ELSE hu END) % 1000) + 1000)
                  % 1000 AS INTEGER) AS bucket FROM h)
SELECT post_id, bucket, CAST(count(*) AS DOUBLE) AS tf FROM b GROUP BY rid, post_id, bucket
"""
