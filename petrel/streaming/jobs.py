"""Streams over the input tables.

Every stream keeps its progress (and aggregation state) in a checkpoint folder, so a stopped
job restarts where it left off. Sinks are exactly-once: the Parquet file sink commits through
its own log, and ``foreachBatch`` sinks write each micro-batch to a folder named by the batch
id, replacing it when a batch is replayed after a failure, so a replay never duplicates rows.

Each job function runs its stream until the input available at start has been processed
(``availableNow``), then returns the sink table as a DataFrame. ``max_files_per_trigger``
bounds the size of a micro-batch when a table arrives as many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrel.functions.keys import utc_date
from petrel.functions.labels import FLOWER_FEATURES
from petrel.functions.text import hashtags, tokens
from petrel.operators.linear import load_linear_model, sigmoid, with_text_margins
from petrel.plans.posts import MURMUR_1000_MODEL, source_key
from petrel.session import fresh_dir, is_directory, path_exists
from petrel.sources import measure_lines as ml
from petrel.sources import post_csv
from petrel.sources.tables import read_table, table_path


# Bounds the first micro-batch of a stream that starts on a large backlog of files.
DEFAULT_FILES_PER_TRIGGER = 1000


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """A Parquet table read as a stream of its files, with the schema of the table (never
    inferred from the stream). A table stored as a single file is read through its folder with a
    name filter."""
    path = table_path(data_dir, name)
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _per_batch_writer(targets: dict[str, callable]):
    """A foreachBatch function writing each named output of a batch to ``<path>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for path, make in targets.items():
                make(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        finally:
            batch.unpersist()
    return write


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The tables of all micro-batches with their ``batch``; empty if there are none."""
    schema += ", batch bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return _batches(spark, path, schema).drop("batch")


def _newest_writer(path: str):
    """A foreachBatch function that writes each batch's whole table to ``<path>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _newest_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    tables = _batches(spark, path, schema)
    newest = tables.agg(F.max("batch")).first()[0]
    return tables.where(F.col("batch").eqNullSafe(newest)).drop("batch")


def label_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Running counts of posts per (normalised source, label as delivered).

    The aggregation state lives in the checkpoint, so counts survive restarts. Each micro-batch
    writes the current counts to a folder of its own under ``out_dir/counts``, and readers take the
    newest, so they find a whole table at any time.
    """
    target = out_dir or fresh_dir(spark, "label_counts_stream")
    stream = table_stream(spark, data_dir, "posts", max_files_per_trigger)
    counts = stream.groupBy(source_key(F.col("source")).alias("source"), "label").agg(
        F.count(F.lit(1)).alias("n"))

    _run(counts.writeStream.outputMode("complete").foreachBatch(_newest_writer(f"{target}/counts")),
         f"{target}/_checkpoint")
    return _newest_table(spark, f"{target}/counts", "source string, label double, n bigint")


# The final table of label_counts_stream, restated over the whole posts table.
LABEL_COUNTS_SQL = """
SELECT lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')) AS source, label, count(*) AS n
FROM posts GROUP BY 1, 2
"""

MEASURE_ROW_SCHEMA = ("file_name string, line_no bigint, sepal_length double, "
                      "sepal_width double, petal_length double, petal_width double, "
                      "species string")


def measure_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Measurement lines parsed as they arrive: valid rows appended to ``out_dir/rows``, invalid
    lines (file_name, line_no, raw line, reason) to ``out_dir/quarantine``. Each line is judged
    alone, so a micro-batch needs no other lines."""
    target = out_dir or fresh_dir(spark, "measure_ingest_stream")
    stream = table_stream(spark, data_dir, "raw_lines", max_files_per_trigger)
    parsed = ml.parse(stream)
    write = _per_batch_writer({
        f"{target}/rows": ml.valid_rows,
        f"{target}/quarantine": lambda b: b.where(
            F.col("reason").isNotNull() & (F.col("reason") != "empty")).select(
                "file_name", "line_no", "line", "reason"),
    })
    _run(parsed.writeStream.foreachBatch(write), f"{target}/_checkpoint")
    rows = read_batches(spark, f"{target}/rows", MEASURE_ROW_SCHEMA)
    return rows.select("file_name", "line_no", *FLOWER_FEATURES, "species")


POST_ROW_SCHEMA = ("file_name string, line_no bigint, id bigint, label double, source string, "
                   "text string")
POST_REJECT_SCHEMA = "file_name string, line_no bigint, reason string"
#: Folders over which kept lines are dealt by file name, so that a micro-batch reads few of them.
LINE_BUCKETS = 256


def post_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Post CSV files parsed as their lines arrive.

    A delivered file's lines may arrive over several micro-batches, and a record can only be
    read once the lines before it are known. Each micro-batch therefore:

    1. keeps its lines under ``out_dir/lines``, in folders by a hash of the file name;
    2. re-reads the lines of the delivered files it touched, from those folders alone, and parses
       them with the batch parser;
    3. appends their valid records to ``out_dir/rows``, the others to ``out_dir/quarantine`` and
       their names to ``out_dir/files``.

    Readers take each file's records from the newest batch that touched it. Every batch writes to
    folders of its own and replaces them if it is replayed, so the final tables are the same
    whatever the batch boundaries, stops and restarts were.
    """
    target = out_dir or fresh_dir(spark, "post_ingest_stream")
    stream = table_stream(spark, data_dir, "raw_lines", max_files_per_trigger)
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(LINE_BUCKETS)).cast("int").alias("bucket")
    posts_only = stream.where(F.col("file_name").startswith("landing/posts/")).select(
        "file_name", "line_no", "line", bucket)
    line_schema = "file_name string, line_no bigint, line string, batch bigint, bucket int"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/lines/batch={batch_id}")
        lines = spark.read.schema(line_schema).parquet(f"{target}/lines")
        names = f"{target}/files/batch={batch_id}"
        lines.where(F.col("batch") == batch_id).select("file_name").distinct().write.mode(
            "overwrite").parquet(names)
        arrived = spark.read.schema("file_name string").parquet(names)
        buckets = [r.bucket for r in arrived.select(bucket).distinct().collect()]
        if not buckets:
            return
        # A replayed batch must not see lines of later ones.
        touched = lines.where(F.col("bucket").isin(buckets) & (F.col("batch") <= batch_id)).join(
            arrived, "file_name", "left_semi")
        kept: list = []
        parsed = post_csv.parse_records(touched.drop("batch", "bucket"), cached=kept).persist()
        try:
            post_csv.valid_records(parsed).write.mode("overwrite").parquet(
                f"{target}/rows/batch={batch_id}")
            post_csv.rejected_records(parsed).write.mode("overwrite").parquet(
                f"{target}/quarantine/batch={batch_id}")
        finally:
            for df in [parsed, *kept]:
                df.unpersist()

    _run(posts_only.writeStream.foreachBatch(write), f"{target}/_checkpoint")
    return _newest_records(spark, target, "rows", POST_ROW_SCHEMA)


def _newest_records(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    newest = _batches(spark, f"{out_dir}/files", "file_name string").groupBy("file_name").agg(
        F.max("batch").alias("batch"))
    return _batches(spark, f"{out_dir}/{name}", schema).join(
        newest, ["file_name", "batch"], "left_semi").drop("batch")


def post_ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected records of a ``post_ingest_stream`` run: file_name, line_no, reason."""
    return _newest_records(spark, out_dir, "quarantine", POST_REJECT_SCHEMA)


def post_scoring_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Arriving posts with text scored by the stored 1000-bucket text model, appended to
    ``out_dir/scores`` through the exactly-once Parquet file sink. The model is read once per
    run and compiled into the scoring expression."""
    target = out_dir or fresh_dir(spark, "post_scoring_stream")
    model = load_linear_model(read_table(spark, data_dir, "model_weights"), MURMUR_1000_MODEL)
    stream = table_stream(spark, data_dir, "posts", max_files_per_trigger)
    p = sigmoid(F.col("_margin"))
    scored = with_text_margins(stream.where(F.col("text").isNotNull()), {"_margin": model}).select(
        "post_id", F.col("created_at").cast("timestamp").alias("created_at"),
        p.alias("probability"),
        F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))
    _run(scored.writeStream.format("parquet").option("path", f"{target}/scores")
         .outputMode("append"), f"{target}/_checkpoint")
    return spark.read.parquet(f"{target}/scores").select(
        "post_id", "created_at", "probability", "prediction")


TOPIC_SCHEMA = "day date, topic string, n_posts bigint, n_positive bigint, mean_probability double"


def topic_sentiment_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
                           ) -> DataFrame:
    """Daily totals per hashtag of arriving posts, scored by the stored 1000-bucket text model.

    A topic is a token's leading ``#`` with the letters, marks, digits and underscores after it; a
    post counts once for each of its topics. The totals live in the stream's state, so late posts
    and restarts are accounted for; each micro-batch writes the current table to a folder of its own
    under ``out_dir/topics``, and readers take the newest.
    """
    target = out_dir or fresh_dir(spark, "topic_sentiment_stream")
    model = load_linear_model(read_table(spark, data_dir, "model_weights"), MURMUR_1000_MODEL)
    stream = table_stream(spark, data_dir, "posts", max_files_per_trigger)
    scored = with_text_margins(stream.where(F.col("text").isNotNull()), {"_margin": model}).select(
        utc_date(F.col("created_at")).alias("day"), sigmoid(F.col("_margin")).alias("p"),
        F.explode(hashtags(tokens(F.col("text")))).alias("topic"))
    totals = scored.groupBy("day", "topic").agg(
        F.count("*").alias("n_posts"), F.count_if(F.col("p") > 0.5).alias("n_positive"),
        F.avg("p").alias("mean_probability"))
    _run(totals.writeStream.outputMode("complete").foreachBatch(_newest_writer(f"{target}/topics")),
         f"{target}/_checkpoint")
    return _newest_table(spark, f"{target}/topics", TOPIC_SCHEMA)


AUC_SCHEMA = "run_id string, n_pos bigint, n_neg bigint, auc double"
#: Cells into which a probability range from p to 2p is cut.
CELLS_PER_DOUBLING = 256


def score_cell(p: Column) -> Column:
    """Number of the narrow cell that a probability falls in, rising with it.

    Cells shrink towards 0 and 1, so scores that crowd there are still told apart: one cell covers
    0.3 % of the distance to the nearer end.
    """
    def steps(distance: Column) -> Column:
        return F.floor(F.log2(distance) * CELLS_PER_DOUBLING)

    end = 1 << 20
    return F.when(p <= 0, -end).when(p >= 1, end).when(p <= 0.5, steps(p)).otherwise(-steps(1 - p)).cast("int")


def cell_auc(cells: DataFrame) -> DataFrame:
    """Area under ROC of each run from its positive and negative rows per cell, pairs within a cell
    counted half."""
    below = F.coalesce(F.sum("neg").over(Window.partitionBy("run_id").orderBy("cell").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    won = F.col("pos") * (below + F.col("neg") / 2)
    totals = cells.withColumn("won", won).groupBy("run_id").agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum("won").alias("won"))
    pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return totals.select("run_id", "n_pos", "n_neg", F.try_divide("won", pairs).alias("auc"))


def post_auc_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Area under ROC of each scoring run, kept current while scored posts arrive.

    The stream's state is a count of positive and negative rows per run and cell of scores, some ten
    thousand cells for a run of any length; no scored post is kept or read again. Each micro-batch writes the
    current areas to a folder of its own under ``out_dir/auc``, and readers take the newest.
    """
    target = out_dir or fresh_dir(spark, "post_auc_stream")
    p, label = F.col("probability"), F.col("label")
    usable = label.isin(0.0, 1.0) & p.isNotNull() & ~F.isnan(p)
    cells = table_stream(spark, data_dir, "scored_posts", max_files_per_trigger).groupBy(
        "run_id", F.when(usable, score_cell(p)).alias("cell")).agg(
        F.count_if(usable & (label == 1.0)).alias("pos"), F.count_if(usable & (label == 0.0)).alias("neg"))
    write = _newest_writer(f"{target}/auc")
    _run(cells.writeStream.outputMode("complete").foreachBatch(lambda batch, i: write(cell_auc(batch), i)),
         f"{target}/_checkpoint")
    return _newest_table(spark, f"{target}/auc", AUC_SCHEMA)
