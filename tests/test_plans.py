"""Physical plan properties that matter on large inputs."""

from pyspark.sql import functions as F

from petrel.plans import documents, posts, scored


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preview_limits_each_run_before_the_shuffle(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(scored.prediction_preview(spark, data_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines)
               if "WindowGroupLimit" in line and line.rstrip().endswith("Partial")]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(run_id" in line]
    # The partial top-k sits below (is printed after) the exchange on the run.
    assert partial and exchange and exchange[-1] < partial[-1]


def test_labelled_documents_push_filters_and_prune_columns(spark, data_dir):
    rows = documents.labelled_documents(spark, data_dir).select(F.length("text"))
    plan = physical_plan(rows)
    assert "PushedFilters: [IsNotNull(text), IsNotNull(doc_id)]" in plan
    assert "PushedFilters: [In(quality, [0,1]), IsNotNull(doc_id)]" in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert "ReadSchema: struct<doc_id:bigint,quality:int>" in plan


def test_term_counts_hash_each_text_once(spark, tiny_dir):
    assert physical_plan(posts.post_term_counts(spark, tiny_dir)).count("UDF(") == 1
