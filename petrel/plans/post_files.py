"""Delivered post CSV files, read from the line table: typed rows and rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrel.session import fresh_dir, path_exists
from petrel.sources import post_csv
from petrel.sources.tables import read_table

def post_file_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ``(file_name, line_no, id, label, source, text)`` rows of every valid post record.

    Valid rows are appended to ``out_dir/rows`` and rejected records (file_name, line_no of the
    first line, reason) to ``out_dir/quarantine``. Records already present in the target, by
    ``(file_name, line_no)``, are left out, so running again over the same files adds no rows.
    Returns the stored rows.
    """
    target = out_dir or fresh_dir(spark, "post_file_ingest")
    kept: list = []
    parsed = post_csv.parse_records(read_table(spark, data_dir, "raw_lines"), cached=kept)
    parsed = parsed.persist()
    try:
        append_new(spark, post_csv.valid_records(parsed), f"{target}/rows")
        append_new(spark, post_csv.rejected_records(parsed), f"{target}/quarantine")
    finally:
        parsed.unpersist()
        for df in kept:
            df.unpersist()
    return spark.read.parquet(f"{target}/rows").select(
        "file_name", "line_no", "id", "label", "source", "text")


def append_new(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append rows whose ``(file_name, line_no)`` is not yet in the Parquet table at ``path``."""
    if path_exists(spark, path):
        have = spark.read.parquet(path).select("file_name", "line_no")
        rows = rows.join(have, ["file_name", "line_no"], "left_anti")
    rows.write.mode("append").parquet(path)


def post_csv_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every post record that fails validation, by the line number of its first line.

    The list is written to ``out_dir`` (a new folder under the checkpoint root when not given)
    and returned from there, so the cached parse can be released.
    """
    target = out_dir or fresh_dir(spark, "post_csv_rejects")
    kept: list = []
    parsed = post_csv.parse_records(read_table(spark, data_dir, "raw_lines"), cached=kept)
    try:
        post_csv.rejected_records(parsed).write.mode("errorifexists").parquet(target)
    finally:
        for df in kept:
            df.unpersist()
    return spark.read.parquet(target)
