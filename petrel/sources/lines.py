"""Delivered text files as rows of lines.

A delivered file arrives either as a table of physical lines ``(file_name, line_no, line)`` or
as files on storage. Both become the same line table: one row per line, the line end removed,
so the parsers downstream work on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURE_PREFIX = "landing/measures/"
POST_PREFIX = "landing/posts/"


def strip_line_end(line: Column) -> Column:
    """The line with one trailing carriage return removed (LF and CRLF files read alike)."""
    return F.regexp_replace(line, "\\r\\z", "")


def lines_under(raw_lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose name starts with ``prefix`` (a filter the Parquet scan applies)."""
    return raw_lines.where(F.col("file_name").startswith(prefix))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Files on storage as ``(file_name, line_no, line)``, line ends (LF or CRLF) removed.

    ``line_no`` counts lines within each file from 0. Large files are read as several splits,
    so numbering is two-level: lines are numbered inside their split (a window over one split,
    whose size is bounded by the split size), and each split is offset by the line count of the
    earlier splits of its file (a running sum over the small table of split sizes). No task
    holds a whole file.
    """
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        strip_line_end(F.col("value")).alias("line"))
    in_split = Window.partitionBy("file_name", "_block").orderBy("_pos")
    numbered = raw.withColumn("_i", F.row_number().over(in_split) - 1)
    sizes = numbered.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", "_block",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = numbered.join(offsets, ["file_name", "_block"])
    return joined.select("file_name", (F.col("_off") + F.col("_i")).cast("bigint")
                         .alias("line_no"), "line")
