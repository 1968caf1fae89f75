"""Delivered measurement files, read from the line table: split, cast, count, validate, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.functions.labels import FLOWER_FEATURES
from petrel.session import ensure_writable, fresh_dir
from petrel.sources import measure_lines as ml
from petrel.sources.lines import MEASURE_PREFIX, lines_under, strip_line_end
from petrel.sources.tables import read_table

_TEXT_SQL = "regexp_replace(line, '\\r$', '')"
_MEASURES_SQL = "file_name LIKE 'landing/measures/%'"
_NUM_SQL = "'^[+-]?[0-9]+(\\.[0-9]+)?$'"


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def raw_line_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line with one trailing carriage return removed and its length in code
    points; nothing else changes."""
    text = strip_line_end(F.col("line"))
    return raw_lines(spark, data_dir).select(
        "file_name", "line_no", text.alias("line"), F.length(text).alias("n_chars"))


RAW_LINE_TEXT_SQL = f"""
SELECT file_name, line_no, {_TEXT_SQL} AS line, CAST(length({_TEXT_SQL}) AS INTEGER) AS n_chars
FROM raw_lines
"""


def measure_field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measurement line split at commas: field count, the first four fields and the fifth."""
    df = lines_under(raw_lines(spark, data_dir), MEASURE_PREFIX)
    f = ml.fields(strip_line_end(F.col("line")))
    return df.select("file_name", "line_no", F.size(f).alias("n_fields"),
                     F.slice(f, 1, 4).alias("head"), F.get(f, 4).alias("field5"))


MEASURE_FIELD_SPLIT_SQL = f"""
SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS n_fields, f[1:4] AS head,
       CASE WHEN len(f) >= 5 THEN f[5] END AS field5
FROM (SELECT file_name, line_no, string_split({_TEXT_SQL}, ',') AS f FROM raw_lines
      WHERE {_MEASURES_SQL})
"""


def measure_field_cast(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The first four fields of each non-empty measurement line as doubles (null when a field is
    not a plain decimal number or is missing), and whether all four are numbers.

    With ``strict=True`` the first line with a bad number fails the job.
    """
    df = lines_under(raw_lines(spark, data_dir), MEASURE_PREFIX)
    text = strip_line_end(F.col("line"))
    df = df.select("file_name", "line_no", text.alias("_t"), ml.fields(text).alias("_f")).where(
        F.col("_t") != "")
    values = F.array(*[ml.plain_number(F.get(F.col("_f"), i)) for i in range(4)])
    out = df.select("file_name", "line_no", values.alias("values"))
    ok = F.forall("values", lambda v: v.isNotNull())
    if strict:
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.lit("measurement line has a field that is not a number")))
    return out.select("file_name", "line_no", "values", ok.alias("ok"))


MEASURE_FIELD_CAST_SQL = f"""
WITH t AS (SELECT file_name, line_no, {_TEXT_SQL} AS text FROM raw_lines WHERE {_MEASURES_SQL}),
s AS (SELECT file_name, line_no, string_split(text, ',') AS f FROM t WHERE text <> ''),
v AS (SELECT file_name, line_no,
             list_transform([1, 2, 3, 4], lambda i: CASE WHEN i <= len(f)
               AND regexp_full_match(f[i], {_NUM_SQL}) THEN CAST(f[i] AS DOUBLE) END) AS vals
      FROM s)
SELECT file_name, line_no, vals AS "values",
       list_bool_and(list_transform(vals, lambda x: x IS NOT NULL)) AS ok FROM v
"""


def measure_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement lines per raw fifth field (null when a line has fewer than five)."""
    df = lines_under(raw_lines(spark, data_dir), MEASURE_PREFIX)
    f5 = F.get(ml.fields(strip_line_end(F.col("line"))), 4)
    return df.groupBy(f5.alias("field5")).agg(F.count(F.lit(1)).alias("n"))


MEASURE_FIELD_COUNTS_SQL = f"""
SELECT field5, count(*) AS n FROM (
  SELECT CASE WHEN len(f) >= 5 THEN f[5] END AS field5
  FROM (SELECT string_split({_TEXT_SQL}, ',') AS f FROM raw_lines WHERE {_MEASURES_SQL}))
GROUP BY field5
"""

_VALIDATED_SQL = f"""
WITH t AS (SELECT file_name, line_no, {_TEXT_SQL} AS text FROM raw_lines WHERE {_MEASURES_SQL}),
s AS (SELECT *, string_split(text, ',') AS f FROM t WHERE text <> ''),
v AS (SELECT *, CASE WHEN len(f) <> 5 THEN 'field_count'
                     WHEN NOT (regexp_full_match(f[1], {_NUM_SQL}) AND regexp_full_match(f[2], {_NUM_SQL})
                           AND regexp_full_match(f[3], {_NUM_SQL}) AND regexp_full_match(f[4], {_NUM_SQL}))
                       THEN 'bad_number'
                     WHEN f[5] = '' THEN 'empty_species' END AS reason FROM s)
"""

MEASURE_LINE_REJECTS_SQL = _VALIDATED_SQL + """
SELECT file_name, line_no, text AS line, reason FROM v WHERE reason IS NOT NULL
"""

MEASURE_FILE_INGEST_SQL = _VALIDATED_SQL + """
SELECT file_name, line_no, CAST(f[1] AS DOUBLE) AS sepal_length, CAST(f[2] AS DOUBLE) AS sepal_width,
       CAST(f[3] AS DOUBLE) AS petal_length, CAST(f[4] AS DOUBLE) AS petal_width, f[5] AS species
FROM v WHERE reason IS NULL
"""


def measure_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty measurement line that fails validation, with the first failing rule."""
    return ml.rejected_rows(ml.parse(raw_lines(spark, data_dir)))


def measure_file_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """Typed rows of every valid measurement line.

    The valid rows are written to ``out_dir/rows`` and the invalid lines, with file_name,
    line_no, the raw line and the reason, to ``out_dir/quarantine``; one parse (cached while
    both are written) feeds both. Returns the stored rows.
    """
    target = out_dir or fresh_dir(spark, "measure_file_ingest")
    mode = ensure_writable(spark, f"{target}/rows", overwrite)
    parsed = ml.parse(raw_lines(spark, data_dir)).persist()
    try:
        ml.valid_rows(parsed).write.mode(mode).parquet(f"{target}/rows")
        (parsed.where(F.col("reason").isNotNull() & (F.col("reason") != "empty"))
         .select("file_name", "line_no", "line", "reason")
         .write.mode(mode).parquet(f"{target}/quarantine"))
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{target}/rows").select(
        "file_name", "line_no", *FLOWER_FEATURES, "species")
