"""Delivered CSV files read straight from storage with Spark's CSV reader.

The schema is always declared, never inferred. ``mode="FAILFAST"`` stops at the first malformed
record; ``mode="PERMISSIVE"`` keeps malformed records aside in ``_corrupt_record`` so they can be
quarantined. Every column is read back before the result is returned, because a narrow select can
skip parsing (and so skip the check of) columns it does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

POST_SCHEMA = StructType([
    StructField("id", LongType()), StructField("label", DoubleType()),
    StructField("source", StringType()), StructField("text", StringType())])

MEASURE_SCHEMA = StructType([
    StructField("sepal_length", DoubleType()), StructField("sepal_width", DoubleType()),
    StructField("petal_length", DoubleType()), StructField("petal_width", DoubleType()),
    StructField("species", StringType())])

CORRUPT = "_corrupt_record"


def _with_corrupt(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])


def read_post_csv(spark: SparkSession, path: str, mode: str = "FAILFAST",
                  multi_line: bool = True, **options) -> DataFrame:
    """Post files with a header line per file: ``(id, label, source, text)``.

    The header line of each file is skipped and the declared schema applied by position (a
    header with a byte-order mark or other spelling is not checked against the names). Quoted
    fields may hold commas, doubled quotes and line breaks (``multiLine``; such files are read
    whole by one task each, so keep deliveries in many files). In PERMISSIVE mode the malformed
    records come back with ``_corrupt_record`` set.
    """
    schema = POST_SCHEMA if mode == "FAILFAST" else _with_corrupt(POST_SCHEMA)
    reader = (spark.read.schema(schema).option("header", True).option("mode", mode)
              .option("multiLine", multi_line).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("enforceSchema", True))
    if mode != "FAILFAST":
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_measure_csv(spark: SparkSession, path: str, mode: str = "FAILFAST",
                     **options) -> DataFrame:
    """Headerless measurement files: four numbers and a species name per line."""
    schema = MEASURE_SCHEMA if mode == "FAILFAST" else _with_corrupt(MEASURE_SCHEMA)
    reader = spark.read.schema(schema).option("header", False).option("mode", mode)
    if mode != "FAILFAST":
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def reject_incomplete(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail the job when a required column is null in any row (an empty last field, for
    example, reads as null); return the rows otherwise."""
    missing = None
    for c in required:
        cond = F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    bad = df.where(missing)
    if not bad.isEmpty():
        raise ValueError(f"rows with a null in {required}: {bad.limit(3).collect()}")
    return df


def split_corrupt(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, malformed records) of a PERMISSIVE read; the read is cached so the corrupt
    column can be queried."""
    df = df.persist()
    return (df.where(F.col(CORRUPT).isNull()).drop(CORRUPT),
            df.where(F.col(CORRUPT).isNotNull()).select(CORRUPT))
