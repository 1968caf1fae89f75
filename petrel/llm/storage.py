"""Intermediate tables on the shared storage that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from petrel.session import fresh_dir


def stored(df: DataFrame, purpose: str, group_rows: int | None = None) -> DataFrame:
    """``df`` written to a new folder and read back.

    Later steps then start from files that every executor can read, not from a long plan. Writers and
    readers hold a row group in memory, so tables of very large rows need few ``group_rows``.
    """
    path = fresh_dir(df.sparkSession, purpose)
    writer = df.write
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
