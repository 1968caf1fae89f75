"""Token counts of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.llm.arrow import slices, texts_as_bytes
from petrel.llm.tokenizing import text_encoder, tokenizer_path
from petrel.sources.tables import read_table


def count_tokens(docs: DataFrame, limit: int = 2048, tokenizer: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size of each text in bytes and tokens, and whether it has more than ``limit`` tokens.

    One row per input row: the id (nulls and repeats stay), ``n_bytes``, ``n_tokens`` and
    ``over_limit``. A null text counts as empty, with 0 tokens. Other columns are not read. Texts
    of any length are counted whole; long ones go through overlapping chunks. No shuffle.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path(tokenizer))
        for batch in slices(batches, "text"):
            texts = texts_as_bytes(batch.column("text"))
            tokens = [len(ids) // 4 for ids in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        count, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    ).withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, marking those that exceed a 2048-token context."""
    return count_tokens(read_table(spark, data_dir, "documents"))
