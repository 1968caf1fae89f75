"""Removal of word sequences that an earlier document has already."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.llm.arrow import text_buffer
from petrel.llm.fingerprints import window_minima, windows, word_fingerprints, word_spans
from petrel.llm.repeats import (CLAIMS, NO_ID, Owners, claim_table, covered, first_owners,
                                in_chunks)
from petrel.sources.tables import read_table


def level_lengths(length: int, shortest: int = 6) -> list[int]:
    """Window lengths from short to ``length``, each at most twice the one before."""
    lengths = [length]
    while lengths[0] > 2 * shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


class ChunkWords:
    """The words of a chunk of documents as one sequence of fingerprints."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("id").to_numpy()
        self.data, at = text_buffer(table.column("text"))
        self.starts, self.ends, self.first = word_spans(self.data, at)
        self.words = word_fingerprints(self.data, self.starts, self.ends)
        counts = np.diff(self.first)
        self.owner = np.repeat(self.ids, counts)
        self.last = np.repeat(self.first[1:], counts)

    def whole(self, length: int) -> np.ndarray:
        """Which windows of ``length`` words lie within one document."""
        n = max(len(self.words) - length + 1, 0)
        return np.arange(n) + length <= self.last[:n]

    def marks(self, length: int, longer: int) -> np.ndarray:
        """For every window of ``longer`` words, the smallest fingerprint of ``length`` words in it.

        Equal windows have equal marks, and neighbouring ones mostly share theirs.
        """
        found = windows(self.words, length)
        return window_minima(found, longer - length + 1) if len(found) > longer - length else found[:0]


def repeated_windows(docs: DataFrame, length: int, slots: int) -> DataFrame:
    """Answers on the windows of ``length`` words that several chunks have.

    Lengths double from level to level. A level looks only at windows whose mark, a window of the
    level before, is repeated; so the last one, which needs every window, sees few.
    """
    lengths = level_lengths(length)
    chunks = docs.groupBy("chunk")
    answers = first_owners(chunks.applyInArrow(first_level(lengths, slots), CLAIMS))
    for level in range(1, len(lengths)):
        answers = first_owners(chunks.cogroup(answers.groupBy("chunk")).applyInArrow(
            next_level(lengths, level, slots), CLAIMS))
    return answers


def first_level(lengths: list[int], slots: int) -> Callable[[pa.Table], pa.Table]:
    def claim(table: pa.Table) -> pa.Table:
        text = ChunkWords(table)
        longer = lengths[min(1, len(lengths) - 1)]
        marks, keep = text.marks(lengths[0], longer), text.whole(longer)
        return claim_table(table.column("chunk")[0].as_py(), marks[keep],
                           text.owner[:len(marks)][keep], slots)

    return claim


def next_level(lengths: list[int], level: int,
               slots: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    before, own = lengths[level - 1:level + 1]
    longer = lengths[min(level + 1, len(lengths) - 1)]

    def claim(table: pa.Table, told: pa.Table) -> pa.Table:
        text = ChunkWords(table)
        marks, live = text.marks(before, own), text.whole(own)
        owner = text.owner[:len(marks)]
        known = Owners(marks[live], owner[live], told)
        live[live] = known.is_shared(marks[live])
        marks, keep = text.marks(own, longer), text.whole(longer)
        if len(keep):  # a longer window lives if all its windows of this level do
            keep &= window_minima(live, longer - own + 1)
        return claim_table(table.column("chunk")[0].as_py(), marks[keep],
                           text.owner[:len(marks)][keep], slots)

    return claim


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Each document without the words that repeat a passage of a document with a smaller id.

    A passage is ``length`` consecutive words; every word of such a window goes, and windows are
    judged on the texts as they come in. Columns: the id, ``n_words``, ``n_removed`` and
    ``kept_text`` (the kept words joined by one space). One row per input row. A null text has no
    words. Rows with the same id do not count as earlier than each other; null ids count as
    larger than all others. Other columns are not read.
    """
    rows, slots = in_chunks(docs, id_column, text_column)

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        text = ChunkWords(table)
        found, inside = windows(text.words, length), text.whole(length)
        keys, ids = found[inside], text.owner[:len(found)][inside]
        starts = np.flatnonzero(inside)[Owners(keys, ids, told).is_earlier(keys, ids)]
        gone = covered(starts, length, len(text.words))
        data, kept = text.data.tobytes(), []
        for a, b in zip(text.first[:-1].tolist(), text.first[1:].tolist()):
            places = np.flatnonzero(~gone[a:b]) + a
            kept.append(b" ".join(data[x:y] for x, y in zip(
                text.starts[places].tolist(), text.ends[places].tolist())).decode())
        removed = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({
            "id": pa.array(text.ids), "n_words": pa.array(np.diff(text.first)),
            "n_removed": pa.array(np.diff(removed[text.first])), "kept_text": pa.array(kept, pa.string())})

    return rows.groupBy("chunk").cogroup(repeated_windows(rows, length, slots).groupBy("chunk")).applyInArrow(
        remove, "id bigint, n_words bigint, n_removed bigint, kept_text string").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_column), "n_words", "n_removed",
        "kept_text")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat 13 words of an earlier one, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), 13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
