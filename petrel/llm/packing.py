"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from petrel.llm.arrow import slices, texts_as_bytes
from petrel.llm.tokenizing import text_encoder, tokenizer_path
from petrel.sources.tables import read_table

END_ID = 1
#: Sequences one partition can number.
NUMBERS = 1 << 40


class OpenWindows:
    """A fixed number of partly filled windows, packed online.

    A piece goes to the window that it fills best. When none has room, the fullest one is emitted:
    a gap of up to ``gap`` tokens is left as padding, a larger one takes the head of the piece.
    ``close`` merges what is left over, end to end, so that one window at most stays partly filled.
    """

    def __init__(self, size: int, windows: int, gap: int, first_number: int = 0):
        self.size, self.limit, self.gap = size, windows, gap
        self.free: list[tuple[int, int]] = []  # room and number of each open window, by room
        self.held: dict[int, list[tuple]] = {}
        self.number = first_number

    def _new(self) -> int:
        self.number += 1
        return self.number - 1

    def add(self, doc, start: int, length: int) -> Iterator[tuple]:
        """Place the tokens from ``start`` on; yield (document, start, length, window, offset)."""
        while length >= self.size:
            yield doc, start, self.size, self._new(), 0
            start, length = start + self.size, length - self.size
        while length:
            at = bisect_left(self.free, (length, -1))
            if at == len(self.free) and len(self.free) < self.limit:
                room, window, at = self.size, self._new(), None
                self.held[window] = []
            elif at == len(self.free):
                room, window = self.free.pop(0)
                taken = 0 if room <= self.gap else room
                if taken:
                    self.held[window].append((doc, start, taken))
                yield from self._emit(window)
                start, length = start + taken, length - taken
                continue
            else:
                room, window = self.free.pop(at)
            self.held[window].append((doc, start, length))
            if room > length:
                insort(self.free, (room - length, window))
            else:
                yield from self._emit(window)
            return

    def _emit(self, window: int) -> Iterator[tuple]:
        offset = 0
        for doc, start, length in self.held.pop(window):
            yield doc, start, length, window, offset
            offset += length

    def close(self) -> Iterator[tuple]:
        """Merge the open windows; yield their pieces in full windows and powers of two."""
        pieces = [p for held in self.held.values() for p in held]
        total = sum(length for _, _, length in pieces)
        rest = total % self.size
        sizes = [self.size] * (total // self.size)
        sizes += [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        window, offset = self._new(), 0
        for doc, start, length in pieces:
            while length:
                taken = min(length, sizes[0] - offset)
                yield doc, start, taken, window, offset
                start, length, offset = start + taken, length - taken, offset + taken
                if offset == sizes[0]:
                    del sizes[0]
                    window, offset = self._new(), 0
        self.free, self.held = [], {}


def pack_documents(docs: DataFrame, size: int = 2048, windows: int = 64, gap: int = 16,
                   tokenizer: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pack all texts, each followed by token 1, into sequences of at most ``size`` tokens.

    Returns one row per piece of a document: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place in the sequence). Pieces of a
    sequence lie end to end from 0. Every partition packs its own rows in one pass with
    ``windows`` open windows, so memory does not grow with the input and nothing is shuffled.
    What is left at its end is merged into full sequences and some whose lengths are powers of
    two, which need no padding.

    A null or empty text still gives its closing token. Rows with a null or repeated id are packed
    like others. Other columns are not read.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path(tokenizer))
        end = END_ID.to_bytes(4, "little")
        open_windows = OpenWindows(size, windows, gap, TaskContext.get().partitionId() * NUMBERS)
        for batch in slices(batches, "text"):
            pieces = []
            for doc, ids in zip(batch.column("id").to_pylist(),
                                encoder.encode(texts_as_bytes(batch.column("text")))):
                ids += end
                pieces += open_windows.add((doc, ids), 0, len(ids) // 4)
            yield table(pieces)
        yield table(list(open_windows.close()))

    def table(pieces: list[tuple]) -> pa.RecordBatch:
        rows = [(doc, start, length, zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)]),
                 len(ids) // 4, window, offset)
                for (doc, ids), start, length, window, offset in pieces]
        columns = list(zip(*rows)) or [()] * 7
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])],
            ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = to_arrow_type(rows.schema["id"].dataType)
    return rows.mapInArrow(
        pack, f"id {rows.schema['id'].dataType.simpleString()}, start bigint, length bigint, "
              "ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    ).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into 2048-token training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
