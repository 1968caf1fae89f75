"""Benchmark passages in documents, found by counting shared q-grams and verified by alignment.

Benchmark items are cut into overlapping passages of ``PASSAGE`` bytes. A document has a passage if
it holds it with at most ``EDITS`` changed, missing or extra bytes. Each edit spoils at most ``GRAM``
of a passage's q-grams, so the document shares at least ``NEEDED`` of them, all near one diagonal.
Case and the kind and amount of white space do not count.

Items of under 24 bytes are searched for more strictly: from 16 bytes on with one edit at most,
shorter ones exactly and between word boundaries. A short item of a single word is ordinary text
inside a document, and counts only where it is the whole document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.llm.arrow import slices, text_buffer
from petrel.sources.tables import read_table

GRAM = 8
PASSAGE = 50
STEP = 25
EDITS = 2
NEEDED = PASSAGE - GRAM + 1 - EDITS * GRAM
#: Width of a diagonal band. Bands overlap by half, so that one holds all diagonals of a match.
BAND = 4 * EDITS
#: Most benchmark text that is sent to the tasks at once.
BLOCK_BYTES = 8 << 20
TABLE_BITS = 24


def normalised(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with A-Z as a-z and white space as single spaces, and their new places."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[at[:-1][at[:-1] < at[1:]]] = True
    data = np.where((data >= 65) & (data <= 90), data | 32, np.where(space, 32, data))
    return data[keep].astype(np.uint8), np.concatenate([[0], np.cumsum(keep)])[at]


def grams(data: np.ndarray) -> np.ndarray:
    """Every 8 bytes in a row as one number."""
    n = len(data) - GRAM + 1
    found = np.zeros(max(n, 0), np.uint64)
    for k in range(min(GRAM, max(n, 0))):
        whole = data[k:k + (len(data) - k) // GRAM * GRAM]
        found[k::GRAM] = np.frombuffer(whole.tobytes(), "<u8")[:len(found[k::GRAM])]
    return found


def buckets(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def word_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of normalised text belong to words: letters, digits and all beyond ASCII."""
    return (data >= 97) & (data <= 122) | (data >= 48) & (data <= 57) | (data >= 128)


class PassageIndex:
    """The q-grams of some benchmark items, by passage."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        data, at = normalised(*text_buffer(pa.array([text for _, text in items], pa.string())))
        starts, sizes, owners = [], [], []
        short: dict[bytes, list[int]] = {}
        for (item, _), a, b in zip(items, at[:-1].tolist(), at[1:].tolist()):
            if b - a < GRAM * (EDITS + 1):
                text = data[a:b].tobytes().strip()
                if len(text) < 2 * GRAM:
                    if text:
                        short.setdefault(text, []).append(item)
                    continue
            last = max(a, b - PASSAGE)
            own = sorted({*range(a, last + 1, STEP), last})
            starts += own
            sizes += [min(PASSAGE, b - a)] * len(own)
            owners += [item] * len(own)
        #: Items to be found exactly, by length; their passages are numbered after all others.
        self.exact: dict[int, dict[bytes, list[int]]] = {}
        for text, found in short.items():
            self.exact.setdefault(len(text), {})[text] = [*range(len(owners), len(owners) + len(found))]
            owners += found
        self.data, self.items = data, np.array(owners, np.int64)
        self.starts, self.sizes = np.array(starts, np.int64), np.array(sizes, np.int64)
        self.edits = np.minimum(self.sizes // GRAM - 1, EDITS)
        counts = self.sizes - GRAM + 1
        passage = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(passage)) - np.repeat(np.cumsum(counts) - counts, counts)
        codes = grams(data)[self.starts[passage] + place] if len(passage) else grams(data[:0])
        order = np.argsort(codes, kind="stable")
        self.codes, self.passage, self.place = codes[order], passage[order], place[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[buckets(self.codes)] = True
        self.least = int((counts - self.edits * GRAM).min()) if len(counts) else 1

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, passage and edits of every passage in the texts."""
        data, at = normalised(*text_buffer(texts))
        rows, passages, begins = self._bands(data, at)
        edits = self._align(data, at, rows, passages, begins)
        near = edits <= self.edits[passages]
        exact = np.array(list(self._exact(data, at)), np.int64).reshape(-1, 2)
        return (np.concatenate([rows[near], exact[:, 0]]), np.concatenate([passages[near], exact[:, 1]]),
                np.concatenate([edits[near], np.zeros(len(exact), np.int64)]))

    def _exact(self, data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int]]:
        """Row and passage of every item of under 16 bytes that stands between word boundaries."""
        if not self.exact or not len(data):
            return
        word = word_bytes(data)
        bound = np.ones(len(data) + 1, bool)
        bound[1:-1] = ~(word[1:] & word[:-1])
        bound[at] = True
        codes = grams(np.concatenate([data, np.zeros(2 * GRAM, np.uint8)]))
        for size, texts in self.exact.items():
            # Bytes beyond the item are shifted out of its first and its last q-gram.
            cut = np.uint64(8 * max(GRAM - size, 0))
            last = max(size - GRAM, 0)
            wanted = grams(np.frombuffer(b"".join(t.ljust(2 * GRAM, b"\0") for t in texts), np.uint8))
            begins = np.flatnonzero(bound[:max(len(data) - size + 1, 0)] & bound[size:])
            for shift in (0, last):
                begins = begins[np.isin(codes[begins + shift] << cut, wanted[shift::2 * GRAM] << cut)]
            rows = np.searchsorted(at, begins, "right") - 1
            for row, begin in zip(rows.tolist(), begins.tolist()):
                text = data[begin:begin + size].tobytes()
                if begin + size <= at[row + 1] and text in texts and (
                        b" " in text or data[at[row]:at[row + 1]].tobytes().strip() == text):
                    yield from ((row, passage) for passage in texts[text])

    def _bands(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Passages that share enough q-grams with a text in one diagonal band, and the band."""
        none = np.zeros(0, np.int64)
        codes = grams(data)
        if not len(codes) or not len(self.codes):
            return none, none, none
        hit = self.table[buckets(codes)]
        # Only stretches dense enough in shared q-grams of any passage can hold one.
        reach = PASSAGE + EDITS - GRAM + 1
        before = np.concatenate([[0], np.cumsum(hit), np.full(reach, hit.sum())])
        dense = before[reach:reach + len(hit)] - before[:len(hit)] >= self.least
        steps = np.zeros(len(hit) + reach + 1, np.int64)
        starts = np.flatnonzero(dense)
        steps[starts] += 1
        steps[starts + reach] -= 1
        places = np.flatnonzero(hit & (np.cumsum(steps)[:len(hit)] > 0))
        low = np.searchsorted(self.codes, codes[places])
        count = np.searchsorted(self.codes, codes[places], "right") - low
        where = np.repeat(places, count)
        if not len(where):
            return none, none, none
        posting = np.arange(len(where)) + np.repeat(low - (np.cumsum(count) - count), count)
        passage, begin = self.passage[posting], where - self.place[posting] + PASSAGE
        half = BAND // 2
        band = np.concatenate([begin // half, begin // half - 1])  # each covers two halves
        key, first, shared = np.unique(
            np.stack([np.tile(passage, 2), band]), axis=1, return_index=True, return_counts=True)
        row = np.searchsorted(at, np.tile(where, 2)[first], "right") - 1
        enough = shared >= self.sizes[key[0]] - GRAM + 1 - self.edits[key[0]] * GRAM
        return row[enough], key[0][enough], key[1][enough] * half - PASSAGE

    def _align(self, data: np.ndarray, at: np.ndarray, rows: np.ndarray, passages: np.ndarray,
               begins: np.ndarray) -> np.ndarray:
        """Fewest edits between each passage and any part of its text inside the band."""
        width = BAND + 2 * EDITS + 1
        cost = np.zeros((width, len(rows)), np.int64)
        padded, sizes = np.append(data, 0), self.sizes[passages]
        for step in range(int(sizes.max()) if len(sizes) else 0):
            wanted = self.data[np.minimum(self.starts[passages] + step, len(self.data) - 1)]
            now = np.empty_like(cost)
            for k in range(width):
                place = begins - EDITS + step + k
                outside = (place < at[rows]) | (place >= at[rows + 1])
                differs = outside | (padded[np.where(outside, len(data), place)] != wanted)
                best = cost[k] + differs
                if k + 1 < width:
                    best = np.minimum(best, cost[k + 1] + 1)
                if k:
                    best = np.minimum(best, now[k - 1] + 1)
                now[k] = best
            cost = np.where(step < sizes, now, cost)
        return cost.min(axis=0)


@lru_cache(maxsize=2)
def passage_index(items: tuple[tuple[int, str], ...]) -> PassageIndex:
    return PassageIndex(items)


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The benchmark's items in blocks of bounded size; items without text or id are left out."""
    block, size = [], 0
    rows = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield tuple(block)
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield tuple(block)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Documents that hold passages of benchmark items.

    One row per document row and item: the id, ``item_id``, ``passages`` (different passages of the
    item found) and ``edits`` (the fewest in any of them). Clean documents and null texts give no
    row. ``benchmark`` has the columns item_id and text; it is searched for in blocks of bounded
    size, each in one pass over the documents. Other columns are not read. No shuffle.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def scan(items: tuple) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = passage_index(items)
            for batch in slices(batches, "text"):
                row, passage, edits = index.search(batch.column("text"))
                found: dict[tuple[int, int], dict[int, int]] = {}
                for r, p, e in zip(row.tolist(), passage.tolist(), edits.tolist()):
                    own = found.setdefault((r, int(index.items[p])), {})
                    own[p] = min(e, own.get(p, e))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array([r for r, _ in found], pa.int64())),
                     pa.array([i for _, i in found], pa.int64()),
                     pa.array([len(own) for own in found.values()], pa.int64()),
                     pa.array([min(own.values()) for own in found.values()], pa.int64())],
                    ["id", "item_id", "passages", "edits"])

        return find

    found = None
    for items in item_blocks(benchmark):
        part = rows.mapInArrow(
            scan(items), f"id {kind}, item_id bigint, passages bigint, edits bigint")
        found = part if found is None else found.unionAll(part)
    return found.withColumnRenamed("id", id_column)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                               text_column: str = "text") -> DataFrame:
    """The documents that hold no passage of a benchmark item, with all their columns."""
    def scan(items: tuple) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = passage_index(items)
            for batch in slices(batches, text_column):
                clean = np.ones(len(batch), bool)
                clean[index.search(batch.column(text_column))[0]] = False
                yield batch.filter(pa.array(clean))

        return keep

    for items in item_blocks(benchmark):
        docs = docs.mapInArrow(scan(items), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    return benchmark_matches(read_table(spark, data_dir, "documents"),
                             read_table(spark, data_dir, "benchmark"))
