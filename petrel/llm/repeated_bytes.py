"""Removal of byte strings that an earlier document has already, with sorted suffixes.

Not every suffix is compared. Each window of ``length`` bytes is marked by the smallest fingerprint
of a short string in it; equal windows have equal marks, so only windows whose mark several
documents have can be repeated. Their text goes to the tasks that index suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.llm.arrow import text_buffer
from petrel.llm.fingerprints import mixed, running_sums, substrings, window_minima
from petrel.llm.repeats import NO_ID, covered, in_chunks, smallest_owners
from petrel.sources.tables import read_table

#: Most windows in one piece of text, so that a bit for each fits a 64-bit number.
PIECE = 64
BATCH = 1 << 18
MARKS = "slot int, chunk int, marks binary"
PIECES = "slot int, chunk int, keys binary, owners binary, counts binary, bytes binary"
FOUND = "chunk int, slot int, keys binary, masks binary"


class SuffixLevels:
    """Sorted suffixes of all batches so far, in levels of growing size.

    A new batch is sorted, scanned against every level, and becomes a level with what is new in it.
    Levels of about equal size are merged, so there are only as many as the logarithm of the number
    of batches. Suffixes are in the order of a fingerprint of their first bytes: any fixed order
    brings equal beginnings together, and this one takes no comparison of strings.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """The first owner of each key. Batches must come in the order of their owners."""
        own, least, _ = smallest_owners(keys, owners)
        new = np.ones(len(own), bool)
        for known, first in self.levels:
            at = np.searchsorted(known, own)
            at[at == len(known)] = 0
            match = known[at] == own
            least[match] = first[at[match]]
            new &= ~match
        if new.any():
            self.levels.append((own[new], least[new]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            merged = np.concatenate([a, b])
            order = np.argsort(merged, kind="stable")
            self.levels.append((merged[order], np.concatenate([x, y])[order]))
        return least[np.searchsorted(own, keys)]


class ChunkBytes:
    """The texts of a chunk of documents end to end, and the marks of their windows."""

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        self.ids = table.column("id").to_numpy()
        self.data, self.at = text_buffer(table.column("text"))
        self.sums = running_sums(self.data)
        sizes = np.diff(self.at)
        n = max(len(self.data) - length + 1, 0)
        self.row = np.repeat(np.arange(len(sizes)), sizes)[:n]
        self.inside = np.arange(n) + length <= self.at[1:][self.row]
        short = max(1, 2 * length // 5)
        places = np.arange(max(len(self.data) - short + 1, 0))
        grams = substrings(self.sums, places, places + short)
        self.marks = window_minima(grams, length - short + 1) if n else grams[:0]
        self.new_mark = np.ones(n, bool)
        self.new_mark[1:] = (self.marks[1:] != self.marks[:-1]) | (self.row[1:] != self.row[:-1])

    def mark_claims(self) -> tuple[np.ndarray, np.ndarray]:
        """Marks of whole windows, once per run of equal ones, and the documents that have them."""
        first = self.inside & self.new_mark
        return self.marks[first], self.ids[self.row[first]]

    def pieces(self, told: pa.Table, slots: int) -> tuple[np.ndarray, ...]:
        """Runs of windows with a mark that several documents have.

        Returns each run's first window, number of windows, slot key, fingerprint and document.
        """
        keys, ids = self.mark_claims()
        own, _, several = smallest_owners(keys, ids)
        codes = [np.frombuffer(marks, np.uint32) + (np.uint64(slot) << np.uint64(32)) for slot, marks in
                 zip(told.column("slot").to_pylist(), told.column("keys").to_pylist())]
        if codes:
            several |= np.isin((own % np.uint64(slots) << np.uint64(32)) + (own >> np.uint64(32)),
                               np.concatenate(codes))
        shared = several[np.searchsorted(own, keys)]
        run = np.cumsum(self.inside & self.new_mark) - 1
        live = np.flatnonzero(self.inside)
        live = live[shared[run[live]]] if len(live) else live
        begins = np.ones(len(live), bool)
        begins[1:] = run[live[1:]] != run[live[:-1]]
        first = np.flatnonzero(begins)
        since = np.arange(len(live)) - np.repeat(first, np.diff(np.append(first, len(live))))
        first = np.flatnonzero(since % PIECE == 0)
        counts = np.diff(np.append(first, len(live)))
        starts = live[first]
        prints = substrings(self.sums, starts, starts + counts + (self.length - 1))
        return starts, counts, self.marks[starts], mixed(prints + counts.astype(np.uint64)), \
            self.ids[self.row[starts]]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def repeated_pieces(docs: DataFrame, length: int, slots: int) -> DataFrame:
    """For each chunk, pieces of its texts with a bit for every window that a smaller id has."""
    def claim(table: pa.Table) -> pa.Table:
        """Marks by slot, as the upper half of each: a chance match only costs some later work."""
        keys = np.unique(ChunkBytes(table, length).mark_claims()[0])
        slot = (keys % np.uint64(slots)).astype(np.int64)
        keys, slot = (x[np.argsort(slot, kind="stable")] for x in (keys >> np.uint64(32), slot))
        parts = [(int(slot[p[0]]), keys[p].astype(np.uint32).tobytes()) for p in
                 np.split(np.arange(len(slot)), np.flatnonzero(np.diff(slot)) + 1) if len(p)]
        return pa.table({"slot": pa.array([x for x, _ in parts], pa.int32()),
                         "chunk": pa.array([table.column("chunk")[0].as_py()] * len(parts), pa.int32()),
                         "marks": pa.array([x for _, x in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        """The marks that several chunks claim, for each of them."""
        marks = [np.frombuffer(x, np.uint32) for x in table.column("marks").to_pylist()]
        distinct, counts = np.unique(np.concatenate(marks), return_counts=True)
        common = distinct[counts > 1]
        return pa.table({"chunk": table.column("chunk"), "slot": table.column("slot"), "keys": pa.array(
            [x[np.isin(x, common, assume_unique=True)].tobytes() for x in marks], pa.binary())})

    def rows_by_slot(text: ChunkBytes, told: pa.Table) -> Iterator[tuple]:
        starts, counts, marks, prints, ids = text.pieces(told, slots)
        order = np.lexsort((ids, prints))
        once = np.ones(len(order), bool)
        once[1:] = prints[order[1:]] != prints[order[:-1]]
        chosen = order[once]  # each piece once, for the smallest id
        slot = (marks[chosen] % np.uint64(slots)).astype(np.int64)
        chosen = chosen[np.argsort(slot, kind="stable")]
        slot = np.sort(slot)
        for part in np.split(np.arange(len(slot)), np.flatnonzero(np.diff(slot)) + 1):
            if len(part):
                p = chosen[part]
                sizes = counts[p] + length - 1
                yield (int(slot[part[0]]), prints[p].tobytes(), ids[p].tobytes(),
                       counts[p].astype(np.uint8).tobytes(),
                       pa.compress(text.data[ranges(starts[p], sizes)].tobytes(), "zstd", asbytes=True))

    def send(table: pa.Table, told: pa.Table) -> pa.Table:
        rows = list(rows_by_slot(ChunkBytes(table, length), told))
        slot, *columns = zip(*rows) if rows else ((), (), (), (), ())
        chunk = table.column("chunk")[0].as_py()
        return pa.table({"slot": pa.array(slot, pa.int32()),
                         "chunk": pa.array([chunk] * len(rows), pa.int32())} | {
            name: pa.array(c, pa.binary())
            for name, c in zip(("keys", "owners", "counts", "bytes"), columns)})

    def index(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        keys, ids = joined("keys", np.uint64), joined("owners", np.int64)
        counts = joined("counts", np.uint8).astype(np.int64)
        sizes = counts + (length - 1)
        begins = np.cumsum(sizes) - sizes
        texts, at = [], 0
        for packed, text in zip(table.column("counts").to_pylist(), table.column("bytes").to_pylist()):
            size = int(sizes[at:at + len(packed)].sum())
            texts.append(pa.decompress(text, size, "zstd", asbytes=True))
            at += len(packed)
        data = np.frombuffer(b"".join(texts), np.uint8)
        sums, levels = running_sums(data), SuffixLevels()
        masks = np.zeros(len(keys), np.uint64)
        by_id = np.argsort(ids, kind="stable")
        ends = np.searchsorted(np.cumsum(counts[by_id]), np.arange(BATCH, counts.sum(), BATCH))
        for pieces in np.split(by_id, ends):
            windows = ranges(begins[pieces], counts[pieces])
            piece = np.repeat(pieces, counts[pieces])
            first = levels.add(substrings(sums, windows, windows + length), ids[piece])
            late = first < ids[piece]
            bits = np.uint64(1) << (windows[late] - begins[piece[late]]).astype(np.uint64)
            np.bitwise_or.at(masks, piece[late], bits)
        rows, at = [], 0
        for chunk, packed in zip(table.column("chunk").to_pylist(), table.column("keys").to_pylist()):
            part = slice(at, at + len(packed) // 8)
            at, some = part.stop, masks[part] > 0
            if some.any():
                rows.append((chunk, keys[part][some].tobytes(), masks[part][some].tobytes()))
        chunks, found, bits = zip(*rows) if rows else ((), (), ())
        return pa.table({"chunk": pa.array(chunks, pa.int32()),
                         "slot": pa.array([None] * len(chunks), pa.int32()),
                         "keys": pa.array(found, pa.binary()), "masks": pa.array(bits, pa.binary())})

    chunks = docs.groupBy("chunk")
    shared = chunks.applyInArrow(claim, MARKS).groupBy("slot").applyInArrow(
        answer, "chunk int, slot int, keys binary")
    pieces = chunks.cogroup(shared.groupBy("chunk")).applyInArrow(send, PIECES)
    # The shared marks come along, so that the last step can cut the texts into the same pieces.
    return pieces.groupBy("slot").applyInArrow(index, FOUND).unionByName(
        shared.withColumn("masks", F.lit(None).cast("binary")))


def remove_repeated_bytes(docs: DataFrame, length: int = 50, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Each document, as UTF-8, without the byte strings that a document with a smaller id has.

    Every byte covered by such a string of ``length`` bytes goes; strings are judged on the texts as
    they come in and never cross documents. Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept`` (the other bytes, binary, as a cut may part a character).
    One row per input row. A null text is empty. Rows with the same id do not count as earlier than
    each other; null ids count as larger than all others. Other columns are not read.
    """
    rows, slots = in_chunks(docs, id_column, text_column)

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        text = ChunkBytes(table, length)
        answers = told.filter(pc.is_valid(told.column("masks")))
        starts, counts, _, prints, ids = text.pieces(
            told.filter(pc.is_null(told.column("masks"))), slots)
        full = (np.uint64(0) - np.uint64(1)) >> (np.uint64(64) - counts.astype(np.uint64))
        own, least, _ = smallest_owners(prints, ids)
        masks = np.where(least[np.searchsorted(own, prints)] < ids, full, np.uint64(0))
        keys = np.frombuffer(b"".join(answers.column("keys").to_pylist()), np.uint64)
        bits = np.frombuffer(b"".join(answers.column("masks").to_pylist()), np.uint64)
        if len(keys):
            order = np.argsort(keys)
            at = np.searchsorted(keys, prints, sorter=order)
            at[at == len(keys)] = 0
            match = keys[order[at]] == prints
            masks[match] |= bits[order[at[match]]]
        windows = ranges(starts, counts)
        place = (windows - np.repeat(starts, counts)).astype(np.uint64)
        late = (np.repeat(masks, counts) >> place & np.uint64(1)).astype(bool)
        gone = covered(windows[late], length, len(text.data))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = text.at[:-1][np.diff(text.at) > 0]
        begins[heads] = gone[heads]
        removed, spans = (np.concatenate([[0], np.cumsum(x)])[text.at] for x in (gone, begins))
        kept = text.data[~gone].tobytes()
        cuts = text.at - removed
        return pa.table({
            "id": pa.array(text.ids), "n_bytes": pa.array(np.diff(text.at)),
            "n_removed": pa.array(np.diff(removed)), "n_spans": pa.array(np.diff(spans)),
            "kept": pa.array([kept[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    found = repeated_pieces(rows, length, slots)
    return rows.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        remove, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_column),
        "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat 50 bytes of an earlier one, and a digest of the rest."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents"), 50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
