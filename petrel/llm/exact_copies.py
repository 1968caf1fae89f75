"""Groups of equal texts, found by full comparison in compressed radix tries."""

from __future__ import annotations

import hashlib
import struct
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.llm.arrow import slices, texts_as_bytes
from petrel.llm.storage import stored
from petrel.sources.tables import read_table

#: Bytes of strings and members that a trie holds before it hands subtrees on.
HELD = 64 << 20
#: Stands for a null id, and is larger than any other.
NO_ID = (1 << 63) - 1
#: Every key begins with the text's length and content hash, in so many bytes.
PREFIX = 16
#: White space other than the space itself, as spaces.
TO_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


class Terminal:
    """One distinct string of a trie: its smallest owner, its size in rows, and its members."""

    __slots__ = ("key", "owner", "size", "members")

    def __init__(self, key: bytes):
        self.key, self.owner, self.size, self.members = key, None, 0, array("q")

    def add(self, owner: tuple[int, int], size: int, member: int) -> None:
        if self.owner is None or owner < self.owner:
            self.owner = owner
        self.size += size
        self.members.append(member)


def bit(key: bytes, place: int) -> int:
    return key[place >> 3] >> (7 - (place & 7)) & 1


def first_difference(a: bytes, b: bytes) -> int:
    """The first bit in which two different keys differ. Keys of unequal length differ early."""
    low, high = 0, min(len(a), len(b))
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if a[low:middle] != b[low:middle] else (middle, high)
    return 8 * low + 8 - (a[low] ^ b[low]).bit_length()


class RadixTrie:
    """A Patricia trie: an inner node [place, left, right] tests one bit, chains are left out."""

    def __init__(self) -> None:
        self.root: list | Terminal | None = None
        self.held = 0

    def terminal(self, key: bytes) -> Terminal:
        """The terminal of ``key``, new if the key is."""
        node = self.root
        while type(node) is list:
            node = node[1 + bit(key, node[0])]
        if node is not None and node.key == key:
            return node
        new = Terminal(key)
        self.held += len(key) + 200
        if node is None:
            self.root = new
            return new
        place = first_difference(key, node.key)
        above, node = None, self.root
        while type(node) is list and node[0] < place:
            above, node = node, node[1 + bit(key, node[0])]
        inner = [place, node, new] if bit(key, place) else [place, new, node]
        if above is None:
            self.root = inner
        else:
            above[1 + bit(key, above[0])] = inner
        return new

    def spill(self, key: bytes, keep: int) -> Iterator[Terminal]:
        """Take out subtrees beside the path to ``key``, from the top, until ``keep`` bytes are left.

        Strings with the length and hash of ``key`` stay.
        """
        while self.held > keep and type(self.root) is list and self.root[0] < 8 * PREFIX:
            side = bit(key, self.root[0])
            beside, self.root = self.root[2 - side], self.root[1 + side]
            yield from self._take(beside)

    def rest(self) -> Iterator[Terminal]:
        """Take out everything."""
        node, self.root = self.root, None
        if node is not None:
            yield from self._take(node)

    def _take(self, node: list | Terminal) -> Iterator[Terminal]:
        waiting = [node]
        while waiting:
            node = waiting.pop()
            if type(node) is list:
                waiting += node[1:]
            else:
                self.held -= len(node.key) + 200
                yield node


def grouped(rows: Iterable[tuple[bytes, tuple[int, int], int, int]], held: int) -> Iterator[Terminal]:
    """Terminals of all rows (key, owner, size, member).

    A string comes back several times if its subtree was spilled before its last row. It comes back
    once if rows of the same length and hash follow each other.
    """
    trie = RadixTrie()
    for key, owner, size, member in rows:
        trie.terminal(key).add(owner, size, member)
        if trie.held > held:
            yield from trie.spill(key, held // 2)
    yield from trie.rest()


def in_batches(items: Iterable[Terminal], rows: int = 1000, size: int = 8 << 20
               ) -> Iterator[list[Terminal]]:
    """Lists of up to ``rows`` terminals with about ``size`` bytes of strings and members."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += len(item.key) + 8 * len(item.members)
        if len(batch) == rows or weight >= size:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def with_single_spaces(text: bytes) -> bytes:
    """Each run of ASCII white space as one space."""
    text = text.translate(TO_SPACES)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def copies_within_tasks(docs: DataFrame, held: int) -> DataFrame:
    """One row for each distinct text of an input partition, with the ids that have it.

    However many rows share a text, few rows per task remain to be shuffled.
    """
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            at = 0
            for batch in slices(batches, "text"):
                ids = batch.column("id").fill_null(NO_ID).to_pylist()
                for own, text in zip(ids, texts_as_bytes(batch.column("text"))):
                    text = with_single_spaces(text)
                    digest = hashlib.sha256(text).digest()
                    key = struct.pack(">Q", len(text)) + digest[:8] + text
                    yield key, (own, at), 1, own
                    at += 1

        numbers = iter(range(TaskContext.get().partitionId() << 32, 1 << 63))
        for found in in_batches(grouped(rows(), held)):
            texts = [t.key[PREFIX:] for t in found]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(list(islice(numbers, len(found))), pa.int64()),
                "length": pa.array(map(len, texts), pa.int64()),
                "hash": pa.array([int.from_bytes(t.key[8:PREFIX], signed=True) for t in found], pa.int64()),
                "text": pa.array(texts, pa.binary()),
                "text_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
                "owner": pa.array([t.owner[0] for t in found], pa.int64()),
                "ids": pa.array([t.members for t in found], pa.list_(pa.int64()))})

    return docs.mapInArrow(combine, "part bigint, length bigint, hash bigint, text binary, "
                                    "text_sha256 string, owner bigint, ids array<bigint>")


def owners_of_equal_texts(parts: DataFrame, held: int) -> DataFrame:
    """For each row of ``copies_within_tasks``: the owner of its text over all rows, and the size.

    Rows are dealt over tasks by length and content hash and arrive in that order, so a subtree that
    is spilled has all its strings' rows, and memory does not grow with the task.
    """
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in slices(batches, "text"):
                columns = (batch.column(c).to_pylist() for c in
                           ("part", "length", "hash", "text", "owner", "n"))
                for part, length, code, text, owner, n in zip(*columns):
                    yield struct.pack(">Qq", length, code) + text, (owner, part), n, part

        for found in in_batches(grouped(rows(), held)):
            sizes = [len(t.members) for t in found]
            each = [t for t, n in zip(found, sizes) for _ in range(n)]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([m for t in found for m in t.members], pa.int64()),
                "keep_id": pa.array([t.owner[0] for t in each], pa.int64()),
                "first_part": pa.array([t.owner[1] for t in each], pa.int64()),
                "group_size": pa.array([t.size for t in each], pa.int64())})

    return parts.select("part", "length", "hash", "text", "owner", F.size("ids").alias("n")).repartition(
        "length", "hash").sortWithinPartitions("length", "hash").mapInArrow(
        resolve, "part bigint, keep_id bigint, first_part bigint, group_size bigint")


def exact_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      held: int = HELD) -> DataFrame:
    """The group of equal texts that each document belongs to, and the one that stays.

    Texts are equal when they are after each run of ASCII white space is replaced by one space; white
    space at the ends counts. One row per input row: the id, ``keep_id`` (the smallest id of the
    group), ``group_size`` in rows, ``kept`` and ``text_sha256`` of the text with single spaces, in
    UTF-8. A null text counts as empty. Exactly one row of a group is kept: of rows that share the
    smallest id, any one. A null id counts as larger than all others. Ids are whole numbers. Other
    columns are not read.

    ``held`` bounds the bytes that a task keeps in its trie, beyond those of one text.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    parts = stored(copies_within_tasks(rows, held), "texts")
    named = parts.select("part", "text_sha256", "ids", F.array_position("ids", F.col("owner")).alias("at")
                         ).join(owners_of_equal_texts(parts, held), "part")

    def or_null(own: str) -> Column:
        return F.when(F.col(own) != NO_ID, F.col(own))

    return named.select("*", F.posexplode("ids").alias("place", "id")).select(
        or_null("id").alias(id_column), or_null("keep_id").alias("keep_id"), "group_size",
        ((F.col("part") == F.col("first_part")) & (F.col("place") + 1 == F.col("at"))).alias("kept"),
        "text_sha256")


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, white space aside."""
    return exact_copy_groups(read_table(spark, data_dir, "documents"))
