"""Which document has a fingerprint first, for fingerprints of all documents.

Documents are dealt over chunks of a few megabytes by a hash of their ids. A chunk claims each of its
distinct fingerprints once, for the smallest id that has it, so a fingerprint found in a third of all
documents is no more than one claim per chunk. Claims meet by fingerprint, packed as arrays, and
each chunk is told the first owner of those that other chunks claim as well.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a chunk, on average, and chunks whose fingerprints one slot takes.
CHUNK_BYTES = 4 << 20
CHUNKS_PER_SLOT = 4
CLAIMS = "slot int, chunk int, keys binary, owners binary"
ANSWERS = "chunk int, keys binary, owners binary"
#: Stands for a null id, and is larger than any other.
NO_ID = (1 << 63) - 1


def in_chunks(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """Columns chunk, id and text of the documents, and the number of slots for their fingerprints.

    Both chunks and slots grow with the bytes of text, so none gets larger with the corpus. Ids are
    taken as whole numbers. A null id counts as larger than all others.
    """
    size = docs.agg(F.sum(F.octet_length(text_column)), F.count("*")).first()
    chunks = max(1, -(-((size[0] or 0) + 100 * size[1]) // CHUNK_BYTES))
    slots = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                chunks // CHUNKS_PER_SLOT)
    own = F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID))
    return docs.select(own.alias("id"), F.col(text_column).alias("text")).select(
        F.pmod(F.xxhash64("id", F.length("text") * (F.col("id") == NO_ID).cast("int")),
               F.lit(chunks)).cast("int").alias("chunk"), "id", "text"), slots


def smallest_owners(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the smallest owner of each, and whether it has another one."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    if not len(first):
        return keys, owners, np.zeros(0, bool)
    least = np.minimum.reduceat(owners, first)
    return keys[first], least, np.maximum.reduceat(owners, first) != least


def claim_table(chunk: int, keys: np.ndarray, owners: np.ndarray, slots: int) -> pa.Table:
    """A chunk's claims, one row for each slot of fingerprints."""
    keys, owners, _ = smallest_owners(keys, owners)
    slot = (keys % np.uint64(slots)).astype(np.int64)
    order = np.argsort(slot, kind="stable")
    keys, owners, slot = keys[order], owners[order], slot[order]
    cuts = np.flatnonzero(np.diff(slot)) + 1
    names = slot[np.concatenate([[0], cuts]).astype(int)] if len(slot) else slot
    parts = [(k.tobytes(), o.tobytes()) for k, o in
             zip(np.split(keys, cuts), np.split(owners, cuts))] if len(slot) else []
    return pa.table({
        "slot": pa.array(names, pa.int32()), "chunk": pa.array([chunk] * len(parts), pa.int32()),
        "keys": pa.array([k for k, _ in parts], pa.binary()),
        "owners": pa.array([o for _, o in parts], pa.binary())})


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and owners of all rows, and the number of keys in each row."""
    keys = table.column("keys").to_pylist()
    return (np.frombuffer(b"".join(keys), np.uint64),
            np.frombuffer(b"".join(table.column("owners").to_pylist()), np.int64),
            np.array([len(k) // 8 for k in keys], np.int64))


def sorted_owners(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each claim, the key's smallest owner; and whether there are several claims of it."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    least = np.full(len(counts), NO_ID, np.int64)
    np.minimum.at(least, inverse, owners)
    return least[inverse], counts[inverse] > 1


Resolver = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def first_owners(claims: DataFrame, resolve: Resolver = sorted_owners) -> DataFrame:
    """For each chunk, the first owners of the fingerprints that other chunks claim too."""
    def answer(table: pa.Table) -> pa.Table:
        keys, owners, sizes = unpacked(table)
        least, several = resolve(keys, owners)
        ends = np.cumsum(sizes)
        rows = [(c, keys[a:b][several[a:b]].tobytes(), least[a:b][several[a:b]].tobytes())
                for c, a, b in zip(table.column("chunk").to_pylist(), ends - sizes, ends)
                if several[a:b].any()]
        chunks, found, first = zip(*rows) if rows else ((), (), ())
        return pa.table({"chunk": pa.array(chunks, pa.int32()), "keys": pa.array(found, pa.binary()),
                         "owners": pa.array(first, pa.binary())})

    return claims.groupBy("slot").applyInArrow(answer, ANSWERS)


class Owners:
    """First owners of fingerprints, as one chunk knows them from its own texts and the answers."""

    def __init__(self, keys: np.ndarray, owners: np.ndarray, answers: pa.Table):
        self.keys, self.least, self.shared = smallest_owners(keys, owners)
        told, first, _ = unpacked(answers)
        if len(told):
            at = np.searchsorted(self.keys, told)
            at[at == len(self.keys)] = 0
            known = self.keys[at] == told
            self.least[at[known]] = np.minimum(self.least[at[known]], first[known])
            self.shared[at[known]] = True

    def _at(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, keys)

    def is_shared(self, keys: np.ndarray) -> np.ndarray:
        """Whether several documents have the fingerprint."""
        return self.shared[self._at(keys)]

    def is_earlier(self, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether a document with a smaller id than ``ids`` has the fingerprint."""
        return self.least[self._at(keys)] < ids


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``length`` places from one of ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, size), -1)
    return np.cumsum(steps[:-1]) > 0
