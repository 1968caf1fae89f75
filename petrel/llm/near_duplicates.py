"""Near duplicates: circulant MinHash, banding, and exact Jaccard similarity of shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.llm.arrow import slices, text_buffer
from petrel.llm.components import components
from petrel.llm.fingerprints import BASE, mixed, windows, word_fingerprints, word_spans
from petrel.llm.storage import stored
from petrel.sources.tables import read_table

#: Bands of ROWS signature values each. Texts of similarity 0.8 share no band once in a million.
BANDS, ROWS = 36, 5
#: Places that the second permutation orders.
PLACES = 1 << 20
#: Shingles whose values are looked up at once.
AT_ONCE = 1 << 14
#: Texts compared in one task: clusters up to BLOCK, or two blocks of a larger one.
BLOCK = 256


@lru_cache(maxsize=1)
def shifted_permutation() -> np.ndarray:
    """Row s holds the second permutation's values for all shifts of place s."""
    order = np.random.default_rng(7).permutation(PLACES).astype(np.uint32)
    width = BANDS * ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:width]]), width)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct fingerprints of each text's shingles of ``width`` words, A-Z as a-z.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    data, at = text_buffer(texts)
    data = np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)
    starts, ends, first = word_spans(data, at)
    words = word_fingerprints(data, starts, ends)
    all_windows = windows(words, width)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(all_windows[a:b - width + 1]))
        else:
            sets.append(mixed(windows(words[a:b], b - a) + np.uint64(b - a)) if b > a
                        else words[:0])
    return sets


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of the signature's bands.

    The first permutation is the fingerprint, whose top bits name a place. All values of the
    signature then come from one second permutation, shifted by one place for each value.
    """
    places = shingles >> np.uint64(44)
    # A block of shingles at a time, as each has a value for every place of the signature.
    signature = np.min([shifted_permutation()[places[k:k + AT_ONCE]].min(axis=0)
                        for k in range(0, len(places), AT_ONCE)], axis=0)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(BASE) + column)
    return keys


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: number of shingles, two sums that identify the set, and the band keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            sets = shingle_sets(batch.column("text"), width)
            keys = [band_keys(s).view(np.int64) if len(s) else None for s in sets]
            sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                    for f in (lambda s: s, lambda s: mixed(s + np.uint64(1)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 *map(pa.array, sums), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "sum1", "sum2", "bands"])

    return docs.mapInArrow(
        sign, "id bigint, n_shingles bigint, sum1 bigint, sum2 bigint, bands array<bigint>")


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all texts which pairs of at least ``percent`` similarity connect.

    Pairs that share a band are compared on their full sets. Of several ways to connect two texts
    one is returned, so there are fewer links than texts.
    """
    n = len(sets)
    keys = np.array([band_keys(s) for s in sets])
    candidates = np.zeros((n, n), bool)
    for band in keys.T:
        order = np.argsort(band, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(band[order])) + 1):
            if len(group) > 1:
                candidates[np.ix_(group, group)] = True
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    present = np.zeros(codes.max() + 1, np.int32)
    group = np.arange(n)
    for i in range(n):
        others = np.flatnonzero(candidates[i, i + 1:]) + i + 1
        others = others[group[others] != group[i]]
        if not len(others):
            continue
        own = codes[ends[i] - sizes[i]:ends[i]]
        present[own] = 1
        if len(others) > n // 8:
            common = np.add.reduceat(present[codes], ends - sizes)[others]
        else:
            common = np.array([present[codes[ends[j] - sizes[j]:ends[j]]].sum() for j in others])
        present[own] = 0
        union = sizes[i] + sizes[others] - common
        for j in others[100 * common >= percent * union]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                yield int(ids[i]), int(ids[j])


def verified_links(docs: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links inside the clusters (node, component) of texts that share bands.

    Small clusters are gathered in bins. A cluster of more than ``BLOCK`` texts is dealt over blocks
    and every two of its blocks meet in a task of their own, so none holds a whole large cluster.
    """
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    bins = F.greatest(F.lit(1), F.ceil(F.lit(clusters.count() / BLOCK))).cast("int")
    placed = clusters.join(sizes, "component").withColumn("blocks", blocks).select(
        F.col("node").alias("id"), F.explode(F.when(
            F.col("blocks") == 1, F.array(F.struct(
                F.lit(None).cast("bigint").alias("cluster"),
                F.pmod(F.xxhash64("component"), bins).cast("int").alias("x"),
                F.lit(0).alias("y")))).otherwise(F.transform(
                    F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
                        F.col("component").alias("cluster"), F.least(own, other).alias("x"),
                        F.greatest(own, other).alias("y"))))).alias("task"))

    def compare(table: pa.Table) -> pa.Table:
        texts = pa.concat_arrays(table.column("text").chunks)
        found = list(linked(table.column("id").to_numpy(), shingle_sets(texts, width), percent))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    # The clusters grow with the corpus, so the texts are always shuffled to them, never the reverse.
    return docs.join(placed.hint("merge"), "id").select("task.*", "id", "text").groupBy(
        "cluster", "x", "y").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two texts are linked when their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` hundredths; groups are what links connect. Columns: the id, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept`` (the document with that id). One row
    per input row. Texts without words are linked with nothing. Equal sets are one text in all
    comparisons, so copies cost nothing. Rows that share an id count as one document; a row with a
    null id has a null group and is kept. Ids are whole numbers. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signed = stored(signatures(docs, width), "signatures")
    same_set = ["n_shingles", "sum1", "sum2"]
    nodes = stored(signed.where("n_shingles > 0 and id is not null").groupBy(same_set).agg(
        F.min("id").alias("node")), "nodes")
    bands = signed.join(nodes.select("node"), F.col("id") == F.col("node"), "left_semi").select(
        "id", F.explode("bands").alias("band"))
    leaders = stored(bands.groupBy("band").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
        .select("band", "leader"), "bands")
    clusters = stored(components(bands.join(leaders, "band").select(
        F.col("leader").alias("a"), F.col("id").alias("b"))), "clusters")
    groups = components(verified_links(docs, clusters, width, percent))
    named = stored(nodes.join(groups, "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("component")), "groups")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.select("id", *same_set).join(named, same_set, "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all its columns."""
    kept = near_duplicate_groups(docs, width, percent, id_column, text_column).where("kept").select(
        F.col(id_column).alias("_kept_id")).distinct()
    return docs.join(kept, docs[id_column].eqNullSafe(F.col("_kept_id")), "left_semi")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, similarity of 0.85 or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=85)
