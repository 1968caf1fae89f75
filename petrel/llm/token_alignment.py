"""How the tokens of two tokenizers lie over each other in the same texts."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrel.llm.arrow import slices
from petrel.llm.storage import stored
from petrel.llm.tokenizing import byte_level_table
from petrel.sources.tables import read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SPACE = "▁"
LETTER, MARK = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F", "!-/:-@\\[-`{-~"
#: A text is cut before a space that follows no white space, and before a mark that follows a Latin
#: letter. No token of either kind crosses such a place.
SEGMENT = re.compile(rf"[\s\S](?:[^ {MARK}]+|(?<=\s) |(?<![{LETTER}])[{MARK}])*")
CROSSING = re.compile(rf"[{LETTER}][{MARK}]|[^{SPACE}]{SPACE}")
#: Bytes of text in a chunk, which is one row of about that size, and chunks in a row group.
CHUNK = 2 << 20
GROUP_ROWS = 4
#: Segments that a worker remembers.
REMEMBERED = 300_000
#: Segments that are encoded as one text.
LINE = 100
#: What goes before a segment without a space, so that the library's own space is not in its tokens.
BEFORE = "a"


class TokenizerPair:
    """Aligned tokens of text segments, each distinct one encoded once while it is remembered."""

    def __init__(self, byte_level: str, piece: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece)
        with open(byte_level, encoding="utf-8") as f:
            spec = json.load(f)
        codes = byte_level_table()
        vocabulary = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.a_bytes = {i: bytes(codes[c] for c in t) if all(c in codes for c in t) else t.encode()
                        for t, i in vocabulary.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(CROSSING.search(p) for i, p in enumerate(pieces)
               if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))):
            raise ValueError(f"{piece} has pieces that go on after a word's end")
        self.before = len(self.b.encode(BEFORE))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_sizes[list(self.a_bytes)] = list(map(len, self.a_bytes.values()))
        self.b_sizes = np.array(list(map(len, self.b_bytes)), np.int64)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.lengths = array("q")
        #: Per segment: tokens of A, of B, groups, and whether both decode to the segment. If they do
        #: not, the segment has no tokens.
        self.sizes: list[tuple[int, int, int, bool]] = []
        #: Ids of each segment's groups as text, and its linked pairs as A id << 32 | B id.
        self.groups: list[bytes] = []
        self.links: list[bytes] = []

    def numbers(self, segments: list[str]) -> np.ndarray:
        """The number of each segment; unknown ones are encoded first."""
        new = list(set(segments).difference(self.number))
        for k in range(0, len(new), 10_000):
            # Between two segments that begin with a space and end in none lies a place to cut, so
            # many of them are encoded as one line.
            joined, single = [], []
            for segment in new[k:k + 10_000]:
                (joined if segment[0] == " " and not segment[-1].isspace() else single).append(segment)
            self._learn([joined[i:i + LINE] for i in range(0, len(joined), LINE)] + [[s] for s in single])
        return np.fromiter(map(self.number.__getitem__, segments), np.uint32, len(segments))

    def _learn(self, lines: list[list[str]]) -> None:
        texts = ["".join(line) for line in lines]
        own_space = [t[0] == " " and len(t) > 1 for t in texts]
        whole, a_ids, b_ids = [], [], []
        broken, again = [], []
        for line, text, own, a, b in zip(
                lines, texts, own_space, self.a.encode_batch_fast(texts, add_special_tokens=False),
                self.b.encode([t[1:] if own else BEFORE + t for t, own in zip(texts, own_space)])):
            a, b = a.ids, b if own else b[self.before:]
            if (b"".join([self.a_bytes[i] for i in a]) == text.encode()
                    == b"".join([self.b_bytes[i] for i in b])):
                whole += line
                a_ids += a
                b_ids += b
            elif len(line) > 1:
                again += [[s] for s in line]
            else:
                broken += line
        if whole:
            # Tokens may share a character, so places are counted in bytes.
            ends = np.cumsum([len(s.encode()) for s in whole])
            a, b = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
            n_a, n_b, n_groups, groups, links = overlaps(
                ends, (a, np.cumsum(self.a_sizes[a])), (b, np.cumsum(self.b_sizes[b])))
            self._remember(whole, zip(n_a, n_b, n_groups, repeat(True)), groups, links)
        self._remember(broken, repeat((0, 0, 0, False), len(broken)), [b""] * len(broken), [b""] * len(broken))
        if again:
            self._learn(again)

    def _remember(self, segments: list[str], sizes: Iterable[tuple[int, int, int, bool]],
                  groups: list[bytes], links: list[bytes]) -> None:
        self.number.update(zip(segments, count(len(self.sizes))))
        self.lengths.extend(map(len, segments))
        self.sizes += sizes
        self.groups += groups
        self.links += links


Tokens = tuple[np.ndarray, np.ndarray]


def overlaps(segments: np.ndarray, a: Tokens, b: Tokens
             ) -> tuple[list[int], list[int], list[int], list[bytes], list[bytes]]:
    """Number of tokens of A, of B and of groups, the groups' text and the links of each segment.

    Segments are given by their ends in a row of bytes, tokens by their ids and ends there. Between two
    neighbouring ends of tokens lie bytes of one token of A and one of B, a link.
    """
    ends_a, ends_b = (np.zeros(segments[-1] + 1, bool) for _ in range(2))
    ends_a[a[1]] = ends_b[b[1]] = True
    both = ends_a & ends_b
    cuts, common = np.flatnonzero(ends_a | ends_b), np.flatnonzero(both)
    links = (a[0][np.searchsorted(a[1], cuts)] << 32 | b[0][np.searchsorted(b[1], cuts)]).astype("<i8")
    # Tokens in the order of groups, those of A first, each followed by its separator.
    ends, of_b = np.concatenate([a[1], b[1]]), np.repeat([0, 1], [len(a[1]), len(b[1])])
    order = np.argsort(2 * np.searchsorted(common, ends) + of_b, kind="stable")
    mark = np.where(both[ends], 1 + of_b, 0)[order]
    ids = pa.array(np.concatenate([a[0], b[0]])[order]).cast(pa.string())
    text = pc.binary_join_element_wise(ids, pa.array([",", "|", ";"]).take(pa.array(mark)), "")
    _, places, data = text.buffers()
    places, data = np.frombuffer(places, np.int32), data.to_pybytes()

    def sliced(buffer: bytes, ends: np.ndarray) -> list[bytes]:
        return [buffer[x:y] for x, y in pairwise([0, *ends.tolist()])]

    until_a, until_b, until_group, until_link = (
        np.searchsorted(found, segments, "right") for found in (a[1], b[1], common, cuts))
    return (*(np.diff(until, prepend=0).tolist() for until in (until_a, until_b, until_group)),
            sliced(data, places[until_a + until_b]), sliced(links.tobytes(), 8 * until_link))


def chunk_row(pair: TokenizerPair, number: int, ids: list, documents: list[np.ndarray]) -> dict:
    """One chunk: a row per document in lists, and the segments with their links, as positions in the
    list of the chunk's distinct pairs."""
    lengths = np.array([len(d) for d in documents], np.int64)
    used, segments = np.unique(np.concatenate(documents), return_inverse=True)
    owner = np.repeat(np.arange(len(documents)), lengths)
    sizes = np.array([pair.sizes[k] for k in used], np.int64).reshape(-1, 4)
    whole = np.bincount(owner[sizes[segments, 3] == 0], minlength=len(documents)) == 0
    whole &= lengths > 0
    n_a, n_b, n_groups = (np.bincount(owner, sizes[segments, c], len(documents)).astype(np.int64) * whole
                          for c in range(3))
    hashes = []
    for document, fine in zip(documents, whole):
        hashes.append(hashlib.sha256(b"".join([pair.groups[k] for k in document.tolist()])[:-1]
                                     ).hexdigest() if fine else "")
    links = [pair.links[k] for k in used.tolist()]
    n_links = np.array([len(x) // 8 for x in links], np.int64)
    pairs, places = np.unique(np.frombuffer(b"".join(links), "<i8"), return_inverse=True)
    times = np.bincount(segments[whole[owner]], minlength=len(used))
    counts = np.bincount(places, np.repeat(times, n_links), len(pairs)).astype(np.int64)
    return {"chunk": number, "ids": ids, "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
            "groups_sha256": hashes, "n_segments": np.where(whole, lengths, 0),
            "segments": segments[whole[owner]].astype("<u4").tobytes(),
            "segment_links": n_links.astype("<u4").tobytes(), "places": places.astype("<u4").tobytes(),
            "pairs": pairs, "counts": counts}


CHUNKS = pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), *(
    (name, pa.list_(pa.int64())) for name in ("n_a", "n_b", "n_groups")),
    ("groups_sha256", pa.list_(pa.string())), ("n_segments", pa.list_(pa.int64())),
    *((name, pa.binary()) for name in ("segments", "segment_links", "places")),
    ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
CHUNKS_SQL = ("chunk bigint, ids array<bigint>, n_a array<bigint>, n_b array<bigint>, "
              "n_groups array<bigint>, groups_sha256 array<string>, n_segments array<bigint>, "
              "segments binary, segment_links binary, places binary, pairs array<bigint>, "
              "counts array<bigint>")


def aligned_chunks(docs: DataFrame, byte_level: str | None, piece: str | None, size: int) -> DataFrame:
    """The documents of each input partition in chunks of about ``size`` bytes, aligned."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        pair = TokenizerPair(byte_level or os.path.join(folder, BYTE_LEVEL_FILE),
                             piece or os.path.join(folder, PIECE_FILE))
        numbers = iter(range(TaskContext.get().partitionId() << 32, 1 << 63))
        ids, documents, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([chunk_row(pair, next(numbers), ids, documents)], CHUNKS)

        for batch in slices(batches, "text", size // 2):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for own, text, document in zip(batch.column("id").to_pylist(), texts, numbered(pair, texts)):
                ids.append(own)
                documents.append(document)
                held += len(text) + 100
            if held >= size:
                yield chunk()
                ids, documents, held = [], [], 0
                if len(pair.number) > REMEMBERED:
                    pair.forget()
        if ids:
            yield chunk()

    return docs.mapInArrow(align, CHUNKS_SQL)


def numbered(pair: TokenizerPair, texts: list[str], at_once: int = 500_000) -> list[np.ndarray]:
    """Numbers of the segments of each text, a space put before it; an empty text has none.

    Segments are encoded together, however short the texts, and at most ``at_once`` at a time.
    """
    found = chain.from_iterable(SEGMENT.findall(" " + t) if len(t) < at_once else
                                (m[0] for m in SEGMENT.finditer(" " + t)) for t in texts if t)
    parts = []
    while part := list(islice(found, at_once)):
        parts.append(pair.numbers(part))
    numbers = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    # The segments of a text add up to its length and the space before it.
    ends = np.cumsum([len(t) + 1 if t else 0 for t in texts])
    lengths = np.array(pair.lengths, np.int64)[numbers] if len(numbers) else np.zeros(0, np.int64)
    return np.split(numbers, np.searchsorted(np.cumsum(lengths), ends, "right")[:-1])


def align_tokens(docs: DataFrame, byte_level: str | None = None, piece: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Alignment of each text's tokens by a byte-level tokenizer (A) and a sentencepiece model (B).

    A encodes a space and the text, B the text, before which it puts a space itself; strings of special
    tokens are plain text. Places where tokens of both end cut the text into groups. A link is a token
    of A and one of B whose bytes overlap; a pair of ids counts as often as links hold it in all texts.
    One row per input row: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links with
    the most frequent A id of their B id, ties included), ``count_sum`` (the pairs' counts, over all
    links) and ``groups_sha256`` of the groups' ids, written as ``a1,a2|b1;a3|b2,b3``. Texts that are
    null or empty, or that a tokenizer does not give back byte by byte, have zeros and an empty string.
    Repeated rows count each time, null ids stay. Ids are whole numbers. Other columns are not read.

    Texts are aligned once, in chunks. Each chunk then learns the counts of the pairs it has, so a pair
    that every document has is one row per chunk. ``byte_level`` and ``piece`` are paths that all
    machines can read; the default is a file in the folder that ``TOKENIZER_DIR`` names. A very long
    text without spaces is encoded in one piece.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    chunks = stored(aligned_chunks(rows, byte_level, piece, chunk), "alignment", GROUP_ROWS)
    claims = chunks.select(F.col("chunk").alias("home"), F.explode(F.arrays_zip("pairs", "counts")).alias(
        "p")).select("home", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n"))
    most = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    totals = claims.groupBy("pair").agg(F.sum("n").alias("n")).withColumn(
        "best", F.col("n") == F.max("n").over(most))
    answers = claims.select("home", "pair").join(totals, "pair")

    def finish(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.drop_columns(["pairs", "counts"]).to_pylist()[0]
        answers = answers.sort_by("pair")
        places = np.frombuffer(row["places"], "<u4")
        segments = np.frombuffer(row["segments"], "<u4")
        n_links = np.frombuffer(row["segment_links"], "<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(n_links)), n_links)
        documents = np.repeat(np.arange(len(row["ids"])), row["n_segments"])

        def over_links(values: np.ndarray) -> np.ndarray:
            of_segment = np.zeros(len(n_links), np.int64)
            np.add.at(of_segment, owner, values)
            total = np.zeros(len(row["ids"]), np.int64)
            np.add.at(total, documents, of_segment[segments])
            return total

        count, best = (answers.column(c).to_numpy().astype(np.int64)[places] for c in ("n", "best"))
        return pa.table({
            "id": pa.array(row["ids"], pa.int64()), "n_a": row["n_a"], "n_b": row["n_b"],
            "n_groups": row["n_groups"], "n_links": over_links(np.ones(len(places), np.int64)),
            "n_best": over_links(best), "count_sum": over_links(count),
            "groups_sha256": pa.array(row["groups_sha256"], pa.string())})

    return chunks.groupBy("chunk").cogroup(answers.groupBy("home")).applyInArrow(
        finish, "id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                "count_sum bigint, groups_sha256 string").withColumnRenamed("id", id_column)


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned tokens of all documents under the byte-level and the piece vocabulary."""
    return align_tokens(read_table(spark, data_dir, "documents"))
