"""Token alignment against both libraries applied to whole texts, byte by byte."""

import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from petrel.llm import token_alignment
from petrel.llm.storage import stored
from petrel.llm.token_alignment import align_tokens, byte_level_table
from petrel.sources.tables import read_table

# Made-up texts with shared characters, odd white space and strings of special tokens.
TEXTS = [
    "Plain words, it's   they'll 123", "", None, " ", "  ", "a ", " a  b ", "tab\there\n  next \n", "▁ x",
    "no▁space", "<|endoftext|> <s> </s> <0x41>", "漢字 and \U00013000 \U0001f600\U0001f600 é ́x", "nbsp  here \x1c z",
    "same words again " * 50, "same words again " * 50, "ÄÖÜ ß", "\x00 zero", "x" * 3000,
]


def expected(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    codes = byte_level_table()

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def placed(ids, parts):
        at, found = 0, []
        for i, part in zip(ids, parts):
            found.append((i, at, at + len(part)))
            at += len(part)
        return found

    texts = []
    for own, text in rows:
        left, right = [], []
        if text:
            e = a.encode(" " + text, add_special_tokens=False)
            parts_a = [bytes(codes[c] for c in t) for t in e.tokens]
            ids = b.encode(text)
            parts_b = [b_bytes(i) for i in ids]
            if b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
                left, right = placed(e.ids, parts_a), placed(ids, parts_b)
        links = [(x, y) for x, s, t in left for y, u, v in right if s < v and u < t]
        cuts = sorted({t for *_, t in left} & {v for *_, v in right})
        groups = []
        for lo, hi in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, s, t in side if lo <= s < hi)
                                   for side in (left, right)))
        texts.append((own, len(left), len(right), groups, links))
    counts = Counter(p for *_, links in texts for p in links)
    top = {}
    for (_, y), n in counts.items():
        top[y] = max(top.get(y, 0), n)
    return Counter((own, n_a, n_b, len(groups), len(links), sum(counts[p] == top[p[1]] for p in links),
                    sum(counts[p] for p in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                   for own, n_a, n_b, groups, links in texts)


@pytest.mark.parametrize("chunk", [300, 8 << 20])
def test_equals_both_libraries(spark, chunk):
    rows = [*enumerate(TEXTS), (None, "null id"), (0, "repeated id")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_a int")
    got = Counter(map(tuple, align_tokens(docs, chunk=chunk).collect()))
    assert got == expected(rows)


def test_documents(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents").where("length(text) < 1000").repartition(3)
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert Counter(map(tuple, align_tokens(docs, chunk=20_000).collect())) == expected(rows)


def test_words_are_encoded_many_at_a_time():
    folder = os.environ["TOKENIZER_DIR"]
    pair = token_alignment.TokenizerPair(os.path.join(folder, token_alignment.BYTE_LEVEL_FILE),
                                         os.path.join(folder, token_alignment.PIECE_FILE))
    given = []

    class Spy:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            def call(texts, **options):
                given.append(len(texts))
                return getattr(self.tokenizer, name)(texts, **options)
            return call

    pair.a, pair.b = Spy(pair.a), Spy(pair.b)
    # One made-up word has the sign that the piece model writes for a space, so it has no tokens.
    words = [f" w{i}ord" for i in range(2000)] + [" no\u2581space"]
    sizes = [pair.sizes[k] for k in pair.numbers(words)]
    assert [fine for *_, fine in sizes] == [True] * 2000 + [False]
    assert sum(given) < 500


def test_stored_row_groups_stay_small(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(token_alignment, "stored", lambda *a: kept.append(stored(*a)) or kept[0])
    docs = spark.range(0, 24, 1, 1).selectExpr("id AS doc_id", "repeat('same words again ', 60000) AS text")
    assert align_tokens(docs).where("n_links > 0").count() == 24
    groups = [f.metadata.row_group(k) for f in map(pq.ParquetFile, [f.removeprefix("file://") for f in kept[0].inputFiles()]) if f.metadata.num_rows
              for k in range(f.metadata.num_row_groups)]
    assert len(groups) > 1 and max(g.total_byte_size for g in groups) < 12 << 20


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs).count() == 0
