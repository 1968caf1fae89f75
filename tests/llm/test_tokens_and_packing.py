"""Token counts and packing against the tokenizer library applied to whole texts."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from petrel.llm import tokenizing
from petrel.llm.packing import OpenWindows, pack_documents
from petrel.llm.token_counts import count_tokens
from petrel.llm.tokenizing import TextEncoder, tokenizer_path

# Made-up texts with the cases that could break splitting at white space.
TEXTS = [
    "Plain words, it's they'll DON'T 123 4.5!!", "", None, " \t\n ", "a<|endoftext|>b <|endoftext|>",
    "éclair ́x J̌ nbsp here   line \x1c sep \x85 nel", "x" * 5000,
    "the same words " * 9000, "中文 mixed \U0001f600 text", "<|endof text|> <|ENDOFTEXT|>",
    "no" * 70000, "Été, ÜBER!! naïve... x's, ab<|endoftext|> ab<| a'b µ ª İ ß, don't! it's,", "Word, " * 3 + "y" * 150000 + " tail it's",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(None))


def test_counts_equal_the_library(spark, library):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, "null id", "x"), (0, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, count_tokens(docs, limit=20).collect()), key=str)
    want = []
    for i, t, _ in rows:
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        want.append((i, len((t or "").encode()), n, n > 20))
    assert got == sorted(want, key=str)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_long_texts_spliced_from_small_chunks(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, whole = TextEncoder(path, chunk=300, overlap=20), Tokenizer.from_file(path)
    rng = np.random.default_rng(5)
    parts = ["a", "it's", "  ", "\n", "zzzzzzzzzzzz" * 9, "Wörter", "<|endoftext|>", "12,5", "x́"]
    for _ in range(40):
        text = " ".join(rng.choice(parts, 400))
        ids = np.frombuffer(encoder.encode_long(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids


def test_words_of_small_letters_skip_the_text_pipeline(monkeypatch, library):
    # Made-up words, more than the tables keep.
    monkeypatch.setattr(tokenizing, "WORDS_KEPT", 300)
    encoder = TextEncoder(tokenizer_path(None))
    whole, sent = encoder._whole, []
    monkeypatch.setattr(encoder, "_whole", lambda words: sent.extend(words) or whole(words))
    rng = np.random.default_rng(3)
    syllables = ["an", "Thes", "çon", "ß", "ÿe", "ñÄ", "ing", "éré", "Ö", "zz"]
    for _ in range(20):
        text = " ".join("".join(rng.choice(syllables, 4)) + str(rng.choice(["", ",", "?!"]))
                        for _ in range(200))
        ids = np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
    assert set(sent) <= {b"", b",", b"?!"}
    assert len(encoder.words) <= 500 and len(encoder.parts) <= 500


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs).count() == 0 and pack_documents(docs).count() == 0


def test_pieces_restore_every_document(spark, library):
    texts = [*TEXTS, *(f"document number {i} " * (i % 90) for i in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = pack_documents(docs, size=256, windows=4).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    padding = total = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
        total += at
        padding += 256 - at if at & (at - 1) else 0
    assert padding <= 0.07 * total


def test_windows_stay_within_their_number():
    windows = OpenWindows(100, 3, 5)
    rng = np.random.default_rng(1)
    placed = []
    for doc in range(500):
        placed += windows.add(doc, 0, int(rng.integers(1, 250)))
        assert len(windows.free) <= 3 and len(windows.held) <= 3
    placed += windows.close()
    assert {p[0] for p in placed} == set(range(500))
