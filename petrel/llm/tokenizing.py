"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them in one piece.

Exact shortcuts keep this fast and bounded. When a tokenizer discards white space, every word is
encoded on its own, so each distinct word goes to the library once and is then looked up. Words of
small Latin letters, which splitting leaves whole, go straight to the tokenizer's model. Texts
beyond ``CHUNK`` characters are never handed over whole: they are encoded in overlapping chunks
with offsets and spliced where both chunks agree.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from operator import add

import numpy as np

CHUNK = 1 << 16
OVERLAP = 1 << 10
AGREE = 8
WORDS_KEPT = 500_000
#: Plain punctuation without the apostrophe, and a word of Latin letters followed by it.
MARKS = b"!\"#$%&()*+,-./:;<=>?@"
LETTERS_AND_MARKS = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")
#: The UTF-8 bytes of small Latin letters.
SMALL_LETTERS = re.compile(rb"(?:[a-z]|\xC3[\x9F-\xB6\xB8-\xBF])+")
DEFAULT_FILE = "word_bpe_49k.json"


def tokenizer_path(path: str | None) -> str:
    """``path``, or the default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def discards_white_space(spec: dict) -> bool:
    """Whether the first splitting step keeps only matches of a pattern without white space.

    Words on either side of a space then never share a token, whatever they contain.
    """
    step = spec.get("pre_tokenizer") or {}
    step = (step.get("pretokenizers") or [step])[0]
    return (step.get("type") == "Split" and step.get("behavior") == "Removed"
            and bool(step.get("invert")) and " " not in step["pattern"].get("Regex", " ")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                        for t in spec.get("added_tokens", [])))


def parts_letters_and_marks(spec: dict) -> bool:
    """Whether case is ignored and runs of letters and of marks are always encoded apart."""
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    first = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
    pattern = first.get("pattern", {}).get("Regex", "").split("|")
    return (any(s["type"] == "Lowercase" for s in steps)
            and {r"[\p{L}]+", r"[^\s\p{L}\p{N}]+"} <= set(pattern))


def leaves_small_letters(spec: dict) -> bool:
    """Whether a word of small Latin letters reaches the model in one piece, as byte-level text."""
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    split, *later = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    pattern = split.get("pattern", {}).get("Regex", "").split("|")
    return (all(s["type"] in ("NFC", "Lowercase")
                or s["type"] == "Replace" and s["pattern"] == {"Regex": r"\s+"} for s in steps)
            and all(p[:1] == "'" or p in (r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+") for p in pattern)
            and [(s["type"], s.get("add_prefix_space"), s.get("use_regex")) for s in later]
            == [("ByteLevel", False, False)]
            and all("<" in t["content"] for t in spec.get("added_tokens", [])))


def byte_level_table() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters stand for themselves, the other bytes for U+0100 onward in their order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process, so that its word table serves all tasks of the worker."""
    return TextEncoder(path)


class TextEncoder:
    """Encodes texts given as UTF-8 bytes; ids come back as little-endian unsigned 32-bit."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.by_word = discards_white_space(spec)
        self.by_part = self.by_word and parts_letters_and_marks(spec)
        self.by_model = self.by_part and leaves_small_letters(spec)
        self.characters = {b: c for c, b in byte_level_table().items()}
        self.chunk, self.overlap = chunk, overlap
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text."""
        short = [t for t in texts if len(t) <= self.chunk]
        done = iter(self._by_word(short) if self.by_word else self._whole(short))
        return [next(done) if len(t) <= self.chunk else self.encode_long(t.decode())
                for t in texts]

    def _whole(self, texts: list[bytes]) -> list[bytes]:
        found = self.library.encode_batch([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        split = [t.split() for t in texts]  # bytes split at the six ASCII white-space characters
        used = set().union(*split)
        new = list(used.difference(self.words))
        if len(self.words) + len(new) > WORDS_KEPT:
            self.words = {w: self.words[w] for w in used.intersection(self.words)}
        self.words.update(zip(new, self._new_words(new)))
        ids = self.words.__getitem__
        return [b"".join(map(ids, words)) for words in split]

    def _new_words(self, new: list[bytes]) -> list[bytes]:
        """Ids of words; the same letters with another case or other marks are encoded once."""
        if not self.by_part:
            return self._whole(new)
        letters, marks = [], []
        for word in new:
            begin = word.rstrip(MARKS)
            if begin.isalpha():  # of bytes: A-Z and a-z alone
                letters.append(begin.lower())
                marks.append(word[len(begin):])
            elif not word.isascii() and (m := LETTERS_AND_MARKS.fullmatch(word.decode())):
                letters.append(m[1].lower().encode())
                marks.append(m[2].encode())
            else:
                letters.append(word)
                marks.append(b"")
        used = {*letters, *marks}
        missing = used.difference(self.parts)
        if len(self.parts) + len(missing) > WORDS_KEPT:
            self.parts = {p: self.parts[p] for p in used.intersection(self.parts)}
        small = list(filter(SMALL_LETTERS.fullmatch, missing)) if self.by_model else []
        others = list(missing.difference(small))
        self.parts.update(zip(small, map(self._small_letters, small)))
        self.parts.update(zip(others, self._whole(others)))
        ids = self.parts.__getitem__
        return list(map(add, map(ids, letters), map(ids, marks)))

    def _small_letters(self, word: bytes) -> bytes:
        text = word.decode() if word.isascii() else word.decode("latin-1").translate(self.characters)
        return b"".join([t.id.to_bytes(4, "little") for t in self.library.model.tokenize(text)])

    def _piece(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk, and where in the text each token starts."""
        e = self.library.encode(text[begin:end], add_special_tokens=False)
        starts = np.array([a for a, _ in e.offsets], np.int64) + begin
        return np.array(e.ids, "<u4"), starts

    def encode_long(self, text: str) -> bytes:
        """Ids of a text of any length, spliced from overlapping chunks.

        Each next chunk begins ``overlap`` characters before the last one's end. The two are joined
        at a token that starts a word in both and from which on ``AGREE`` tokens are the same, ids
        and places alike. Without such a place the overlap doubles, until in the end the new chunk
        starts where the old one did and replaces it.
        """
        begin, end = 0, min(self.chunk, len(text))
        ids, starts = self._piece(text, begin, end)
        done: list[bytes] = []
        while end < len(text):
            overlap = self.overlap
            while True:
                left = max(begin, end - overlap)
                right = min(len(text), end + self.chunk)
                more, at = self._piece(text, left, right)
                if left == begin:
                    break
                if (cut := common_boundary(text, ids, starts, more, at)) is not None:
                    i, j = cut
                    done.append(ids[:i].tobytes())
                    more, at = more[j:], at[j:]
                    left = int(at[0])
                    break
                overlap *= 2
            ids, starts, begin, end = more, at, left, right
        return b"".join([*done, ids.tobytes()])


def common_boundary(text: str, ids: np.ndarray, starts: np.ndarray, more: np.ndarray,
                    at: np.ndarray) -> tuple[int, int] | None:
    """Places of the same word start in both encodings, ``AGREE`` equal tokens following it."""
    _, left, right = np.intersect1d(starts, at, return_indices=True)
    for i, j in zip(left.tolist(), right.tolist()):
        a, b = slice(i, i + AGREE), slice(j, j + AGREE)
        if (j and i + AGREE <= len(ids) and j + AGREE <= len(more)
                and text[starts[i] - 1] in " \t\n\r\x0b\x0c"
                and np.array_equal(ids[a], more[b]) and np.array_equal(starts[a], at[b])):
            return i, j
    return None
