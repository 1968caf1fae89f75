"""Secrets in documents: fixed patterns, and strings that a battery of tests calls random."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.llm.arrow import slices
from petrel.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = re.compile("password|passwd|secret|token|api_?key", re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{16,}")
#: Every access key, hexadecimal string and string to be tested lies inside such a run.
RUN = re.compile("[A-Za-z0-9+/_-]{16,}")
#: Parts of such a run that may be a key by themselves: of a path or address, and of a longer name.
PARTS = (re.compile("[^/]+"), re.compile("[^/_-]+"))
KINDS = ("assign", "access", "hex", "random")

#: Encodings by their alphabets, smallest first.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "0123456789+/ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
)
SYMBOL_SETS = tuple(map(frozenset, ALPHABETS))
#: How rare each letter is after another in English and other European languages: the
#: negative binary logarithm as a hexadecimal digit, one group per first letter.
LETTER_PAIRS = """
66548767655353759343658975 368a2bab36b3b74af367498d4a 3b6a39c337557839e574499f86 37a619b93867a63af567487c77
67546757675452a7a234668696 4bb7458b29c4b82bf4844dad9d 3a78295536a5744bc55648ad5b 2d7a1da936a5973ae58566df6b
5756465886534246953475b7b6 3fe61aac5965e545fa6449abba 3b5839ab4855962bf44439af68 2896287937747646aa5558af5e
25a729aa47774734f6675acd8a 3a5336483578853ab95357be68 9565665876643364d244446ab6 3a793aa94b748725f2655bae8a
9bcda8cdbdd8d9cd9abc0cacda 38452978395556498545578b66 484939a6474577359552489e75 3a6729a43a779738e464588878
5556466856544376f333977a86 2baa2fea2976a63af67969df5a 3b583a932e89a63565478b9c5e 4a6838da4dda8954b991aab3ac
3446497667365445b543586a97 37662c683d865437b676467c57
""".split()
#: Chance of a lower-case letter, upper-case letter, digit or mark after each of these, in names,
#: paths and hyphenated words that have digits.
CHANGES = ((0.75, 0.02, 0.04, 0.19), (0.25, 0.60, 0.05, 0.10), (0.15, 0.05, 0.70, 0.10),
           (0.60, 0.12, 0.25, 0.03))
#: Standard deviations by which random strings may exceed the expected chi-squared distance.
UNEVEN = 4
#: Shortest string tested.
SHORTEST = 20
#: Accepted share of false discoveries among all strings called random.
FALSE_SHARE = 0.001
#: Resolution, in powers of ten, at which the p-values of the corpus are counted.
STEP = 0.05


def text_bits() -> np.ndarray:
    """Bits by which ordinary text is surprised at each ASCII character after another."""
    codes = np.arange(128)
    letter = np.array([chr(c).isalpha() for c in codes])
    kind = np.select([letter & (codes >= 97), letter, (codes >= 48) & (codes < 58)], [0, 1, 2], 3)
    place = np.where(letter, (codes | 32) - 97, 0)
    pairs = np.array([[int(x, 16) for x in row] for row in LETTER_PAIRS], float)
    within = np.where(letter, math.log2(26), np.where(kind == 2, math.log2(10), 2.0))[None, :]
    within = np.where(letter[:, None] & letter[None, :], pairs[place][:, place], within)
    return within - np.log2(np.array(CHANGES))[kind][:, kind]


TEXT_BITS = text_bits()


def ordinary_text_p(token: str) -> float | None:
    """Chance that ordinary text looks as random as ``token`` does, at most; null: no test.

    The encoding is the smallest alphabet that holds the string. Against it, a runs test (lower
    and upper half of the alphabet), the correlation of neighbours and the chi-squared distance
    from even use must not speak against randomness. The evidence is then how much likelier the
    string is as a random one than as ordinary text, by its letter pairs and its changes between
    letters, digits and marks: text reaches a ratio of r with a chance of 1 / r at most, for each
    alphabet. Strings without a digit or without a letter are not tested.
    """
    used = set(token)
    alphabet = next((a for a, s in zip(ALPHABETS, SYMBOL_SETS) if used <= s), None)
    if alphabet is None or token.isalpha() or not any(c.isalpha() for c in used):
        return None
    n, k = len(token), len(alphabet)
    x = np.array([alphabet.index(c) for c in token])
    upper = x >= k // 2
    high = int(upper.sum())
    expected = 1 + 2 * high * (n - high) / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = 1 + int((upper[1:] != upper[:-1]).sum())
    centred = x - x.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred ** 2).sum()) * math.sqrt(n)
    chi = k / n * float((np.bincount(x) ** 2).sum()) - n
    if (high in (0, n) or abs(runs - expected) > 3.3 * spread or abs(serial) > 3.3
            or chi - (k - 1) > UNEVEN * math.sqrt(2 * (k - 1))):
        return 1.0
    codes = np.frombuffer(token.encode("ascii"), np.uint8)
    bits = float(TEXT_BITS[codes[:-1], codes[1:]].sum()) - (n - 1) * math.log2(k)
    return min(1.0, max(len(ALPHABETS) * 2.0 ** -min(bits, 1000), 1e-300))


def most_random(text: str, start: int, end: int,
                parts: tuple[re.Pattern, ...] = PARTS) -> list[tuple[int, int, float]]:
    """Start, end and p-value of a string, or of its parts between separators if one of them looks more
    random than the whole, as a key in a path does."""
    p = ordinary_text_p(text[start:end])
    found = [] if p is None else [(start, end, p)]
    while parts and parts[0].fullmatch(text, start, end):
        parts = parts[1:]
    inner = [x for part in parts[:1] for m in part.finditer(text, start, end) if m.end() - m.start() >= SHORTEST
             for x in most_random(text, m.start(), m.end(), parts[1:])]
    return inner if inner and (p is None or min(x[2] for x in inner) < p) else found


def tested(text: str) -> Iterator[tuple[int, int, float]]:
    """Start, end and p-value of every string of the text that can be tested.

    The p-value allows for the number of ways in which the string was cut into parts.
    """
    for m in RUN.finditer(text):
        if m.end() - m.start() >= SHORTEST:
            ways = 1 + ("/" in m[0]) + ("_" in m[0] or "-" in m[0])
            yield from ((a, b, min(1.0, ways * p)) for a, b, p in most_random(text, m.start(), m.end()))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, each kind leftmost and without overlaps."""
    spans = []
    if ASSIGN_WORDS.search(text):
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    for run in RUN.finditer(text):
        at = run.start()
        spans += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(run[0])
                  if len(m[0]) >= 18]
        spans += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(run[0])]
    return sorted(spans)


def secret_spans(text: str, most: float) -> list[tuple[int, int, int]]:
    """The fixed patterns, and strings with a p-value up to ``most`` that overlap none of them."""
    spans = base_spans(text)
    if most > 0:
        spans += [(a, 3, b) for a, b, p in tested(text)
                  if p <= most and not any(x < b and a < y for x, _, y in spans)]
    return sorted(spans)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def random_cutoff(docs: DataFrame, text_column: str = "text") -> float:
    """The largest p-value at which false discoveries in the whole corpus stay within their share.

    The Benjamini-Hochberg step over all tested strings of all documents, from counts per
    ``STEP`` of the p-value's exponent; these few thousand counts are all that reaches the driver.
    """
    def exponents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [int(-math.log10(p) / STEP) for text in batch.column("text").to_pylist()
                     if text for _, _, p in tested(text)]
            bins, counts = np.unique(np.array(found, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(counts.astype(np.int64))],
                                             ["bin", "n"])

    counts = docs.select(F.col(text_column).alias("text")).mapInArrow(
        exponents, "bin bigint, n bigint").groupBy("bin").agg(F.sum("n").alias("n")).collect()
    total, found, cutoff = sum(r.n for r in counts), 0, 0.0
    for r in sorted(counts, key=lambda r: -r.bin):
        found += r.n
        upper = 10 ** (-r.bin * STEP)
        if upper * total <= FALSE_SHARE * found:
            cutoff = upper
    return cutoff


def scan_secrets(docs: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Secrets of every document.

    Columns: the id, ``n_assign``, ``n_access`` and ``n_hex`` (spans of the fixed patterns),
    ``base_sha256`` (digest of those spans as text) and ``spans`` (all of them and the random
    strings, as kind:start:end in code points, by start). One row per input row; a null text has
    none. Other columns are not read. Texts are read twice and never shuffled.
    """
    cutoff = random_cutoff(docs, text_column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans = [secret_spans(t or "", cutoff) for t in batch.column("text").to_pylist()]
            base = [[s for s in found if s[1] < 3] for found in spans]
            counts = [pa.array([sum(s[1] == kind for s in found) for found in base], pa.int64())
                      for kind in range(3)]
            digests = [hashlib.sha256(written(found).encode()).hexdigest() for found in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *counts, pa.array(digests, pa.string()),
                 pa.array([written(found) for found in spans], pa.string())],
                ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(
        scan, f"id {rows.schema['id'].dataType.simpleString()}, n_assign bigint, n_access bigint, "
              "n_hex bigint, base_sha256 string, spans string").withColumnRenamed("id", id_column)


def redact_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mark``; everything else stays as it is."""
    cutoff = random_cutoff(docs, text_column)

    def clean(text: str | None) -> str | None:
        end, parts = 0, []
        for start, _, to in secret_spans(text or "", cutoff):
            if start >= end:
                parts += [text[end:start], mark]
            end = max(end, to)
        return "".join([*parts, text[end:]]) if parts else text

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            at = batch.schema.get_field_index(text_column)
            texts = pa.array(map(clean, batch.column(at).to_pylist()), batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(redact, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
