"""Licence notices in documents, found by a positional index of the rarest words of their key phrases.

Of a document's licence words, only the rarest are looked up. Each of their places in a notice says where
that notice would begin in the document. Where two words agree on it, the key phrase is verified.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.llm.expressions import let
from petrel.sources.tables import read_table

#: Phrases that always give a label, wherever their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Notice:
    """A licence notice; every text that holds the words of ``key`` in a row has its label.

    One other word may stand inside the key phrase where most of the notice surrounds it, unless the
    phrase is ``strict``. If ``not_first``, it does not count where version 1 follows it.
    """

    label: str
    text: str
    key: str
    not_first: bool = False
    strict: bool = False


#: Licence identifiers as source files state them, by label.
IDENTIFIERS = {
    "apache-2.0": ["Apache-2.0"], "mit": ["MIT"], "gpl-3.0": ["GPL-3.0"], "gpl-2.0": ["GPL-2.0"],
    "lgpl": ["LGPL"], "agpl": ["AGPL"], "mpl-2.0": ["MPL-2.0"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "isc": ["ISC"], "cc0": ["CC0-1.0"], "cc-by-4.0": ["CC-BY-4.0"], "cc-by-sa-4.0": ["CC-BY-SA-4.0"],
    "cc-by-nc-4.0": ["CC-BY-NC-4.0"], "cc-by-nd-4.0": ["CC-BY-ND-4.0"],
}
NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license",
           not_first=True),
    Notice("mit", "Released under the MIT License", "mit license"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
           "this software and associated documentation files", "free of charge to any person obtaining a copy"),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3",
           "general public license version 3"),
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2",
           "general public license version 2"),
    Notice("lgpl", "licensed under the GNU Lesser General Public License",
           "lesser general public license"),
    Notice("agpl", "licensed under the GNU Affero General Public License",
           "affero general public license"),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0",
           "mozilla public license", not_first=True),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without "
           "modification, are permitted", "redistribution and use in source and binary forms"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose "
           "with or without fee is hereby granted", "permission to use copy modify"),
    Notice("cc0", "dedicated to the public domain under CC0 1.0 Universal", "cc0 1 0", strict=True),
    Notice("cc-by-4.0", "Licensed under CC BY 4.0", "cc by 4 0", strict=True),
    Notice("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "cc by sa 4 0", strict=True),
    Notice("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4 0", strict=True),
    Notice("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0", "cc by nd 4 0", strict=True),
    Notice("reserved", "All rights reserved", "all rights reserved", strict=True),
    *(Notice(label, f"SPDX-License-Identifier: {name}", f"license identifier {name}", strict=True)
      for label, names in IDENTIFIERS.items() for name in names),
)
#: Codes of (notice, place) pairs: notice * STRIDE + place, places shifted to stay positive.
STRIDE, SHIFT = 1 << 40, 1 << 12
#: Places by which a word may stand before or after its own in a reworded notice.
EARLY, LATE = 4, 2
#: Share of a notice's words that must be near their places if its key phrase is interrupted.
NEAR = 0.8


def notice_words(text: str) -> list[str]:
    return re.findall("[0-9a-z]+", text.lower())


def key_place(notice: Notice) -> int:
    """Where the key phrase begins among the notice's words."""
    words, key = notice_words(notice.text), notice_words(notice.key)
    return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


def text_words(text: Column) -> Column:
    """Lower-case runs of letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))),
                                  r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_weights(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES,
                 text_column: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all documents, of every word of the notices.

    The result is as large as the notices' vocabulary, whatever the corpus.
    """
    vocabulary = sorted({w for n in notices for w in notice_words(n.text)})
    found = docs.select(F.explode(F.array_append(F.array_intersect(
        F.lit(vocabulary), text_words(F.col(text_column))), "")).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    total = counts.get("", 0)
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) for w in vocabulary}


def postings(notices: tuple[Notice, ...], weights: dict[str, float]) -> tuple[dict[str, list[int]], ...]:
    """Two indexes, for the earlier and the later of the two rarest words of each key phrase: the codes of
    each word's places in notices.

    A word at place p of notice n has the code of (n, -p), so that adding the word's place in a text gives
    the place where the notice would begin. No key phrase is without its rarest words, so the weights
    decide only how many places are tried, not what is found.
    """
    indexes: tuple[dict[str, list[int]], ...] = ({}, {})
    for n, notice in enumerate(notices):
        key = notice_words(notice.key)
        rarest = sorted(range(len(key)), key=lambda k: (-weights[key[k]], k))[:2]
        for index, k in zip(indexes, sorted(rarest)):
            index.setdefault(key[k], []).append(n * STRIDE + SHIFT - key_place(notice) - k)
    return indexes


def phrase_places(found: Column, phrases: list[str]) -> Column:
    """Starts of the phrases among the words."""
    def starts(i: Column) -> Column:
        here = F.lit(False)
        for phrase in phrases:
            match = F.lit(True)
            for k, word in enumerate(phrase.split()):
                match = match & (F.get(found, i + k) == word)
            here = here | match
        return F.coalesce(here, F.lit(False))

    return F.filter(F.transform(found, lambda w, i: F.when(starts(i), i)), lambda i: i.isNotNull())


def notice_matches(found: Column, indexes: tuple[dict[str, list[int]], ...],
                   notices: tuple[Notice, ...]) -> Column:
    """(label, score) of every notice in the text; the score is its share of words near their places."""
    table = F.array(*(F.struct(
        F.lit(n.label).alias("label"), F.lit(notice_words(n.text)).alias("words"),
        F.lit(notice_words(n.key)).alias("key"), F.lit(key_place(n)).alias("at"),
        F.lit(n.not_first).alias("not_first"), F.lit(n.strict).alias("strict")) for n in notices))

    def begins(index: dict[str, list[int]]) -> Column:
        """Codes of the places where the index's words say that a notice begins."""
        lookup = F.create_map(*(x for w, codes in index.items() for x in (F.lit(w), F.lit(codes))))
        hits = F.filter(F.transform(found, lambda w, i: F.when(
            w.isin(list(index)), F.struct(w.alias("w"), i.alias("i")))), lambda h: h.isNotNull())
        return F.flatten(F.transform(hits, lambda h: F.transform(
            F.element_at(lookup, h["w"]), lambda code: code + h["i"])))

    def agreed(pair: Column) -> Column:
        """Places on which both words agree, or differ by one word between them."""
        return F.array_union(F.array_intersect(pair["a"], pair["b"]), F.array_intersect(
            pair["a"], F.transform(pair["b"], lambda code: code - 1)))

    def first_version(i: Column) -> Column:
        return F.coalesce(F.get(found, i).isin("1", "v1") | (
            F.get(found, i).isin("v", "version") & (F.get(found, i + 1) == "1")), F.lit(False))

    def key_stands(n: Column, at: Column, inserted: int) -> Column:
        """Whether each key word is at its place or at most so many places later, and no version 1 follows."""
        def there(w: Column, k: Column) -> Column:
            return F.coalesce(F.array_contains(F.slice(found, at + k + 1, inserted + 1), w), F.lit(False))
        return F.forall(F.transform(n["key"], there), lambda same: same) & ~(
            n["not_first"] & first_version(at + F.size(n["key"]) + inserted))

    def near(n: Column, begin: Column) -> Column:
        """Share of the notice's words that stand near their places."""
        def there(w: Column, k: Column) -> Column:
            start = F.greatest(begin + k - EARLY, F.lit(0))
            return F.array_contains(F.slice(found, start + 1, begin + k + LATE + 1 - start), w)
        return F.size(F.filter(F.transform(n["words"], lambda w, k: F.when(
            begin + k + LATE >= 0, there(w, k))), lambda same: same)) / F.size(n["words"])

    def verified(code: Column) -> Column:
        notice = F.get(table, F.floor(code / F.lit(STRIDE)).cast("int"))
        begin = (code % STRIDE - SHIFT).cast("int")
        return let(F.struct(notice.alias("n"), begin.alias("begin"), near(notice, begin).alias("near")),
                   lambda m: F.when(
            key_stands(m["n"], m["begin"] + m["n"]["at"], 0) | (
                ~m["n"]["strict"] & (m["near"] >= NEAR) & key_stands(m["n"], m["begin"] + m["n"]["at"], 1)),
            F.struct(m["n"]["label"].alias("label"), m["near"].alias("score"))))

    both = F.arrays_overlap(found, F.lit(sorted(indexes[0]))) & F.arrays_overlap(found, F.lit(sorted(indexes[1])))
    pair = F.struct(begins(indexes[0]).alias("a"), begins(indexes[1]).alias("b"))
    return F.when(both, F.filter(F.transform(let(pair, agreed), verified), lambda m: m.isNotNull()))


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence labels of every document.

    Columns: the id, ``n_words``, ``n_base`` (places of the fixed phrases), ``first_word`` and
    ``last_word`` (the first and last such place, null if none), ``base_labels``, ``labels`` (those
    of notices too; both sorted and joined by commas) and ``score`` (the largest share of a
    notice's words near their places; 0 if none). One row per input row, no shuffle of texts. A null text
    has no words. Other columns are not read.
    """
    indexes = postings(notices, word_weights(docs, notices, text_column))
    marks = F.lit(sorted({p.split()[-1] for p in PHRASES}))

    def report(found: Column) -> Column:
        places = F.when(F.arrays_overlap(found, marks), phrase_places(found, list(PHRASES)))
        return let(F.struct(F.coalesce(places, F.array().cast("array<int>")).alias("places"),
                            notice_matches(found, indexes, notices).alias("notices")),
                   lambda r: summary(found, r["places"], r["notices"]))

    def summary(found: Column, places: Column, matches: Column) -> Column:
        label = F.create_map(*(F.lit(x) for p, name in PHRASES.items()
                               for x in (p.split()[0], name)))
        base = F.array_distinct(F.transform(places, lambda i: F.element_at(label, F.get(found, i))))
        own = F.coalesce(F.transform(matches, lambda m: m["label"]), F.array().cast("array<string>"))
        return F.struct(
            F.size(found).cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
            F.array_min(places).cast("long").alias("first_word"),
            F.array_max(places).cast("long").alias("last_word"),
            F.array_join(F.sort_array(base), ",").alias("base_labels"),
            F.array_join(F.sort_array(F.array_union(base, own)), ",").alias("labels"),
            F.coalesce(F.array_max(F.transform(matches, lambda m: m["score"])), F.lit(0.0))
            .alias("score"))

    return docs.select(id_column, let(text_words(F.col(text_column)), report).alias("r")).select(
        id_column, "r.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
