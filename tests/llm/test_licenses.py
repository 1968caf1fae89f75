"""Licence phrases against a plain scan, and notices told apart by their key phrases."""

import re

import pytest

from petrel.llm.licenses import PHRASES, scan_licenses
from petrel.sources.tables import read_table

# Made-up texts around real notice wordings.
CASES = {
    None: "", "": "", "nothing here, by the public": "",
    "x Licensed under CC BY-NC 4.0. y": "cc-by,cc-by-nc-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "All rights reserved. ALL RIGHTS\nRESERVED": "reserved",
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Apache License 2.0": "apache-2.0", "under the Apache License, v2.0": "apache-2.0",
    "Apache License, Version 1.1": "", "This project uses the MIT License": "mit",
    "Released under the terms of the MIT (Expat) License": "mit",
    "released under the GPL license at MIT": "", "made at MIT. No license": "",
    "Permission is granted, free of charge, to any person obtaining a copy of this software": "mit",
    "# SPDX-License-Identifier: Apache-2.0": "apache-2.0", "SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "under CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
    "License: Apache Software License, Version 1.1": "",
    "the license of the apache, version 2 released under": "",
    "cc  by cc by": "cc-by", "ccé by": "", "license " * 3000 + "apache": "",
    "İ All rights reserved": "reserved",
}


def base(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = sorted((i, label) for p, label in PHRASES.items() for i in range(len(words))
                   if words[i:i + len(p.split())] == p.split())
    return (len(words), len(found), found[0][0] if found else None,
            found[-1][0] if found else None, ",".join(sorted({x for _, x in found})))


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(CASES)],
                                 "doc_id long, text string, labels int")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, (text, labels) in enumerate(CASES.items()):
        assert tuple(got[i][1:6]) == base(text)
        assert got[i].labels == labels, text
        assert 0 <= got[i].score <= 1


def test_other_documents_do_not_change_labels(spark):
    # Made-up texts that make the words of the notices common.
    others = [(i, "apache mit released 2 0 under the license") for i in range(1, 50)]
    docs = spark.createDataFrame([(0, "Apache License 2.0 or MIT License"), *others],
                                 "doc_id long, text string")
    for corpus in (docs, docs.where("doc_id = 0")):
        assert scan_licenses(corpus).where("doc_id = 0").first().labels == "apache-2.0,mit"


def test_score_is_the_share_of_words_near_their_places(spark):
    # Made-up sentences around real notice wordings.
    scores = {"Released under the MIT License": 1.0, "MIT License": 0.4, "see the MIT License": 0.6, "none": 0.0,
              "Released under the terms of the MIT (Expat) License": 1.0}
    docs = spark.createDataFrame(list(enumerate(scores)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(scores))] == pytest.approx(list(scores.values()))


def test_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    rows = scan_licenses(docs).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r[1:6]) == base(r.text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert ("apache-2.0" in r.labels) == ("Apache License, Version 2.0" in r.text)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_and_null(spark, rows):
    assert scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)
