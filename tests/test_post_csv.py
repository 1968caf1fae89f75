"""The parallel CSV record parser against a plain sequential parser of whole files."""

import re

import pytest
from pyspark.sql import functions as F

from petrel.sources import post_csv


def sequential_parse(lines):
    """Reads one file's lines (line 0 the header) left to right; returns
    {first line_no: (reason, id, label, source, text)}."""
    out = {}
    i, n = 1, len(lines)
    while i < n:
        if lines[i] == "":
            i += 1
            continue
        start = i
        text = lines[i]
        fields, stray, pos, unclosed = [], False, 0, False
        while True:
            if pos < len(text) and text[pos] == '"':
                pos += 1
                val = []
                while True:
                    if pos >= len(text):
                        if i + 1 < n:
                            i += 1
                            text = text + "\n" + lines[i]
                            continue
                        unclosed = True
                        break
                    c = text[pos]
                    if c == '"':
                        if pos + 1 < len(text) and text[pos + 1] == '"':
                            val.append('"')
                            pos += 2
                            continue
                        pos += 1
                        break
                    val.append(c)
                    pos += 1
                if unclosed:
                    break
                rest_end = text.find(",", pos)
                rest_end = len(text) if rest_end < 0 else rest_end
                if rest_end > pos:
                    stray = True
                fields.append("".join(val))
                pos = rest_end
            else:
                end = text.find(",", pos)
                end = len(text) if end < 0 else end
                fields.append(text[pos:end])
                pos = end
            if pos >= len(text):
                break
            pos += 1  # the comma
        i += 1
        if unclosed:
            out[start] = ("unclosed_quote", None, None, None, None)
            break
        if stray:
            out[start] = ("bad_quote", None, None, None, None)
            continue
        if len(fields) != 4:
            out[start] = ("field_count", None, None, None, None)
            continue
        fid, lab, src, txt = fields
        ok_id = (re.fullmatch(r"[+-]?[0-9]+", fid) is not None
                 and -(1 << 63) <= int(fid) < (1 << 63))
        if not ok_id:
            out[start] = ("bad_id", None, None, None, None)
        elif lab not in ("0", "1"):
            out[start] = ("bad_label", None, None, None, None)
        elif txt == "":
            out[start] = ("empty_text", None, None, None, None)
        else:
            out[start] = (None, int(fid), float(lab), src or None, txt)
    return out


def parse_with_spark(spark, rows, chunk_lines):
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = post_csv.parse_records(df, chunk_lines=chunk_lines).collect()
    return {(r.file_name, r.line_no): (r.reason, r.id, r.label, r.source, r.text)
            if r.reason is None else (r.reason, None, None, None, None) for r in parsed}


def expected_for(rows):
    files = {}
    for f, no, line in rows:
        files.setdefault(f, {})[no] = line
    want = {}
    for f, by_no in files.items():
        lines = [by_no[i] for i in range(len(by_no))]
        lines = [x[:-1] if x.endswith("\r") else x for x in lines]
        for start, v in sequential_parse(lines).items():
            want[(f, start)] = v
    return want


# Made-up deliveries for the test: quoting corner cases, not real posts.
EDGE_FILES = {
    "landing/posts/a.csv": [
        "﻿id,label,source,text",
        '1,1,web,"hello, world"',
        '2,0,,"multi',
        'line ""quoted"" text"',
        "",
        '3,1,app,plain "inner" quote',
        '4,1,app,"bad"quote',
        "5,pos,app,text",
        "x6,1,app,text",
        "7,1,app,",
        "8,1,app,a,b",
        "id,label,source,text",
        '9,1,app,"blank',
        "",
        'line inside"',
        "99999999999999999999,1,app,too big",
        "-12,0,app,negative id\r",
        '10,1,app,"never closed',
        "11,1,app,swallowed",
    ],
    "landing/posts/b.csv": [
        "id,label,source,text",
        '"1","0","s","quoted everything"',
        '2,1,s,""',
        '3,1,s,"""starts with a quote"',
        '4,1,s,"ends with a quote"""',
    ],
}


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 8192])
def test_edge_cases_match_sequential_parser(spark, chunk_lines):
    rows = [(f, i, line) for f, lines in EDGE_FILES.items() for i, line in enumerate(lines)]
    got = parse_with_spark(spark, rows, chunk_lines)
    assert got == expected_for(rows)
    a = {k[1]: v for k, v in got.items() if k[0] == "landing/posts/a.csv"}
    assert a[2][4] == 'multi\nline "quoted" text'
    assert a[12][4] == "blank\n\nline inside"
    assert a[17][0] == "unclosed_quote"
    assert 18 not in a


def test_line_table_matches_sequential_parser(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/raw_lines.parquet").where(
        F.col("file_name").startswith("landing/posts/"))
    rows = [tuple(r) for r in raw.select("file_name", "line_no", "line").collect()]
    want = expected_for(rows)
    for chunk in (7, 8192):
        assert parse_with_spark(spark, rows, chunk) == want


def test_lines_are_kept_once_beside_their_chunk_starts(spark):
    rows = [(f, i, line) for f, lines in EDGE_FILES.items() for i, line in enumerate(lines)]
    kept = []
    post_csv.parse_records(spark.createDataFrame(rows, "file_name string, line_no long, line string"),
                           chunk_lines=5, cached=kept)
    chunks = {(f, i // 5) for f, i, _ in rows if i}
    assert [df.count() for df in kept] == [len(rows) - len(EDGE_FILES), len(chunks)]
    for df in kept:
        df.unpersist()


def test_null_and_repeated_lines(spark):
    # Made-up lines for the test: a null outside and inside a quoted field, and a record that comes twice.
    name = "landing/posts/a.csv"
    rows = [(name, 1, None), (name, 2, '1,1,web,"two'), (name, 3, None), (name, 4, 'lines"'),
            (name, 5, "2,0,,once more"), (name, 5, "2,0,,once more")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = sorted((r.line_no, r.id, r.text, r.reason) for r in post_csv.parse_records(df).collect())
    assert got == [(2, 1, "two\nlines", None)] + [(5, 2, "once more", None)] * 2
