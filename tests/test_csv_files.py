"""Reading delivered files from storage: text lines and CSV with a declared schema."""

import pytest
from pyspark.sql import functions as F

from petrel.sources.csv_files import (read_measure_csv, read_post_csv, reject_incomplete,
                                      split_corrupt)
from petrel.sources.lines import read_text_lines


def write(folder, name, text, newline="\n"):
    path = folder / name
    path.write_bytes(text.replace("\n", newline).encode("utf-8"))
    return str(path)


def test_text_lines_drop_lf_and_crlf(spark, tmp_path):
    write(tmp_path, "a.csv", "x,1\ny,2\n", "\n")
    write(tmp_path, "b.csv", "p,1\nq,2\nr,3", "\r\n")
    rows = read_text_lines(spark, str(tmp_path)).collect()
    got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in rows}
    assert got == {("a.csv", 0): "x,1", ("a.csv", 1): "y,2", ("b.csv", 0): "p,1",
                   ("b.csv", 1): "q,2", ("b.csv", 2): "r,3"}


def test_quoted_text_keeps_commas_and_every_file_drops_its_header(spark, tmp_path):
    # Made-up posts for the test.
    write(tmp_path, "one.csv", 'id,label,source,text\n2,0,b,"x, y"\n3,1,c,"two\nlines ""q"""\n')
    write(tmp_path, "two.csv", "id,label,source,text\n4,1,d,plain\n")
    rows = sorted(read_post_csv(spark, str(tmp_path)).collect())
    assert [(r.id, r.label, r.source, r.text) for r in rows] == [
        (2, 0.0, "b", "x, y"), (3, 1.0, "c", 'two\nlines "q"'), (4, 1.0, "d", "plain")]


def test_unquoted_comma_fails_fast_and_is_set_aside_when_permissive(spark, tmp_path):
    # Made-up post for the test: an unquoted comma gives a fifth field.
    write(tmp_path, "bad.csv", "id,label,source,text\n1,1,a,hello, world\n5,0,b,fine\n")
    with pytest.raises(Exception):
        read_post_csv(spark, str(tmp_path)).collect()
    valid, corrupt = split_corrupt(read_post_csv(spark, str(tmp_path), mode="PERMISSIVE"))
    assert [r.id for r in valid.collect()] == [5]
    assert corrupt.count() == 1


def test_empty_last_field_is_rejected_before_fitting(spark, tmp_path):
    write(tmp_path, "empty.csv", "id,label,source,text\n4,1,c,\n")
    df = read_post_csv(spark, str(tmp_path))
    with pytest.raises(ValueError):
        reject_incomplete(df, ["id", "label", "text"])


def test_measurement_files_read_by_position(spark, tmp_path):
    # Made-up measurements for the test.
    write(tmp_path, "m.csv", "11.5,7.25,3.0,0.5,Aster-minor\n12.5,8.0,3.75,0.25,Aster-major\n", "\r\n")
    rows = read_measure_csv(spark, str(tmp_path)).orderBy("sepal_length").collect()
    assert [tuple(r) for r in rows] == [(11.5, 7.25, 3.0, 0.5, "Aster-minor"),
                                       (12.5, 8.0, 3.75, 0.25, "Aster-major")]
    write(tmp_path, "n.csv", "NA,7.25,3.0,0.5,Aster-minor\n")
    with pytest.raises(Exception):
        read_measure_csv(spark, str(tmp_path)).select(F.col("sepal_length")).collect()


def test_split_files_are_numbered_across_splits(spark, tmp_path):
    body = "".join(f"line {i:05d}\n" for i in range(20000))
    write(tmp_path, "big.txt", body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        rows = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r.line == f"line {r.line_no:05d}" for r in rows)
