"""Reading CSV files into typed DataFrames and writing them back."""

from __future__ import annotations

import os
import tempfile

import pytest

from scrubjay.sources.csv_files import read_csv, unique_names, write_csv

# A made-up file: padding, a quoted comma and line break, tokens, a short line.
BODY = 'id,name,score,ok\n1,"  Ann, ""A"" ",1.5,true\n2,"two\nlines",N/A,FALSE\n\n3,Bob\n'


def test_read_types_and_values(spark):
    folder = tempfile.mkdtemp(prefix="scrubjay-csv-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write(BODY)
    df = read_csv(spark, folder)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields[1:]] == [
        ("id", "bigint"), ("name", "string"), ("score", "double"), ("ok", "boolean")]
    rows = [tuple(r)[1:] for r in df.orderBy("_row_id").collect()]
    assert rows == [(1, '  Ann, "A" ', 1.5, True), (2, "two\nlines", None, False), (3, "Bob", None, None)]


def test_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="scrubjay-csv-")
    src = spark.createDataFrame([(1, " a ,b", "x\"y"), (2, None, "multi\nline")], "id long, s string, t string")
    write_csv(src, os.path.join(folder, "out"))
    back = read_csv(spark, os.path.join(folder, "out"))
    assert sorted(tuple(r)[1:] for r in back.collect()) == sorted(tuple(r) for r in src.collect())


def made(files):
    folder = tempfile.mkdtemp(prefix="scrubjay-csv-")
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    return folder


def test_types_hold_over_all_files(spark):
    df = read_csv(spark, made({"a.csv": "x,y\n1,a\n", "b.csv": "x,y\n2.5,\n"}))
    assert dict(df.dtypes)["x"] == "double"
    assert sorted(r.x for r in df.collect()) == [1.0, 2.5]


def test_repeated_and_empty_names_are_changed(spark):
    assert unique_names(["a", "a", "a.1", "A", None]) == ["a", "a.2", "a.1", "A.3", "Unnamed: 4"]
    files = {"a.csv": "n,n,,N\n1,2,3,4\n", "b.csv": "n,n,,N\n5,6,7,\n"}
    df = read_csv(spark, made(files))
    assert df.columns[1:] == ["n", "n.1", "Unnamed: 2", "N.2"]
    assert sorted(tuple(r)[1:] for r in df.collect()) == [(1, 2, 3, 4), (5, 6, 7, None)]
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, made({**files, "c.csv": "n,,n,N\n8,8,8,8\n"}))


def test_files_without_quoted_line_breaks_can_be_split(spark):
    folder = made({"a.csv": "x,y\n" + "".join(f"{i},word{i}\n" for i in range(3000))})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        df = read_csv(spark, folder, multi_line=False)
        assert df.rdd.getNumPartitions() > 1
        assert [r.x for r in df.orderBy("_row_id").collect()] == list(range(3000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_differing_headers_and_long_lines_are_refused(spark):
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, made({"a.csv": "x,y\n1,a\n", "b.csv": "y,x\nb,2\n"})).collect()
    with pytest.raises(Exception, match="more fields than its header"):
        read_csv(spark, made({"a.csv": 'x,y\n1,"a,b"\n1,2,3\n'})).collect()
    assert read_csv(spark, made({"a.csv": 'x,y,z\n1,"a,,,b"\n'})).first().y == "a,,,b"
