"""Cleaning of CSV uploads with different columns against plain Python. All files are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scrubjay.jobs import csv_cleaning
from scrubjay.plans.uploads import changed_cells, clean_uploads, compare_tables, repeated_lines, typed_cells, upload_tables
from scrubjay.sources.csv_text import csv_records, header_names, shape_report
from tests.bruteforce_uploads import clean
from tests.conftest import rows_of


def people(seed: int, lines: int) -> str:
    draw = random.Random(seed)
    pay = ["52000", "61000", "61000", "Seventy-Two Thousand", "N/A", " 48000", "58000.0", "soon", "9000000"]
    rows = [[str(draw.randrange(1, 6)), draw.choice(["Ada  Lo", "ada lo", " Bo Ek", "Cy\tDo", "NULL"]), draw.choice(["Ops", "OPS", "Hr", ""]),
             draw.choice(pay), f"{draw.randrange(1, 29)}.{draw.randrange(1, 13)}.2021" if draw.random() < 0.9 else "2021", draw.choice(["True", "false", "TRUE", ""])]
            for _ in range(lines)]
    return "id,name,team,pay,since,remote\n" + "".join(",".join(r) + "\n" for r in rows + rows[:3])


BODIES = {
    1: people(1, 60),
    2: "when,amount\r\n" + "".join(f"20{i % 20 + 10}.5,{5 + i % 3 if i % 9 else 900}\r\n" for i in range(40)) + "NA,5\r\n",
    3: "a,b\n1,2,3\n",
    4: "word,hollow\nx,\n\"y, z\",\nx,\n",
    5: "only\nNA\nNA\n",
    6: people(6, 25) + "7\n",
    7: "n,big\n+5,9007199254740993\n 5 ,9007199254740992\n5,9007199254740993\n",
    8: "no,lines\n",
    9: "remark,n\nold desk," + "\n,".join(str(i % 4) for i in range(12)) + "\n",
}


@pytest.fixture(scope="module")
def cleaned(spark):
    uploads = spark.createDataFrame(list(BODIES.items()), "upload_id long, body string")
    records = csv_records(uploads)
    names = header_names(records)
    return clean_uploads(*upload_tables(records, names, shape_report(records, names)))


@pytest.fixture(scope="module")
def expected():
    return {k: clean(body) for k, body in BODIES.items() if k not in (3, 8)}


def test_every_upload_is_cleaned_by_its_own_recipe(cleaned, expected):
    found = typed_cells(cleaned.kept()).collect()
    want = []
    for upload, (header, _, rows, left, _, _) in expected.items():
        for line, row in rows.items():
            for i in left:
                value = row[i]
                text = value if isinstance(value, str) else None
                number = float(value) if isinstance(value, (int, float)) else None
                want.append((upload, line, header[i], text, number, value if text is None and number is None else None))
    assert rows_of(found) == rows_of(want)


def test_change_log_names_every_changed_cell(cleaned, expected):
    found = changed_cells(cleaned).select("dataset_id", "line_id", "column_name", "change", "old_value").collect()
    want = []
    for upload, (header, written, rows, left, read, _) in expected.items():
        for line, old in enumerate(written, start=1):
            for i, value in enumerate(old):
                if i not in left or line not in rows:
                    change = None if value is None else "column_dropped" if i not in left else "row_removed"
                else:
                    now = rows[line][i]
                    change = ("filled" if now is not None else None) if value is None else "emptied" if now is None else "replaced" if now != read[line][i] else None
                if change:
                    want.append((upload, line, header[i], change, value))
    assert rows_of(found) == rows_of(want)
    assert {change for *_, change, _ in want} >= {"filled", "replaced", "row_removed", "column_dropped"}


def test_sizes_and_repairs(cleaned, expected):
    kept = cleaned.kept()
    sizes = {r.dataset_id: r for r in compare_tables(cleaned, kept).collect()}
    repairs = rows_of(repeated_lines(kept).collect())
    want = []
    for upload, (header, written, rows, left, _, _) in expected.items():
        first, lines = {}, {k: tuple(r[i] for i in left) for k, r in rows.items()}
        for k, line in lines.items():
            if left and first.setdefault(line, k) != k:
                want.append((upload, k, first[line]))
        r = sizes[upload]
        assert (r.raw_rows, r.clean_rows, r.raw_columns, r.clean_columns) == (len(written), len(rows), len(header), len(left))
        assert r.clean_duplicates == len(lines) - len(first) if left else r.clean_duplicates == 0
        assert (r.raw_missing, r.clean_missing) == (sum(v is None for w in written for v in w), sum(v is None for w in lines.values() for v in w))
        assert r.overall_pass == (r.clean_duplicates == 0)
    assert repairs == rows_of(want) and want
    assert set(sizes) == set(expected)


def test_jobs_write_tables_files_and_reports(spark, tmp_path):
    from scrubjay.session import source_key, work_path

    folder = str(tmp_path)
    rows = [(k, "f.csv", body) for k, body in BODIES.items()]
    spark.createDataFrame(rows, "upload_id long, file_name string, body string").write.parquet(folder + "/csv_uploads.parquet")
    cells = csv_cleaning.clean_csv_uploads(spark, folder)
    assert cells.columns == ["upload_id", "row_no", "column_no", "column_name", "text_value", "number_value", "time_value"]
    base = work_path(spark, source_key(folder), "cleaned_uploads")
    assert spark.read.parquet(base + "/tables").count() == cells.count()
    text = [r.value for r in spark.read.text(base + "/files/upload_id=4").collect()]
    assert text == ["word", "x", '"y, z"']
    refused = spark.read.parquet(work_path(spark, source_key(folder), "quarantine", "csv_uploads")).collect()
    assert [r.upload_id for r in refused] == [3]
    report = csv_cleaning.csv_cleaning_report(spark, folder).collect()
    assert all(r.reasoning for r in report) and Counter(r.upload_id for r in report) == Counter([1, 2, 4, 5, 6, 7, 9])
