"""CSV bodies parsed by Spark jobs against pandas.read_csv as a brute-force reference."""

from __future__ import annotations

import io
import os

import pandas as pd
import pytest

from scrubjay.functions.expressions import MISSING_TOKENS
from scrubjay.jobs import staging
from scrubjay.sources.csv_text import column_types, csv_cells, csv_records, header_names, shape_report
from tests.conftest import rows_of

# Made-up CSV files for the test: padded and repeated headers, quoted commas,
# quotes and line breaks, CRLF, a byte-order mark, blank and short lines.
BODIES = {
    1: 'a,b,a,,B\n1,"x, y",3,4,5\n\n2,"say ""hi""",NA,,\n3,"two\nlines"\n',
    2: '﻿id,flag,score\r\n1,True,1.5\r\n2,false,-2e3\r\n3,TRUE,inf\r\n',
    3: 'x,y\n1,2\n3,4,5\n',
    4: 'n,  padded ,empty\n  7 ,N/A,\n-8,null,#N/A\n',
}


def pandas_cells(body: str):
    df = pd.read_csv(io.StringIO(body.lstrip("﻿")), dtype=str, keep_default_na=True)
    out = []
    for r, row in enumerate(df.itertuples(index=False), start=1):
        for c, (name, value) in enumerate(zip(df.columns, row), start=1):
            out.append((r, c, name, None if pd.isna(value) else value))
    return out


@pytest.fixture(scope="module")
def parsed(spark):
    uploads = spark.createDataFrame([(k, v) for k, v in BODIES.items()], "upload_id long, body string")
    records = csv_records(uploads)
    names = header_names(records)
    report = shape_report(records, names)
    return records, names, report


def test_cells_match_pandas(parsed):
    records, names, report = parsed
    cells = csv_cells(records, names, report)
    for upload_id, body in BODIES.items():
        got = cells.where(f"upload_id = {upload_id}").select("row_no", "column_no", "column_name", "value").collect()
        if upload_id == 3:
            assert got == []  # a line longer than the header rejects the file
            continue
        assert rows_of(got) == rows_of(pandas_cells(body)), upload_id


def test_shape_report(parsed):
    _, _, report = parsed
    got = {r.upload_id: (r.column_count, r.renamed, r.data_lines, r.short_lines, r.long_lines, r.status)
           for r in report.collect()}
    assert got[1] == (5, 2, 3, 1, 0, "loaded")
    assert got[3] == (2, 0, 2, 0, 1, "rejected")


def test_column_types(parsed):
    records, names, report = parsed
    t = {(r.upload_id, r.column_name): r.inferred_type for r in column_types(csv_cells(records, names, report)).collect()}
    assert t[(2, "id")] == "integer" and t[(2, "flag")] == "boolean" and t[(2, "score")] == "float"
    assert t[(1, "b")] == "text" and t[(4, "empty")] == "float"


def test_export_reads_back(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = staging.export_clean_csv(spark, folder)
    one = lines.groupBy("dataset_id").count().orderBy("count").first()[0]
    text = "\n".join(r.line for r in lines.where(f"dataset_id = {one}").orderBy("line_no").collect()) + "\n"
    uploads = spark.createDataFrame([(1, text)], "upload_id long, body string")
    rec = csv_records(uploads)
    nm = header_names(rec)
    back = csv_cells(rec, nm, shape_report(rec, nm)).select("row_no", "column_no", "value")
    staged = staging.ingest_staff_rows(spark, folder).where(f"dataset_id = {one}").orderBy("line_id").collect()
    cols = ["employee_id", "name", "department", "salary", "hire_date"]
    expected = [(i + 1, j + 1, None if r[c] is None else str(r[c])) for i, r in enumerate(staged) for j, c in enumerate(cols)]
    assert rows_of(back.collect()) == rows_of(expected)
    assert not any(v in MISSING_TOKENS for _, _, v in expected if v is not None)
