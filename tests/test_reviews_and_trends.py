"""Approval sheets, untreated issues and comparisons over time against plain Python."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scrubjay.jobs import cells, csv_cleaning, profiling, recipes, review, trends
from scrubjay.operators import cleaning
from scrubjay.sources.tables import CUSTOMER, STAFF
from tests.bruteforce import TOKENS, first_format, numeric, read_date
from tests.conftest import rows_of


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def staged(folder, spec):
    """Every line once, with missing-value tokens and NaN as None."""
    found = {}
    for row in pq.read_table(f"{folder}/{spec.table}.parquet").to_pylist():
        found[row["line_id"]] = {k: None if v != v or (k in spec.text and v in TOKENS) else v for k, v in row.items()}
    return [found[k] for k in sorted(found)]


def test_missing_hire_dates_get_the_median(spark, folder):
    lines = {r["line_id"]: r for r in pq.read_table(f"{folder}/staff_rows.parquet").to_pylist()}
    groups = defaultdict(list)
    for key in sorted(lines):
        groups[lines[key]["dataset_id"]].append(lines[key])
    want = []
    for dataset, rows in groups.items():
        fmt = next((f for r in rows if (f := first_format(r["hire_date"]))), None)
        dates = {r["line_id"]: read_date(r["hire_date"], fmt) if fmt else None for r in rows}
        known = sorted(d for d in dates.values() if d)
        median = known[(len(known) - 1) // 2] + (known[len(known) // 2] - known[(len(known) - 1) // 2]) / 2 if known else None
        want += [(dataset, line, d or median, d is None and median is not None) for line, d in dates.items()]
    assert rows_of(cells.fill_missing_hire_dates(spark, folder).collect()) == rows_of(want)


def test_timestamp_fills_ignore_daylight_saving(spark):
    moments = [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2, 30, 0, 1), datetime(1969, 12, 31, 23, 59, 59, 999999), None]
    table = spark.createDataFrame([(m,) for m in moments], "at timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        filled = {s: cleaning.fill_missing(table, "at", s).collect()[-1].at for s in ("median", "mean")}
        whole = cleaning.fill_missing(table.select(F.col("at").cast("date").alias("at")), "at", "median").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert filled["median"] == moments[0]
    start = datetime(1970, 1, 1)
    assert abs(filled["mean"] - (start + sum((m - start for m in moments[:3]), timedelta()) / 3)) <= timedelta(microseconds=1)
    assert whole[-1].at == moments[0].date()


def test_outlier_removal_keeps_rows_without_a_number(spark):
    table = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 99)] + [(float("nan"),), (None,)], "x double")
    assert rows_of(cleaning.remove_outliers(table, "x").collect()) == rows_of([(float(v),) for v in (1, 2, 3, 4, 5)] + [(float("nan"),), (None,)])


def test_monthly_quality_trend(spark, folder):
    want = []
    for spec in (STAFF, CUSTOMER):
        months, seen = defaultdict(list), set()
        for row in staged(folder, spec):
            record = (row["dataset_id"], *[row[c] for c in spec.columns])
            unreadable = row["salary"] is not None and numeric(row["salary"]) is None
            months[row["dataset_id"], row["loaded_at"].date().replace(day=1)].append((record.count(None), record in seen, unreadable))
            seen.add(record)
        before = {}
        for (dataset, month), lines in sorted(months.items()):
            share = sum(m for m, _, _ in lines) / (len(lines) * len(spec.columns)) * 100
            want.append((spec.kind, dataset, month, len(lines), share, sum(r for _, r, _ in lines), sum(u for *_, u in lines), before.get(dataset)))
            before[dataset] = share
    assert rows_of(trends.monthly_quality_trend(spark, folder).collect()) == rows_of(want)


def test_reupload_changes(spark, data_root):
    folder, want = os.path.join(data_root, "sf0.01"), []
    for spec in (STAFF, CUSTOMER):
        values = defaultdict(lambda: defaultdict(lambda: [set() for _ in spec.columns[1:]]))
        for row in staged(folder, spec):
            if row[spec.columns[0]] is not None:
                for found, name in zip(values[row["dataset_id"]][row[spec.columns[0]]], spec.columns[1:]):
                    found.add(row[name])
        versions = defaultdict(list)
        for d in pq.read_table(f"{folder}/datasets.parquet").to_pylist():
            if d["kind"] == spec.kind:
                versions[d["file_name"]].append((d["uploaded_at"], d["dataset_id"]))
        for places in versions.values():
            ids = [i for _, i in sorted(places)]
            for old, new in zip(ids, ids[1:]):
                for record in values[old].keys() | values[new].keys():
                    if record not in values[old] or record not in values[new]:
                        want.append((spec.kind, new, old, record, "added" if record in values[new] else "removed", []))
                    elif values[old][record] != values[new][record]:
                        differs = [c for c, a, b in zip(spec.columns[1:], values[old][record], values[new][record]) if a != b]
                        want.append((spec.kind, new, old, record, "changed", differs))
    assert want and rows_of(trends.reupload_changes(spark, folder).collect()) == rows_of(want)


def test_changed_records_compare_equal_lines_once(spark):
    """Equal lines of both versions are matched whole; several lines of a record by the values of each column."""
    lines = [(1, 1, "a", "x"), (2, 1, "a", "x"), (2, 1, "a", "x"),                      # unchanged, repeated
             (1, 2, "a", None), (2, 2, "a", "y"),                                       # one line, one column
             (1, 3, "a", "x"), (1, 3, "b", "y"), (2, 3, "a", "y"), (2, 3, "b", "x"),    # other lines, same values
             (1, 4, "a", "x"), (1, 4, "b", "x"), (2, 4, "a", "x"),                      # a value less
             (1, 5, None, None), (2, 6, None, None)]
    lines = spark.createDataFrame(lines, "dataset_id long, record_id long, v string, w string")
    sides = spark.createDataFrame([(1, 2, False), (2, 2, True)], "dataset_id long, pair long, newer boolean")
    found = {(r.record_id, r.change, tuple(r.changed_columns)) for r in trends.changed_records(lines, sides, ["v", "w"]).collect()}
    assert found == {(2, "changed", ("w",)), (4, "changed", ("v",)), (5, "removed", ()), (6, "added", ())}


def test_approval_sheet_links_every_issue_to_a_step(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    sheet = review.recipe_approval_sheet(spark, folder).collect()
    jobs = {"staff": (profiling.profile_datasets, profiling.recommend_recipes), "customer": (profiling.profile_customer_datasets, profiling.recommend_customer_recipes)}
    for kind, (profile, recommend) in jobs.items():
        own = [r for r in sheet if r.kind == kind]
        steps = [(r.dataset_id, r.step_no, r.op, r.column_name, r.params) for r in own]
        assert rows_of(steps) == rows_of(recommend(spark, folder).select("dataset_id", "step_no", "op", "column_name", "params").collect())
        issues = {(r.dataset_id, r.seq): r for r in profile(spark, folder).collect()}
        assert {(r.dataset_id, r.issue_seq) for r in own} == set(issues)
        for r in own:
            issue = issues[r.dataset_id, r.issue_seq]
            assert (r.issue, r.affected, r.column_name) == (issue.issue, issue.affected, issue.column_name)
            assert r.detail and r.why and r.reason and (r.affected is None or str(r.affected) in r.detail)
            assert r.column_name is None or r.column_name in r.reason
            assert (r.missing_pct is None) == (r.issue not in ("missing_values", "nearly_empty"))


def test_untreated_issues(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    applied = {(r.dataset_id, r.step_no) for r in recipes.recipe_execution_log(spark, folder).where("status = 'applied'").collect()}
    treated = set()
    for s in pq.read_table(f"{folder}/recipe_steps.parquet").to_pylist():
        if (s["dataset_id"], s["step_no"]) in applied:
            treated.add((s["dataset_id"], s["op"], json.loads(s["params"] or "{}").get("column", s["column_name"])))
            treated.add((s["dataset_id"], s["op"]))
    want = []
    for kind, profile in (("staff", profiling.profile_datasets), ("customer", profiling.profile_customer_datasets)):
        for r in profile(spark, folder).collect():
            if r.issue == "duplicate_rows":
                open_issue = (r.dataset_id, "drop_duplicates") not in treated
            else:
                open_issue = not {(r.dataset_id, op, r.column_name) for op in (review.TREATMENTS.get(r.issue), "drop_column")} & treated
            if open_issue:
                want.append((kind, r.dataset_id, r.seq, r.column_name, r.issue, r.affected))
    assert rows_of(review.untreated_issues(spark, folder).collect()) == rows_of(want)


def test_uploads_with_the_same_columns_combine_and_drift(spark, tmp_path):
    # Made-up files: the second one has the columns of the first in another order.
    bodies = [("a.csv", "k,v,ok\n1,x,True\n1.0,x,true\n2,x,\n"), ("a.csv", "ok,v,k\nTRUE,x,1\nfalse,y,1\n"), ("b.csv", "k,v\n1,x\n1,x\n"),
              ("a.csv", "k,K,v\n1,2,3\n"), ("a.csv", "k,v\n1,2,3\n"), ("a.csv", "k,v\n 7 ,z\n")]
    rows = [(i, name, datetime(2026, 1, 9 - i), body) for i, (name, body) in enumerate(bodies)]
    spark.createDataFrame(rows, "upload_id long, file_name string, received_at timestamp_ntz, body string").write.parquet(f"{tmp_path}/csv_uploads.parquet")
    combined = csv_cleaning.combine_csv_uploads(spark, str(tmp_path)).collect()
    # Later ids arrived earlier here, so upload 1 comes before upload 0, and 5 before 2.
    assert rows_of(combined) == rows_of([(0, 1, 1), (0, 1, 2), (0, 0, 3), (2, 5, 1), (2, 2, 1), (3, 3, 1)])
    drift = trends.csv_schema_drift(spark, str(tmp_path)).collect()
    assert rows_of(drift) == rows_of([
        (3, 5, "K", "added", None, "integer"), (3, 5, "v", "retyped", "text", "integer"),
        (1, 3, "K", "removed", "integer", None), (1, 3, "ok", "added", None, "boolean"), (1, 3, "v", "retyped", "integer", "text"),
        (0, 1, "k", "retyped", "integer", "float")])
