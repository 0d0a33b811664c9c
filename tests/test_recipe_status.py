"""Recipe audit status, validity and approval sets against plain Python."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from scrubjay.jobs import recipes
from tests.conftest import rows_of

ALLOWED = {"drop_duplicates": set(), "strip_whitespace": {"column"}, "drop_column": {"column"},
           "standardize_text": {"column", "mode"}, "coerce_type": {"column", "to"},
           "remove_outliers": {"column", "method"}, "fill_missing": {"column", "strategy", "fill_value"}}
KIND_COLUMNS = {"staff": {"employee_id", "name", "department", "salary", "hire_date"},
                "customer": {"customer_id", "customer_name", "product_code", "city", "department", "salary",
                             "order_date", "rating", "purchase_amount", "status", "notes"}}


def problem(row, kind=None, check_column=False):
    if row.op not in ALLOWED:
        return "unknown_op"
    pm = {}
    if row.params is not None:
        try:
            pm = json.loads(row.params)
        except ValueError:
            return "bad_params"
        if not isinstance(pm, dict):
            return "bad_params"
    if set(pm) - ALLOWED[row.op]:
        return "unexpected_param"
    target = pm.get("column", row.column_name)
    if row.op != "drop_duplicates" and target is None:
        return "no_column"
    if check_column and row.op != "drop_duplicates" and target not in KIND_COLUMNS.get(kind, set()):
        return "unknown_column"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_execution_log_and_validity(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    steps = pd.read_parquet(f"{folder}/recipe_steps.parquet")
    appr = set(map(tuple, pd.read_parquet(f"{folder}/approvals.parquet")[["dataset_id", "step_no"]].values.tolist()))
    kinds = dict(pd.read_parquet(f"{folder}/datasets.parquet")[["dataset_id", "kind"]].values.tolist())
    want_log, want_bad = [], []
    for r in steps.itertuples(index=False):
        col = None if pd.isna(r.column_name) else r.column_name
        r = r._replace(column_name=col, params=None if pd.isna(r.params) else r.params)
        status = "skipped" if (r.dataset_id, r.step_no) not in appr else ("error" if problem(r) else "applied")
        want_log.append((r.dataset_id, r.step_no, r.op, col, status))
        p = problem(r, kinds.get(r.dataset_id), check_column=True)
        if p:
            want_bad.append((r.dataset_id, r.step_no, r.op, p))
    assert rows_of(recipes.recipe_execution_log(spark, folder).collect()) == rows_of(want_log)
    assert rows_of(recipes.step_problems(spark, folder).collect()) == rows_of(want_bad)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approved_sets_and_op_frequency(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    steps = pd.read_parquet(f"{folder}/recipe_steps.parquet")
    approvals = pd.read_parquet(f"{folder}/approvals.parquet")
    existing = set(map(tuple, steps[["dataset_id", "step_no"]].values.tolist()))
    want_sets = []
    for ds in sorted(set(steps.dataset_id)):
        a = approvals[approvals.dataset_id == ds]
        valid = a.loc[pd.Series([(ds, s) in existing for s in a.step_no], index=a.index, dtype=bool)]
        first = valid.approved_at.min() if len(valid) else None
        want_sets.append((ds, tuple(sorted(set(valid.step_no.tolist()))), len(a) - len(valid),
                          None if first is None or pd.isna(first) else first.to_pydatetime()))
    got = [(r.dataset_id, tuple(r.approved), r.ignored, r.first_approved_at)
           for r in recipes.approved_step_sets(spark, folder).collect()]
    assert rows_of(got) == rows_of(want_sets)

    appr = set(map(tuple, approvals[["dataset_id", "step_no"]].values.tolist()))
    freq = {}
    for r in steps.itertuples(index=False):
        r = r._replace(column_name=None if pd.isna(r.column_name) else r.column_name,
                       params=None if pd.isna(r.params) else r.params)
        f = freq.setdefault(r.op, [0, set(), 0, 0])
        f[0] += 1
        f[1].add(r.dataset_id)
        ok = (r.dataset_id, r.step_no) in appr
        f[2] += ok
        f[3] += ok and problem(r) is not None
    want = [(op, n, len(ds), a, e) for op, (n, ds, a, e) in freq.items()]
    assert rows_of(recipes.recipe_op_frequency(spark, folder).collect()) == rows_of(want)
