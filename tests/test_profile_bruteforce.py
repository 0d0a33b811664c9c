"""profile_datasets and recommend_recipes against a plain pandas rendering of the rules."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from scrubjay.jobs import profiling
from tests.conftest import rows_of

NUM = re.compile(r"^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*$", re.I)
WS = r"[\s\x1c-\x1f]"
COLS = ["employee_id", "name", "department", "salary", "hire_date"]


CUSTOMER_COLS = ["customer_id", "customer_name", "product_code", "city", "department", "salary", "order_date",
                 "rating", "purchase_amount", "status", "notes"]
CUSTOMER_NUMERIC = {"customer_id", "rating", "purchase_amount"}


def brute_issues(lines: pd.DataFrame, cols=COLS, numeric_cols=frozenset({"employee_id"})):
    out = []
    lines = lines.copy()
    if "rating" in lines:
        lines["rating"] = lines["rating"].where(~lines["rating"].isna(), None)
    for ds, g in lines.groupby("dataset_id"):
        issues = []
        rec = g[cols]
        dup = len(rec) - len(rec.drop_duplicates())
        if dup > 0:
            issues.append((None, "duplicate_rows", dup, None, None))
        n = len(g)
        for c in cols:
            s = g[c]
            nulls = int(s.isna().sum())
            if nulls > 0:
                issues.append((c, "nearly_empty" if nulls / n * 100 >= 90 else "missing_values", nulls, None, None))
            vals = s.dropna()
            if c in numeric_cols:
                v = vals.astype(float)
                if len(v) and v.nunique() / len(v) <= 0.9:
                    q1, q3 = np.percentile(v, 25), np.percentile(v, 75)
                    if q3 > q1:
                        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
                        k = int(((v < lo) | (v > hi)).sum())
                        if k > 0:
                            issues.append((c, "outliers", k, lo, hi))
                continue
            numeric = sum(bool(NUM.match(x)) for x in vals)
            if numeric > 0 and numeric >= 0.5 * len(vals):
                issues.append((c, "numbers_stored_as_text", len(vals) - numeric, None, None))
            padded = sum(bool(re.search(f"^{WS}|{WS}$", x)) or "  " in x for x in vals)
            if padded > 0:
                issues.append((c, "whitespace", padded, None, None))
            if not any(ch.isdecimal() for x in vals for ch in x) and vals.str.lower().nunique() < vals.nunique():
                issues.append((c, "mixed_case", None, None, None))
        for i, (c, issue, aff, lo, hi) in enumerate(issues, start=1):
            out.append((ds, i, c, issue, aff, lo, hi))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_datasets_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lines = pd.read_parquet(f"{folder}/staff_rows.parquet").drop_duplicates("line_id")
    got = profiling.profile_datasets(spark, folder).collect()
    assert rows_of(got) == rows_of(brute_issues(lines))


RANK = {"strip_whitespace": 1, "standardize_text": 2, "drop_duplicates": 3, "coerce_type": 4, "remove_outliers": 5,
        "fill_missing": 6, "drop_column": 7}


def brute_recipes(lines, issues, cols, numeric_cols):
    from tests import bruteforce as B
    heads = {}
    for ds, g in lines.sort_values("line_id").groupby("dataset_id"):
        for c in cols:
            vals = [v for v in g[c] if v is not None and v == v][:10]
            best = max((sum(B.read_date(v, f) is not None for v in vals) for f in B.DETECT_FORMATS), default=0) if c not in numeric_cols else 0
            heads[(ds, c)] = bool(vals) and best >= 0.8 * len(vals)
    by_ds = {}
    for ds, seq, col, issue, *_ in sorted(issues, key=lambda r: (r[0], r[1])):
        steps = by_ds.setdefault(ds, [])
        text = col is not None and col not in numeric_cols
        rules = {"duplicate_rows": [("drop_duplicates", "{}")], "whitespace": [("strip_whitespace", "{}")],
                 "mixed_case": [("standardize_text", '{"mode": "lower"}')], "nearly_empty": [("drop_column", "{}")],
                 "missing_values": [("fill_missing", '{"strategy": "mode"}' if text else '{"strategy": "median"}')],
                 "outliers": [("remove_outliers", '{"method": "iqr"}')],
                 "numbers_stored_as_text": [("coerce_type", '{"to": "datetime"}')] if heads.get((ds, col)) else
                 [("coerce_type", '{"to": "numeric"}'), ("fill_missing", '{"strategy": "median"}')]}[issue]
        for op, params in rules:
            if (op, col, params) not in [(o, c, p) for o, c, p in steps]:
                steps.append((op, col, params))
    out = []
    for ds, steps in by_ds.items():
        for i, (op, col, params) in enumerate(sorted(steps, key=lambda s: RANK.get(s[0], 99))):
            out.append((ds, i, op, col, params))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_profile_recipes_and_rollups(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    cust = pd.read_parquet(f"{folder}/customer_rows.parquet").drop_duplicates("line_id")
    cust = cust.astype(object).where(cust.notna(), None)
    staff = pd.read_parquet(f"{folder}/staff_rows.parquet").drop_duplicates("line_id")
    staff = staff.astype(object).where(staff.notna(), None)
    c_issues = brute_issues(cust, CUSTOMER_COLS, CUSTOMER_NUMERIC)
    s_issues = brute_issues(staff)
    assert rows_of(profiling.profile_customer_datasets(spark, folder).collect()) == rows_of(c_issues)
    assert rows_of(profiling.recommend_recipes(spark, folder).collect()) == rows_of(
        brute_recipes(staff, s_issues, COLS, {"employee_id"}))
    assert rows_of(profiling.recommend_customer_recipes(spark, folder).collect()) == rows_of(
        brute_recipes(cust, c_issues, CUSTOMER_COLS, CUSTOMER_NUMERIC))

    counts = []
    for kind, iss in (("staff", s_issues), ("customer", c_issues)):
        for name in {i[3] for i in iss}:
            rows = [i for i in iss if i[3] == name]
            counts.append((kind, name, len({i[0] for i in rows}), len(rows), sum(i[4] or 0 for i in rows)))
    assert rows_of(profiling.issue_counts_by_kind(spark, folder).collect()) == rows_of(counts)

    labels = [(ds, seq, col or "Entire Table", " ".join(w.capitalize() for w in issue.split("_")))
              for ds, seq, col, issue, *_ in s_issues]
    assert rows_of(profiling.issue_list_labels(spark, folder).collect()) == rows_of(labels)

    datasets = pd.read_parquet(f"{folder}/datasets.parquet")
    n_lines = {**staff.groupby("dataset_id").size().to_dict(), **cust.groupby("dataset_id").size().to_dict()}
    n_issues = Counter(i[0] for i in s_issues + c_issues)
    overview = []
    for r in datasets.itertuples():
        kind_lines = staff if r.kind == "staff" else cust
        rc = int((kind_lines.dataset_id == r.dataset_id).sum())
        overview.append((r.dataset_id, r.kind, rc, 5 if r.kind == "staff" else 11, n_issues[r.dataset_id] if rc else 0))
    assert rows_of(profiling.dataset_overview(spark, folder).collect()) == rows_of(overview)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_matrix_and_approximations(spark, data_root, scale):
    from tests import bruteforce as B
    folder = os.path.join(data_root, scale)
    staff = pd.read_parquet(f"{folder}/staff_rows.parquet").drop_duplicates("line_id")
    staff = staff.astype(object).where(staff.notna(), None)
    want, exact = [], {}
    for ds, g in staff.groupby("dataset_id"):
        for c in COLS:
            vals = [v for v in g[c] if v is not None]
            exact[(ds, c)] = (len(vals), len(set(vals)))
            if c == "employee_id":
                want.append((ds, c, len(g), len(g) - len(vals), len(set(vals)), len(vals), 0, bool(vals), None))
            else:
                want.append((ds, c, len(g), len(g) - len(vals), len(set(vals)), sum(B.is_number(v) for v in vals),
                             sum(B.padded(v) for v in vals), any(ch.isdecimal() for v in vals for ch in v),
                             len({v.lower() for v in vals})))
    assert rows_of(profiling.column_profile_matrix(spark, folder).collect()) == rows_of(want)
    for r in profiling.approx_distinct_counts(spark, folder).collect():
        nn, d = exact[(r.dataset_id, r.column_name)]
        assert r.non_null == nn and r.approx_distinct <= nn
        assert math.floor(d * 0.95) <= r.approx_distinct <= math.ceil(d * 1.05)
    cust = pd.read_parquet(f"{folder}/customer_rows.parquet").drop_duplicates("line_id")
    for r in profiling.approx_purchase_quartiles(spark, folder).collect():
        vs = sorted(cust[cust.dataset_id == r.dataset_id].purchase_amount.dropna().tolist())
        assert r.n == len(vs)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks and min(abs(rk - p * len(vs)) for rk in ranks) <= 0.01 * len(vs) + 1
