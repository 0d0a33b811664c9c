"""Jobs against plain-Python renderings of their rules, on real and odd tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from scrubjay.jobs import cells, census, profiling, validation
from tests import bruteforce as B
from tests.conftest import rows_of

SCALES = ["sf0.01", "odd"]
STAFF_TEXT = ["name", "department", "salary", "hire_date"]


def staff(folder):
    df = pd.read_parquet(f"{folder}/staff_rows.parquet").drop_duplicates("line_id")
    return df.astype(object).where(df.notna(), None)


def customer(folder):
    df = pd.read_parquet(f"{folder}/customer_rows.parquet").drop_duplicates("line_id")
    df = df.astype(object).where(df.notna(), None)
    return df


@pytest.fixture(params=SCALES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_per_line_text_jobs(spark, folder):
    s = staff(folder)
    assert rows_of(cells.strip_whitespace_names(spark, folder).collect()) == rows_of(
        [(r.line_id, B.strip(r.name)) for r in s.itertuples()])
    assert rows_of(cells.lowercase_departments(spark, folder).collect()) == rows_of(
        [(r.line_id, None if r.department is None else r.department.lower()) for r in s.itertuples()])
    assert rows_of(cells.parse_numeric_salary(spark, folder).collect()) == rows_of(
        [(r.line_id, B.numeric(r.salary)) for r in s.itertuples()])


def test_title_case(spark, folder):
    s = staff(folder)
    got = dict(cells.title_case_names(spark, folder).collect())
    want = {r.line_id: None if r.name is None else r.name.title() for r in s.itertuples()}
    # Python's title case uses the full title-case mapping; compare where it is one character per letter.
    names = dict(zip(s.line_id, s.name))
    keys = [k for k, v in want.items() if v is None or len(v) == len(names[k])]
    assert {k: got[k] for k in keys} == {k: want[k] for k in keys}


def test_number_words_and_salary_census(spark, folder):
    s, c = staff(folder), customer(folder)
    texts = {v for v in list(s.salary) + list(c.salary) if v is not None and any(ch.isalpha() for ch in v)}
    assert rows_of(cells.parse_number_words(spark, folder).collect()) == rows_of([(t, B.words(t)) for t in texts])
    counts = Counter()
    for r in s.itertuples():
        v = r.salary
        cls = ("null" if v is None else "token" if v in B.TOKENS else "number" if B.is_number(v)
               else "words" if B.words(v) is not None else "other")
        counts[(r.dataset_id, cls)] += 1
    assert rows_of(census.salary_text_census(spark, folder).collect()) == rows_of([(*k, n) for k, n in counts.items()])
    loss = defaultdict(lambda: [0, 0])
    for r in s.itertuples():
        loss[r.dataset_id][0] += r.salary is None
        loss[r.dataset_id][1] += r.salary is not None and B.numeric(r.salary) is None
    assert rows_of(cells.salary_coercion_loss(spark, folder).collect()) == rows_of([(k, *v) for k, v in loss.items()])


def test_dates(spark, folder):
    s = staff(folder).sort_values("line_id")
    fmt = {}
    for r in s.itertuples():
        f = B.first_format(r.hire_date)
        if f and r.dataset_id not in fmt:
            fmt[r.dataset_id] = f
    want = [(r.dataset_id, r.line_id, B.read_date(r.hire_date, fmt[r.dataset_id]) if r.dataset_id in fmt else None)
            for r in s.itertuples()]
    assert rows_of(cells.parse_hire_dates(spark, folder).collect()) == rows_of(want)
    census_want = Counter((r.dataset_id, B.first_format(r.hire_date) or "none") for r in s.itertuples() if r.hire_date is not None)
    assert rows_of(census.date_format_census(spark, folder).collect()) == rows_of([(*k, n) for k, n in census_want.items()])
    like = []
    for ds, g in s.groupby("dataset_id"):
        for c in STAFF_TEXT:
            head = [v for v in g[c] if v is not None][:10]
            best = max((sum(B.read_date(v, f) is not None for v in head) for f in B.DETECT_FORMATS), default=0)
            like.append((ds, c, bool(head) and best >= 0.8 * len(head)))
    assert rows_of(profiling.detect_date_like(spark, folder).collect()) == rows_of(like)


def test_text_detections(spark, folder):
    s, c = staff(folder), customer(folder)
    ws, mixed, numbers = [], [], []
    for frame, cols, kind in ((s, STAFF_TEXT, "staff"),
                              (c, ["customer_name", "product_code", "city", "department", "salary", "order_date",
                                   "status", "notes"], "customer")):
        for ds, g in frame.groupby("dataset_id"):
            for col in cols:
                vals = [v for v in g[col] if v is not None]
                n_pad = sum(B.padded(v) for v in vals)
                if n_pad:
                    ws.append((ds, col, n_pad))
                if kind == "customer":
                    d, dl = len(set(vals)), len({v.lower() for v in vals})
                    if not any(ch.isdecimal() for v in vals for ch in v) and dl < d:
                        mixed.append((ds, col, d, dl))
                if kind == "staff":
                    k = sum(B.is_number(v) for v in vals)
                    if k > 0 and k >= 0.5 * len(vals):
                        numbers.append((ds, col, k, len(vals) - k))
    assert rows_of(profiling.detect_whitespace(spark, folder).collect()) == rows_of(ws)
    assert rows_of(profiling.detect_mixed_case(spark, folder).collect()) == rows_of(mixed)
    assert rows_of(profiling.detect_numbers_as_text(spark, folder).collect()) == rows_of(numbers)


def test_censuses(spark, folder):
    s, c = staff(folder), customer(folder)
    kinds = [("staff", s, STAFF_TEXT), ("customer", c, ["customer_name", "product_code", "city", "department", "salary",
                                                       "order_date", "status", "notes"])]
    tokens, kinds_rows = Counter(), []
    for kind, frame, cols in kinds:
        for col in cols:
            vals = [v for v in frame[col] if v is not None]
            for v in vals:
                if v in B.TOKENS:
                    tokens[(kind, col, v)] += 1
            kinds_rows.append((kind, col, sum(B.is_ws(v[0]) for v in vals if v), sum(B.is_ws(v[-1]) for v in vals if v),
                               sum("  " in v for v in vals), sum("\t" in v for v in vals),
                               sum("\n" in v or "\r" in v for v in vals), sum("\u00a0" in v for v in vals)))
    assert rows_of(census.missing_token_census(spark, folder).collect()) == rows_of([(*k, n) for k, n in tokens.items()])
    assert rows_of(census.whitespace_kind_census(spark, folder).collect()) == rows_of(kinds_rows)

    depts = [v for v in list(s.department) + list(c.department) if v is not None and B.canon(v) != ""]
    by = defaultdict(Counter)
    for v in depts:
        by[B.canon(v)][v] += 1
    want = [(k, len(cnt), sum(cnt.values()), min(cnt, key=lambda x: (-cnt[x], x))) for k, cnt in by.items()]
    assert rows_of(census.department_spelling_variants(spark, folder).collect()) == rows_of(want)

    st = defaultdict(lambda: [0, set()])
    for r in c.itertuples():
        if r.status is not None:
            e = st[(r.dataset_id, B.canon(r.status))]
            e[0] += 1
            e[1].add(r.status)
    assert rows_of(census.normalise_status_values(spark, folder).collect()) == rows_of(
        [(*k, n, len(sp)) for k, (n, sp) in st.items()])


def test_record_groups(spark, folder):
    s = staff(folder)
    conf = defaultdict(lambda: [set(), 0])
    for r in s.itertuples():
        if r.employee_id is not None:
            e = conf[(r.dataset_id, r.employee_id)]
            e[1] += 1
            if r.name is not None:
                e[0].add(B.canon(r.name))
    assert rows_of(census.employee_id_conflicts(spark, folder).collect()) == rows_of(
        [(*k, len(n), l) for k, (n, l) in conf.items() if len(n) >= 2])

    groups = defaultdict(list)
    for r in s.itertuples():
        key = (r.dataset_id, r.employee_id, r.salary, r.hire_date, B.canon(r.name), B.canon(r.department))
        groups[key].append(r)
    want = []
    for rs in groups.values():
        if len({(r.employee_id, r.name, r.department, r.salary, r.hire_date) for r in rs}) >= 2:
            key = min(r.line_id for r in rs)
            want += [(r.dataset_id, r.line_id, key) for r in rs]
    assert rows_of(census.near_duplicate_groups(spark, folder).collect()) == rows_of(want)

    seen = {}
    for r in s.sort_values("line_id").itertuples():
        k = (r.dataset_id, r.employee_id, B.strip(r.name), None if r.department is None else B.strip(r.department).lower(),
             r.salary, r.hire_date)
        seen.setdefault(k, (r.dataset_id, r.line_id, k[2], k[3]))
    assert rows_of(census.normalise_then_dedupe(spark, folder).collect()) == rows_of(list(seen.values()))


def test_quartiles_and_fills(spark, folder):
    s = staff(folder)
    vals = defaultdict(list)
    for r in s.itertuples():
        v = B.numeric(r.salary)
        if r.department is not None and v is not None:
            vals[B.canon(r.department)].append(v)
    want = []
    for d, vs in vals.items():
        vs.sort()
        q1, q2, q3 = (B.quantile(vs, p) for p in (0.25, 0.5, 0.75))
        want.append((d, len(vs), q1, q2, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)))
    assert rows_of(census.salary_quartiles_by_department(spark, folder).collect()) == rows_of(want)

    med = {}
    for ds, g in s.groupby("dataset_id"):
        xs = sorted(v for v in (B.numeric(x) for x in g.salary) if v is not None and not math.isnan(v))
        med[ds] = B.quantile(xs, 0.5) if xs else None
    want = [(r.dataset_id, r.line_id, B.numeric(r.salary) if B.numeric(r.salary) is not None else med[r.dataset_id])
            for r in s.itertuples()]
    assert rows_of(census.coerce_and_fill_salary(spark, folder).collect()) == rows_of(want)


def test_dedup_reports(spark, folder):
    s = staff(folder)
    cols = ["employee_id", "name", "department", "salary", "hire_date"]
    summary, stats, checks = [], [], []
    for ds, g in s.groupby("dataset_id"):
        clean = g.sort_values("line_id").drop_duplicates(cols)
        sides = {"raw": g, "clean": clean}
        vals = {}
        for side, f in sides.items():
            recs = [tuple(r) for r in f[cols].itertuples(index=False)]
            vals[side] = (len(f), len(recs) - len(set(recs)), int(sum(v is None for rec in recs for v in rec)))
            for col in cols:
                miss = sum(v is None for v in f[col])
                stats.append((ds, side, col, "bigint" if col == "employee_id" else "string", miss,
                              miss / len(f) * 100 if len(f) else 0.0, len({v for v in f[col] if v is not None})))
        for i, m in enumerate(["rows", "duplicate_rows", "missing_cells"]):
            summary.append((ds, m, vals["raw"][i], vals["clean"][i], vals["clean"][i] - vals["raw"][i]))
        summary.append((ds, "columns", 5, 5, 0))
        loss = (len(g) - len(clean)) / len(g) * 100
        st = {"duplicates": ("fail" if vals["clean"][1] > 0 else "pass", float(vals["clean"][1])),
              "missing": ("warn" if vals["clean"][2] > 0 else "pass", float(vals["clean"][2])),
              "row_loss": ("warn" if loss > 30 else "fail" if loss < 0 else "pass", loss)}
        ok = all(v[0] != "fail" for v in st.values())
        checks += [(ds, k, v[0], v[1], ok) for k, v in st.items()]
    assert rows_of(validation.compare_summary(spark, folder).collect()) == rows_of(summary)
    assert rows_of(validation.compare_column_stats(spark, folder).collect()) == rows_of(stats)
    assert rows_of(validation.validate_deduplicated(spark, folder).collect()) == rows_of(checks)
