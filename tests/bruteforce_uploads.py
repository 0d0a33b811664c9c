"""Cleaning of one CSV upload in plain Python, step by step, as an independent reference."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter

from tests.bruteforce import DETECT_FORMATS, TOKENS, first_format, is_number, numeric, padded, quantile, read_date, strip

RANK = ["strip_whitespace", "standardize_text", "drop_duplicates", "coerce_type", "remove_outliers", "fill_missing", "drop_column"]


def infer(values):
    values = [v for v in values if v is not None]
    pad = "[ \t\r\n]*"
    if not values:
        return "float"
    if all(v in ("True", "TRUE", "true", "False", "FALSE", "false") for v in values):
        return "boolean"
    if all(re.fullmatch(pad + r"[+-]?[0-9]+" + pad, v) and -2**63 <= int(v) < 2**63 for v in values):
        return "integer"
    number = pad + r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?" + pad
    return "float" if all(re.fullmatch(number, v) or re.fullmatch("(?i)[+-]?inf(inity)?", v) for v in values) else "text"


def as_typed(value, kind):
    if value is None or kind == "text":
        return value
    return {"integer": int, "float": float, "boolean": str.lower}[kind](value)


def date_like(values):
    head = [v for v in values if v is not None][:10]
    return bool(head) and max(sum(read_date(v, f) is not None for v in head) for f in DETECT_FORMATS) >= 0.8 * len(head)


def outlier_fences(values):
    values = sorted(float(v) for v in values if v is not None)
    if not values:
        return None
    q1, q3 = quantile(values, 0.25), quantile(values, 0.75)
    return (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) if q3 > q1 else None


def recipe(names, kinds, rows):
    """(op, column, detail) of every recommended step, in running order."""
    steps = []
    if len(set(map(tuple, rows))) < len(rows):
        steps.append(("drop_duplicates", None, ""))
    for i, (name, kind) in enumerate(zip(names, kinds)):
        column = [r[i] for r in rows]
        values = [v for v in column if v is not None]
        if len(values) < len(column):
            empty = 100 * (len(column) - len(values)) / len(column) >= 90
            steps.append(("drop_column", name, "") if empty else ("fill_missing", name, "mode" if kind in ("text", "boolean") else "median"))
        if kind == "text":
            numbers = sum(map(is_number, values))
            if numbers and 2 * numbers >= len(values):
                if date_like(column):
                    steps.append(("coerce_type", name, "datetime"))
                else:
                    steps += [("coerce_type", name, "numeric"), ("fill_missing", name, "median")]
            if any(map(padded, values)):
                steps.append(("strip_whitespace", name, ""))
            if not any(ch.isdecimal() for v in values for ch in v) and len({v.lower() for v in values}) < len(set(values)):
                steps.append(("standardize_text", name, "lower"))
        elif kind in ("integer", "float") and values and len(set(values)) / len(values) <= 0.9:
            fences = outlier_fences(values)
            if fences and any(not fences[0] <= v <= fences[1] for v in values):
                steps.append(("remove_outliers", name, "iqr"))
    return sorted(steps, key=lambda s: RANK.index(s[0]))


def clean(body):
    """Loaded and cleaned lines of a file with distinct header names, and what every step did.

    Returns names, written values, the cleaned lines by number, the columns left,
    the values as they were read (by line and column), and one tuple per step.
    """
    header, *records = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    written = [[None if v in TOKENS else v for v in r + [""] * (len(header) - len(r))] for r in records]
    kinds = [infer([r[i] for r in written]) for i in range(len(header))]
    rows = {k + 1: [as_typed(v, kind) for v, kind in zip(r, kinds)] for k, r in enumerate(written)}
    read, left, log = {k: list(r) for k, r in rows.items()}, list(range(len(header))), []
    for op, name, detail in recipe(header, kinds, list(rows.values())):
        i = None if name is None else header.index(name)
        before, old = len(rows), {k: None if i is None else r[i] for k, r in rows.items()}
        if op == "drop_duplicates":
            first = {}
            for k, r in rows.items():
                first.setdefault(tuple(r[j] for j in left), k)
            rows = {k: rows[k] for k in sorted(first.values())}
        elif op == "remove_outliers":
            fences = outlier_fences(old.values())
            rows = {k: r for k, r in rows.items() if not fences or r[i] is None or fences[0] <= r[i] <= fences[1]}
        elif op == "drop_column":
            left.remove(i)
        else:
            values = [v for v in old.values() if v is not None]
            if op == "fill_missing" and values:
                counts = Counter(values)
                fill = quantile(sorted(map(float, values)), 0.5) if detail == "median" else min(counts, key=lambda v: (-counts[v], v))
            elif op == "fill_missing":
                fill = None
            fmt = next((f for v in old.values() if (f := first_format(v))), None) if detail == "datetime" else None
            change = {"strip_whitespace": strip, "standardize_text": lambda v: v and v.lower(), "fill_missing": lambda v: fill if v is None else v,
                      "coerce_type": (lambda v: fmt and read_date(v, fmt)) if detail == "datetime" else numeric}[op]
            for k, r in rows.items():
                r[i] = change(r[i])
                if op == "coerce_type":
                    read[k][i] = r[i]
        pairs = [(old[k], r[i]) for k, r in rows.items()] if i in left and op != "remove_outliers" else []
        filled, emptied = sum(a is None and b is not None for a, b in pairs), sum(a is not None and b is None for a, b in pairs)
        replaced = 0 if op == "coerce_type" else sum(None not in (a, b) and a != b for a, b in pairs)
        removed = before - len(rows)
        log.append((op, name, removed, filled, emptied, replaced, op not in ("coerce_type", "drop_column") and not removed + filled + emptied + replaced))
    return header, written, rows, left, read, log
