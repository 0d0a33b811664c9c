"""Plain-Python renderings of the job rules, used as independent references."""

from __future__ import annotations

import re
from datetime import datetime

TOKENS = {"", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None", "NaN", "nan",
          "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
NUM = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)[ \t\n\x0b\f\r]*$")
ASCII_DIGITS = re.compile(r"^[0-9]+$")

UNITS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve",
         "thirteen", "fourteen", "fifteen", "sixteen", "seventeen", "eighteen", "nineteen"]
TENS = ["twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
VOCAB = {w: i for i, w in enumerate(UNITS)} | {w: 20 + 10 * i for i, w in enumerate(TENS)} | {
    "hundred": 100, "thousand": 1000, "million": 10**6, "billion": 10**9}

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
PARSE_FORMATS = ["yyyy-M-d", "M-d-yyyy", "d-M-yyyy", "yyyy/M/d", "M/d/yyyy", "d/M/yyyy", "d.M.yyyy", "yyyy.M.d",
                 "d MMM yyyy", "MMM d, yyyy"]
DETECT_FORMATS = ["yyyy-M-d", "d-M-yyyy", "M-d-yyyy", "yyyy/M/d", "d/M/yyyy", "M/d/yyyy", "d.M.yyyy", "yyyy.M.d",
                  "d MMM yyyy", "MMM d, yyyy"]


def is_ws(ch: str) -> bool:
    return ch.isspace()


def strip(v):
    if v is None:
        return None
    return re.sub(r"\s+", " ", v.strip())


def canon(v):
    return None if v is None else strip(v).lower()


def padded(v: str) -> bool:
    return bool(v) and (is_ws(v[0]) or is_ws(v[-1])) or "  " in v


def is_number(v) -> bool:
    return v is not None and bool(NUM.match(v))


def words(v):
    if v is None:
        return None
    ws = [w for w in re.split(r"[ -]+", v.lower()) if w and w != "and"]
    if not ws:
        return None
    total, cur, last, hund = 0, 0, 10**12, False
    for w in ws:
        if w not in VOCAB:
            return None
        x = VOCAB[w]
        if x < 100:
            tens = cur % 100
            if tens and not (tens >= 20 and tens % 10 == 0 and 1 <= x <= 9):
                return None
            cur += x
        elif x == 100:
            if hund or cur >= 100:
                return None
            cur, hund = (cur or 1) * 100, True
        else:
            if x >= last:
                return None
            total += (cur or 1) * x
            cur, last, hund = 0, x, False
    return total + cur


def numeric(v):
    if v is None:
        return None
    if is_number(v):
        return float(v.strip(" \t\n\x0b\f\r"))
    w = words(v)
    return None if w is None else float(w)


def read_date(v, fmt):
    """The date ``v`` written as ``fmt`` (single letters 1-2 digits, yyyy 4 digits), else None."""
    if v is None:
        return None
    d2, y4, mon = r"(\d{1,2})", r"(\d{4})", "(" + "|".join(MONTHS) + ")"
    shapes = {
        "yyyy-M-d": (rf"{y4}-{d2}-{d2}", "ymd"), "M-d-yyyy": (rf"{d2}-{d2}-{y4}", "mdy"),
        "d-M-yyyy": (rf"{d2}-{d2}-{y4}", "dmy"), "yyyy/M/d": (rf"{y4}/{d2}/{d2}", "ymd"),
        "M/d/yyyy": (rf"{d2}/{d2}/{y4}", "mdy"), "d/M/yyyy": (rf"{d2}/{d2}/{y4}", "dmy"),
        "d.M.yyyy": (rf"{d2}\.{d2}\.{y4}", "dmy"), "yyyy.M.d": (rf"{y4}\.{d2}\.{d2}", "ymd"),
        "d MMM yyyy": (rf"{d2} {mon} {y4}", "dby"), "MMM d, yyyy": (rf"{mon} {d2}, {y4}", "bdy"),
    }
    pat, order = shapes[fmt]
    m = re.fullmatch(pat, v, flags=re.ASCII)
    if not m:
        return None
    parts = dict(zip(order, m.groups()))
    month = MONTHS.index(parts["b"]) + 1 if "b" in parts else int(parts["m"])
    try:
        return datetime(int(parts["y"]), month, int(parts["d"]))
    except ValueError:
        return None


def first_format(v, formats=PARSE_FORMATS):
    for f in formats:
        if read_date(v, f) is not None:
            return f
    return None


def quantile(sorted_vals, p):
    n = len(sorted_vals)
    pos = p * (n - 1)
    lo = int(pos)
    frac = pos - lo
    if frac == 0:
        return float(sorted_vals[lo])
    return float(sorted_vals[lo]) + frac * (float(sorted_vals[lo + 1]) - float(sorted_vals[lo]))
