"""Column expressions against Python's own string methods and hand cases."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scrubjay.functions import expressions as X

# Text made of letters, digits, punctuation and assorted whitespace, some non-Latin.
TEXT = st.text(alphabet=st.sampled_from(list("aBcÉßΣσςİı1 '-_\t\n  \x1c.") ), max_size=12)


def _eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn("s")).collect()]


@settings(max_examples=20, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    assert _eval(spark, values, X.strip_ws) == [re.sub(r"\s+", " ", v.strip()) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_lower_matches_python(spark, values):
    from pyspark.sql import functions as F
    assert _eval(spark, values, F.lower) == [v.lower() for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abCD'1 -_é")), max_size=12), min_size=1, max_size=20))
def test_title_matches_python(spark, values):
    assert _eval(spark, values, X.title_case) == [v.title() for v in values]


def test_title_cases(spark):
    assert _eval(spark, ["o'neil mc-coy", "a1b c_d", "BOB JONES", None], X.title_case) == [
        "O'Neil Mc-Coy", "A1B C_D", "Bob Jones", None]


def test_strip_whitespace_only_becomes_empty(spark):
    assert _eval(spark, ["   ", "\t\n", None, "New    York"], X.strip_ws) == ["", "", None, "New York"]


def test_number_words(spark):
    cases = {
        "Seventy-Two Thousand": 72000, "forty eight thousand": 48000,
        "ONE HUNDRED FIVE THOUSAND TWENTY": 105020, "one million two hundred thousand and five": 1200005,
        "72k": None, "N/A": None, "unknown": None, "NaN": None, "inf": None, "": None,
        "thousand thousand": None, "five thousand one million": None, "not_a_number": None,
    }
    assert _eval(spark, list(cases), X.number_words) == list(cases.values())


def test_numbers(spark):
    cases = {" 12 ": 12.0, "1e3": 1000.0, ".5": 0.5, "1.": 1.0, "-Infinity": float("-inf"), "+inf": float("inf"),
             "1,000": None, "$5": None, "72k": None, "NaN": None, "1d": None, "0x10": None}
    assert _eval(spark, list(cases), X.to_number) == list(cases.values())


def test_date_formats(spark):
    cases = {"2024-1-5": "yyyy-M-d", "12/31/2020": "M/d/yyyy", "31/12/2020": "d/M/yyyy", "31.12.2020": "d.M.yyyy",
             "5 Sep 2024": "d MMM yyyy", "Feb 28, 2025": "MMM d, yyyy", "2021-02-30": None, " 2024-01-05": None,
             "TBD": None, "2021-13-45": None, "12345-01-05": None}
    assert _eval(spark, list(cases), X.first_date_format) == list(cases.values())


def test_units_and_tens_must_form_a_number(spark):
    phrases = {"twenty twenty": None, "five twenty": None, "one two three": None, "twenty five": 25, "nineteen hundred and six": 1906, "zero": 0}
    for read in (X.number_words, lambda name: X.number_words(F.col(name))):
        assert _eval(spark, phrases, read) == list(phrases.values())
