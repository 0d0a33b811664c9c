"""Words for what a profile found and what a recipe does about it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubjay.functions.expressions import number_text

# What harm each kind of issue does.
HARM = {
    "duplicate_rows": "Repeated rows count twice in every total and average.",
    "missing_values": "Gaps shrink the data behind every figure and break tools that expect a value.",
    "nearly_empty": "A column with hardly any values says little and gets in the way.",
    "numbers_stored_as_text": "Text can be neither added up nor sorted by size.",
    "whitespace": "Stray spaces make equal values look different, so groups and joins miss them.",
    "mixed_case": "One value in several capitalisations is counted as several values.",
    "outliers": "A few extreme values pull averages and charts away from the usual ones.",
}


def _by(name: Column, texts: dict[str, Column | str]) -> Column:
    out = F.lit(None).cast("string")
    for key, text in texts.items():
        out = F.when(name == key, F.lit(text) if isinstance(text, str) else text).otherwise(out)
    return out


def missing_share(issue: Column, affected: Column, rows: Column) -> Column:
    """Percentage of missing cells; null for issues that are not about them."""
    return F.when(issue.isin("missing_values", "nearly_empty"), affected / rows * 100)


def issue_detail(issue: Column, affected: Column, missing_pct: Column, lower: Column, upper: Column) -> Column:
    """What was found, with its figures."""
    n, share = affected.cast("string"), F.round(missing_pct, 2).cast("string")
    missing = F.concat(n, F.lit(" cells are missing ("), share, F.lit(" % of the rows)."))
    return _by(issue, {
        "duplicate_rows": F.concat(n, F.lit(" rows repeat an earlier row.")),
        "missing_values": missing,
        "nearly_empty": missing,
        "numbers_stored_as_text": F.concat(F.lit("At least half of the values are numbers written as text; "), n, F.lit(" are not.")),
        "whitespace": F.concat(n, F.lit(" values have spaces at an end or doubled spaces inside.")),
        "mixed_case": "Some values differ in capital letters only.",
        "outliers": F.concat(n, F.lit(" values lie outside "), number_text(lower), F.lit(" to "), number_text(upper), F.lit("."))})


def issue_harm(issue: Column) -> Column:
    """Why an issue of this kind matters."""
    return _by(issue, HARM)


def step_reason(op: Column, params: Column, column: Column) -> Column:
    """What a recommended step does, naming its column."""
    strategy, to = F.get_json_object(params, "$.strategy"), F.get_json_object(params, "$.to")
    name = F.concat(F.lit("'"), column, F.lit("'"))
    return _by(op, {
        "drop_duplicates": "Keeps the first of equal rows and removes the others.",
        "strip_whitespace": F.concat(F.lit("Removes stray spaces from "), name, F.lit(".")),
        "standardize_text": F.concat(F.lit("Writes every value of "), name, F.lit(" in lower case.")),
        "coerce_type": F.concat(F.lit("Reads "), name, F.when(to == "datetime", " as dates.").otherwise(" as numbers.")),
        "remove_outliers": F.concat(F.lit("Removes rows whose "), name, F.lit(" is far from the middle half of the values.")),
        "fill_missing": F.concat(F.lit("Fills gaps in "), name, F.when(strategy == "mode", " with the most frequent value.").otherwise(" with the median.")),
        "drop_column": F.concat(F.lit("Removes the column "), name, F.lit("."))})
