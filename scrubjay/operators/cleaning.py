"""The seven cleaning tools as DataFrame -> DataFrame transformations.

Every tool takes any DataFrame and a column name and returns a new DataFrame;
the input is never changed.  Tools that need a statistic (mean, median, mode,
quartiles) take optional group keys ``by``: the statistic is then computed per
group with one aggregate and joined back, so one call cleans every dataset of
a combined table at once.  A tool asked for a column that does not exist, or
of the wrong type, returns its input unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, IntegralType, StringType, TimestampNTZType, TimestampType

from scrubjay.functions.expressions import (
    PARSE_DATE_FORMATS, first_date_format, from_wall_micros, number_words, parse_date, parse_date_by, parse_numeric,
    parse_wall_time, strip_ws, title_case, to_number, to_whole_number, wall_micros,
)
from scrubjay.operators.common import attach, has_column, is_numeric, is_text, ref
from scrubjay.operators.quantiles import exact_quantiles

TOOLS = (
    "strip_whitespace", "standardize_text", "drop_duplicates", "coerce_type",
    "remove_outliers", "fill_missing", "drop_column",
)

#: Marks columns of dates with a time of day, beside the date formats.
DATE_TIME = "date and time"


def _replace(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Replace one column in place, keeping order and field metadata."""
    meta = df.schema[name].metadata
    return df.select(*[
        (value.alias(c, metadata=meta) if meta else value.alias(c)) if c == name else ref(c)
        for c in df.columns
    ])


def strip_whitespace(df: DataFrame, column: str) -> DataFrame:
    """Trim both ends and collapse inner whitespace runs (any Unicode space)."""
    if not has_column(df, column) or not is_text(df, column):
        return df
    return _replace(df, column, strip_ws(ref(column)))


def standardize_text(df: DataFrame, column: str, mode: str = "lower") -> DataFrame:
    """Lowercase (full Unicode mapping) or title-case a text column."""
    if not has_column(df, column) or not is_text(df, column):
        return df
    if mode == "lower":
        return _replace(df, column, F.lower(ref(column)))
    if mode == "title":
        return _replace(df, column, title_case(ref(column)))
    return df


def numeric_value(df: DataFrame, column: str, words: bool = False) -> Column:
    """The column read as a double: numbers as is, text parsed, else null."""
    c = ref(column)
    if is_numeric(df, column):
        return F.when(~F.isnan(c.cast("double")), c.cast("double"))
    if is_text(df, column):
        return parse_numeric(c) if words else to_number(c)
    return F.lit(None).cast("double")


def coerce_numeric(df: DataFrame, column: str) -> DataFrame:
    """Text to numbers (digits first, then English number words); failures null.

    The result is a long column when every parsed value is a whole number that
    fits, else a double column; finding out takes one pass over the column.
    """
    if not has_column(df, column):
        return df
    if is_numeric(df, column):
        return df
    if not is_text(df, column):
        return _replace(df, column, F.lit(None).cast("double"))
    value = F.coalesce(to_number(ref(column)), number_words(column).cast("double"))
    whole = F.coalesce(to_whole_number(ref(column)), number_words(column))
    numbers = df.select(value.alias("value"), whole.alias("whole")).agg(F.count("value").alias("all"), F.count("whole").alias("whole")).first()
    return _replace(df, column, whole if numbers["all"] and numbers["all"] == numbers["whole"] else value)


def coerce_datetime(df: DataFrame, column: str, fmt: str | None = None, by: Sequence[str] = (), order: str | None = None) -> DataFrame:
    """Text to timestamps with one format per group, guessed from its first value.

    The format is the first of PARSE_DATE_FORMATS, or else an ISO date with a
    time of day, that reads the group's earliest readable value (by ``order``),
    unless ``fmt`` is given. Times are kept as written in any session zone.
    """
    if not has_column(df, column) or isinstance(df.schema[column].dataType, TimestampNTZType):
        return df
    if not is_text(df, column):
        return df
    if fmt is not None:
        return _replace(df, column, parse_date(ref(column), fmt))
    guess = F.coalesce(first_date_format(column, PARSE_DATE_FORMATS), F.when(parse_wall_time(column).isNotNull(), DATE_TIME))
    ordering = ref(order) if order else F.monotonically_increasing_id()
    keys = list(by) or []
    probe = df.select(*[ref(k) for k in keys], guess.alias("__fmt"), ordering.alias("__ord"))
    probe = probe.where(F.col("__fmt").isNotNull())
    fmts = (probe.groupBy(*keys).agg(F.min_by("__fmt", "__ord").alias("__fmt")) if keys
            else probe.agg(F.min_by("__fmt", "__ord").alias("__fmt")))
    out = attach(df, fmts, keys)
    value = F.when(F.col("__fmt") == DATE_TIME, parse_wall_time(column)).otherwise(parse_date_by(column, "__fmt"))
    return _replace(out, column, value).drop("__fmt")


def coerce_category(df: DataFrame, column: str) -> DataFrame:
    """Tag a column as categorical in its field metadata; values unchanged."""
    if not has_column(df, column):
        return df
    meta = dict(df.schema[column].metadata)
    meta["logical_type"] = "category"
    return df.select(*[ref(c).alias(c, metadata=meta) if c == column else ref(c) for c in df.columns])


def coerce_type(df: DataFrame, column: str, to: str = "numeric", by: Sequence[str] = (), order: str | None = None) -> DataFrame:
    if to == "numeric":
        return coerce_numeric(df, column)
    if to == "datetime":
        return coerce_datetime(df, column, by=by, order=order)
    if to == "category":
        return coerce_category(df, column)
    return df


def drop_column(df: DataFrame, column: str) -> DataFrame:
    """Remove one column, matched by exact name; absent names change nothing."""
    if not has_column(df, column):
        return df
    return df.select(*[ref(c) for c in df.columns if c != column])


def fill_values(df: DataFrame, column: str, strategy: str, by: Sequence[str] = ()) -> DataFrame | None:
    """Per-group fill value for ``column`` as a one-row-per-group DataFrame.

    Columns: the group keys and ``__fill`` (typed like the filled column where
    possible).  ``None`` for an unknown strategy.
    """
    keys = list(by)
    dtype = df.schema[column].dataType
    if strategy in ("mean", "median") and isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        # Calculated on wall-clock microseconds, so no time zone moves the result.
        moments = _replace(df, column, wall_micros(ref(column).cast("timestamp_ntz")))
        fills = fill_values(moments, column, strategy, by)
        return fills.withColumn("__fill", from_wall_micros(F.col("__fill")).cast(dtype))
    if strategy in ("mean", "median"):
        num = numeric_value(df, column)
        if strategy == "mean":
            base = df.select(*[ref(k) for k in keys], num.alias("__x"))
            agg = F.avg("__x").alias("__fill")
            return base.groupBy(*keys).agg(agg) if keys else base.agg(agg)
        q = exact_quantiles(df.select(*[ref(k) for k in keys], num.alias("__x")), "__x", [0.5], ["__fill"], by=keys)
        return q.drop("n")
    if strategy == "mode":
        c = ref(column)
        order_key = numeric_value(df, column) if is_numeric(df, column) else c
        base = df.select(*[ref(k) for k in keys], c.alias("__v"), order_key.alias("__o")).where(F.col("__v").isNotNull())
        if is_numeric(df, column):
            base = base.where(~F.isnan(F.col("__v").cast("double")))
        counts = base.groupBy(*keys, "__v", "__o").agg(F.count(F.lit(1)).alias("__n"))
        pick = F.min_by("__v", F.struct((-F.col("__n")).alias("a"), F.col("__o").alias("b"))).alias("__fill")
        return counts.groupBy(*keys).agg(pick) if keys else counts.agg(pick)
    return None


def fill_missing(df: DataFrame, column: str, strategy: str = "mode", fill_value=None, by: Sequence[str] = ()) -> DataFrame:
    """Replace nulls (and NaN) in ``column`` with a per-group fill value.

    ``mean`` and ``median`` use the values that read as numbers; ``mode`` the
    most frequent value, ties to the smallest; ``constant`` the given value
    (empty text if none).  An integer column receiving a fraction widens to
    double; a text column receives the value as text.
    """
    if not has_column(df, column):
        return df
    constant = strategy == "constant"
    stats = None if constant else fill_values(df, column, strategy, by)
    if stats is None and not constant:
        return df
    dtype = df.schema[column].dataType
    fill = F.lit("" if fill_value is None else fill_value) if constant else F.col("__fill")
    current = ref(column)
    missing = current.isNull()
    if isinstance(dtype, DoubleType):
        missing = missing | F.isnan(current)
    if isinstance(dtype, StringType):
        value = F.coalesce(F.when(~missing, current), fill.cast("string"))
    elif isinstance(dtype, IntegralType) and strategy in ("mean", "median"):
        value = F.when(~missing, current.cast("double")).otherwise(fill.cast("double"))
    else:
        value = F.when(~missing, current).otherwise(fill.cast(dtype))
    out = df if constant else attach(df, stats, by)
    return _replace(out, column, value).drop("__fill")


def outlier_fences(df: DataFrame, column: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Per-group quartiles and ``k``-IQR fences of the column's numeric values."""
    num = numeric_value(df, column)
    q = exact_quantiles(df.select(*[ref(b) for b in by], num.alias("__x")), "__x", [0.25, 0.75], ["q1", "q3"], by=list(by))
    iqr = F.col("q3") - F.col("q1")
    return q.select(*by, "n", "q1", "q3", (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))


def remove_outliers(df: DataFrame, column: str, method: str = "iqr", by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Keep rows inside the 1.5-IQR fences (ends included) or null or NaN in ``column``.

    Groups whose IQR is zero or undefined keep every row.  A non-null value
    that does not read as a number is dropped when fences exist.
    """
    if not has_column(df, column):
        return df
    fences = outlier_fences(df, column, by, k).select(*by, "lower", "upper")
    num = numeric_value(df, column)
    out = attach(df, fences, by)
    missing = ref(column).isNull()
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        missing = missing | F.isnan(ref(column))
    keep = (
        missing
        | F.col("lower").isNull()
        | (F.col("lower") == F.col("upper"))
        | num.between(F.col("lower"), F.col("upper"))
    )
    return out.where(keep).drop("lower", "upper")


def drop_duplicates(df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = (), order: str | None = None) -> DataFrame:
    """Keep the first of each set of rows equal on ``columns`` (nulls equal).

    With an ``order`` column, the kept row is the one with the lowest order
    value; this is one hash aggregate over the compared columns, carrying the
    rest of the winning row along, so no group lands in a single task unless
    all its rows are identical.
    """
    cols = [c for c in (columns or df.columns) if c not in (order,) and c not in by]
    if order is None:
        return df.dropDuplicates([*by, *cols])
    others = [c for c in df.columns if c not in cols and c not in by and c != order]
    if not others:
        return df.groupBy(*[ref(c) for c in [*by, *cols]]).agg(F.min(ref(order)).alias(order)).select(*[ref(c) for c in df.columns])
    first = F.min(F.struct(ref(order).alias(order), *[ref(c).alias(c) for c in others])).alias("__first")
    kept = df.groupBy(*[ref(c) for c in [*by, *cols]]).agg(first)
    return kept.select(*[ref(c) for c in [*by, *cols]], "__first.*").select(*[ref(c) for c in df.columns])


def apply_tool(df: DataFrame, op: str, column: str | None = None, by: Sequence[str] = (), order: str | None = None, **params) -> DataFrame:
    """Run one tool by name with its parameters (the recipe step interface)."""
    if op == "drop_duplicates":
        return drop_duplicates(df, by=by, order=order, **params)
    if op == "strip_whitespace":
        return strip_whitespace(df, column, **params)
    if op == "standardize_text":
        return standardize_text(df, column, **params)
    if op == "coerce_type":
        return coerce_type(df, column, by=by, order=order, **params)
    if op == "remove_outliers":
        return remove_outliers(df, column, by=by, **params)
    if op == "fill_missing":
        return fill_missing(df, column, by=by, **params)
    if op == "drop_column":
        return drop_column(df, column, **params)
    raise ValueError(f"unknown cleaning tool {op!r}")
