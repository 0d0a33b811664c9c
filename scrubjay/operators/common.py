"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType


def ref(name: str) -> Column:
    """A column reference that survives dots and spaces in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def has_column(df: DataFrame, name: str | None) -> bool:
    """Exact, case-sensitive column lookup (``drop("A")`` would also drop ``a``)."""
    return name is not None and name in df.columns


def is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def is_numeric(df: DataFrame, name: str) -> bool:
    dt = df.schema[name].dataType
    return isinstance(dt, NumericType) and not isinstance(dt, BooleanType)


def attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-group statistics back onto the rows of each group.

    ``stats`` has one row per group.  With groups, this is a left join on the
    group keys: adaptive execution broadcasts the statistics when their
    measured size is small and otherwise splits skewed groups of the big side.
    Without groups the statistics are one row at most, broadcast outright;
    without that row (no usable value) they are null.
    """
    if by:
        return df.join(stats, on=list(by), how="left")
    return df.join(F.broadcast(stats), F.lit(True), "left")


def first_rows(df: DataFrame, k: int, by: Sequence[str], order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    Planned as a window limit: Spark computes a partial top-k per group in
    each map task before the shuffle, so a huge group sends at most ``k`` rows
    per task to the final ranking.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
