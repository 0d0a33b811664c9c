"""Order-dependent scans per group that stay balanced when one group is huge.

A window ``partitionBy(group).orderBy(x)`` puts a whole group in one task.
``suffix_min`` instead range-partitions rows by (group, order), scans each
slice with a window, and combines slices through a small per-slice table, so
each task sees at most one slice of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.session import materialize


def in_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` cut into slices by ``order``, numbered in the column ``__p``.

    Spark samples the bounds anew each time a range partitioning is planned, so
    the slices are stored once; every reader then sees the same ones.
    """
    return materialize(df.repartitionByRange(*order).withColumn("__p", F.spark_partition_id()), "slices")


def suffix_min(df: DataFrame, by: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the minimum ``value`` over rows of the same group with a greater ``order``."""
    by = list(by)
    ranged = in_slices(df, [*by, order])
    slices = ranged.groupBy(*by, "__p").agg(F.min(value).alias("__smin"))
    later = Window.partitionBy(*by).orderBy(F.col("__p").desc()).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*by, "__p", F.min("__smin").over(later).alias("__after"))
    inside = Window.partitionBy(*by, "__p").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("__in", F.min(value).over(inside)).join(slices, [*by, "__p"], "left")
    res = F.least(F.col("__in"), F.col("__after"))
    return scanned.withColumn(out, res).drop("__p", "__in", "__after")


def position_in_group(df: DataFrame, by: Sequence[str], order: str, out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its group by ``order``.

    Equivalent to ``row_number()`` over the group, computed slice by slice:
    rows are range-partitioned by (group, order), numbered inside each slice,
    and offset by the sizes of the group's earlier slices (a small table).
    """
    by = list(by)
    ranged = in_slices(df, [*by, order])
    slices = ranged.groupBy(*by, "__p").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*by).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*by, "__p", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    inside = Window.partitionBy(*by, "__p").orderBy(order)
    numbered = ranged.withColumn("__r", F.row_number().over(inside)).join(slices, [*by, "__p"], "left")
    return numbered.withColumn(out, F.col("__off") + F.col("__r")).drop("__p", "__r", "__off")


def previous_in_group(df: DataFrame, by: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row before this one in its group by ``order`` (null for the first)."""
    numbered = materialize(position_in_group(df, by, order, "__n"), "numbered")
    before = numbered.select(*by, (F.col("__n") + 1).alias("__n"), F.col(value).alias(out))
    return numbered.join(before, [*by, "__n"], "left").drop("__n")
