"""Exact and approximate quantiles per group, without a hot-group bottleneck.

Spark's exact ``percentile`` merges every distinct value of a group inside a
single task, which fails when one group (one huge dataset) holds a large share
of the rows.  ``exact_quantiles`` instead:

1. counts each distinct (group, value) pair with a hash aggregate, so repeated
   values cost nothing and the hot group is spread by value;
2. range-partitions those pairs by (group, value), so a hot group's values are
   split over many ordered partitions;
3. takes running counts inside each (group, partition) slice with a window,
   and adds the counts of the group's earlier slices (a small table);
4. keeps, per group and requested rank, the value whose running count covers
   the rank, and interpolates linearly at position ``p * (n - 1)`` exactly as
   pandas' ``quantile`` and DuckDB's ``quantile_cont`` do.

No step holds more than one range partition of one group in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.operators.ordered import in_slices

_KEY = "__grp"


def _keys(by: Sequence[str]) -> list[str]:
    return list(by) if by else [_KEY]


def _with_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn(_KEY, F.lit(0))


def value_counts(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null, non-NaN values per group with their multiplicity."""
    v = F.col(value) if isinstance(value, str) else value
    keys = _keys(by)
    base = _with_keys(df, by).select(*keys, v.cast("double").alias("__v"))
    base = base.where(F.col("__v").isNotNull() & ~F.isnan("__v"))
    return base.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c"))


def quantiles_from_counts(
    counts: DataFrame,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    value: str = "__v",
    weight: str = "__c",
    sliced: bool = True,
) -> DataFrame:
    """Exact interpolated quantiles from (group..., value, weight) rows.

    Returns one row per group: the group keys, ``n`` (total weight) and one
    double column per name.  Groups without values are absent.  Groups that
    each fit one task need no slices (``sliced=False``).
    """
    keys = _keys(by)
    counted = counts.select(*keys, F.col(value).alias("__v"), F.col(weight).alias("__c"))
    cum = _running_by_slice(counted, keys) if sliced else _running(counted, keys)
    cum = cum.withColumn("__lo", F.col("__hi") - F.col("__c"))  # values < v

    aggs = [F.first("n").alias("n")]
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        r0 = F.floor(pos)
        r1 = F.ceil(pos)
        aggs.append(F.max(F.when((F.col("__lo") <= r0) & (r0 < F.col("__hi")), F.col("__v"))).alias(f"__{name}_0"))
        aggs.append(F.max(F.when((F.col("__lo") <= r1) & (r1 < F.col("__hi")), F.col("__v"))).alias(f"__{name}_1"))
        aggs.append(F.first(pos - r0).alias(f"__{name}_f"))
    picked = cum.groupBy(*keys).agg(*aggs)
    out = [*keys, "n"]
    for name in names:
        lo, hi, frac = F.col(f"__{name}_0"), F.col(f"__{name}_1"), F.col(f"__{name}_f")
        out.append(F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    res = picked.select(*out)
    return res if by else res.drop(_KEY)


def _running(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``__hi`` (weight of values <= v) and ``n`` (total weight), one group after another."""
    group = Window.partitionBy(*keys)
    upto = group.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("__hi", F.sum("__c").over(upto)).withColumn("n", F.sum("__c").over(group))


def _running_by_slice(counted: DataFrame, keys: list[str]) -> DataFrame:
    """``_running`` for groups of any size: slice by slice, offset by the weight of earlier slices."""
    ranged = in_slices(counted, [*keys, "__v"])

    # Weight of each (group, slice) and the weight of the group's earlier slices.
    slices = ranged.groupBy(*keys, "__p").agg(F.sum("__c").alias("__pc"))
    by_slice = Window.partitionBy(*keys).orderBy("__p")
    slices = slices.select(
        *keys, "__p",
        F.coalesce(
            F.sum("__pc").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
        F.sum("__pc").over(Window.partitionBy(*keys)).alias("n"),
    )

    inside = Window.partitionBy(*keys, "__p").orderBy("__v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = ranged.withColumn("__run", F.sum("__c").over(inside)).join(slices, [*keys, "__p"])
    return cum.withColumn("__hi", F.col("__off") + F.col("__run"))


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles of ``value`` per group (nulls and NaN ignored)."""
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    return quantiles_from_counts(value_counts(df, value, by), probs, names, by)


def approx_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles with rank error at most ``n / accuracy``.

    One partial/final aggregate with a bounded sketch per group: the cheap
    profile for very large groups.  Each result is an actual data value.
    """
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    v = F.col(value) if isinstance(value, str) else value
    keys = _keys(by)
    base = _with_keys(df, by).select(*keys, v.cast("double").alias("__v"))
    base = base.where(F.col("__v").isNotNull() & ~F.isnan("__v"))
    agg = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__v", [float(p) for p in probs], accuracy).alias("__qs"),
    )
    res = agg.select(*keys, "n", *[F.col("__qs")[i].alias(n) for i, n in enumerate(names)])
    return res if by else res.drop(_KEY)
