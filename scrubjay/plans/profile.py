"""Table profiling: the seven kinds of data-quality issue, per group.

``TableProfile`` profiles any DataFrame, optionally per group (``by``, e.g.
``dataset_id``) so that thousands of uploaded datasets are profiled together
in one set of jobs.  The number of jobs does not grow with the number of
columns or groups:

1. the record columns are unpivoted to (group, column, value) and counted per
   distinct value, so each per-value test (number, padding, digit) runs once
   per distinct value, and the hot group is spread by value;
2. one aggregate over those counts gives every per-column statistic;
3. quartiles for numeric columns come from the same value counts
   (``quantiles_from_counts``), followed by one outlier count;
4. one aggregate over all record columns counts duplicate rows.

Where each group lies in one partition (``whole_groups``), all of this happens
there and only figures per column are shuffled. ``JointProfile`` puts profiles
of different groups together.

Issue rules (thresholds are keyword arguments):

* ``duplicate_rows``: rows minus distinct rows, nulls equal, if above 0;
* ``missing_values``: 0 < nulls < 90% of rows; ``nearly_empty``: >= 90%;
* ``numbers_stored_as_text``: text column where at least half of the
  non-nulls are numbers; affected = the other non-nulls;
* ``whitespace``: values padded at either end or holding a double space;
* ``mixed_case``: lowercasing lowers the distinct count and no value holds a
  digit;
* ``outliers``: numeric, not identifier-like (distinct/non-null <= 0.9),
  IQR above 0, values strictly outside the 1.5-IQR fences.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType, StringType

from scrubjay.functions.expressions import (
    DETECT_DATE_FORMATS, date_fits, has_digit, is_number, is_padded,
)
from scrubjay.operators.common import first_rows, ref
from scrubjay.operators.quantiles import quantiles_from_counts

ISSUE_ORDER = {
    "duplicate_rows": 0, "missing_values": 1, "nearly_empty": 1,
    "numbers_stored_as_text": 2, "whitespace": 3, "mixed_case": 4, "outliers": 5,
}

ISSUE_SCHEMA_COLUMNS = ["seq", "column_name", "issue", "affected", "lower", "upper"]


def _kind(df: DataFrame, name: str) -> str:
    dt = df.schema[name].dataType
    if isinstance(dt, StringType):
        return "text"
    if isinstance(dt, NumericType) and not isinstance(dt, BooleanType):
        return "numeric"
    return "other"


class TableProfile:
    """Lazily built profile DataFrames for ``df`` (grouped by ``by``)."""

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        by: Sequence[str] = (),
        order: str | None = None,
        kinds: dict[str, str] | None = None,
        nearly_empty_pct: float = 90.0,
        numeric_share: float = 0.5,
        id_ratio: float = 0.9,
        iqr_k: float = 1.5,
        date_sample: int = 10,
        date_share: float = 0.8,
        whole_groups: bool = False,
    ):
        self.by = list(by)
        self.order = order
        skip = set(self.by) | ({order} if order else set())
        self.columns = [c for c in (columns or df.columns) if c not in skip]
        self._kept = []
        # Every statistic below reads these rows; keep them once (memory, then
        # disk) instead of re-reading and re-shuffling the input per branch.
        self.df = df.select(*[ref(c) for c in dict.fromkeys([*self.by, *([order] if order else []), *self.columns])])
        self.df = self._keep(self.df)
        self.kinds = {c: (kinds or {}).get(c) or _kind(df, c) for c in self.columns}
        self.nearly_empty_pct = nearly_empty_pct
        self.numeric_share = numeric_share
        self.id_ratio = id_ratio
        self.iqr_k = iqr_k
        self.date_sample = date_sample
        self.date_share = date_share
        self.whole_groups = whole_groups

    def unpersist(self) -> None:
        """Release the cached rows, value counts and figures once the results are written."""
        for df in self._kept:
            df.unpersist()

    def _keep(self, df: DataFrame) -> DataFrame:
        """``df`` cached, as several results read it."""
        self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def _described(self, stats: DataFrame) -> DataFrame:
        """``stats`` with the name and kind of the column at ``pos``, as literal lookups."""
        names, kinds = (F.array(*[F.lit(v) for v in values]) for values in (self.columns, [self.kinds[c] for c in self.columns]))
        return stats.withColumn("column_name", F.element_at(names, F.col("pos") + 1)).withColumn("kind", F.element_at(kinds, F.col("pos") + 1))

    def _cells(self, with_order: bool = False) -> DataFrame:
        """One row per (row, column): group keys, position, text and number."""
        cells = []
        for pos, c in enumerate(self.columns):
            kind = self.kinds[c]
            col = ref(c)
            if kind == "numeric":
                num = col.cast("double")
                txt, num = F.lit(None).cast("string"), F.when(~F.isnan(num), num)
            else:
                txt, num = col.cast("string"), F.lit(None).cast("double")
            # Whole numbers beyond 2**53 differ although their doubles are equal.
            whole = (col if isinstance(self.df.schema[c].dataType, IntegralType) else F.lit(None)).cast("long")
            cells.append(F.struct(F.lit(pos).alias("pos"), txt.alias("txt"), num.alias("num"), whole.alias("whole")))
        keep = [*[ref(b) for b in self.by], *([ref(self.order).alias("__ord")] if with_order else [])]
        return self.df.select(*keep, F.inline(F.array(*cells)))

    # -- shared aggregates ----------------------------------------------------
    @cached_property
    def value_counts(self) -> DataFrame:
        """(group, pos, txt, num, whole, cnt): every distinct cell value and its count."""
        counts = self._cells().groupBy(*self.by, "pos", "txt", "num", "whole").agg(F.count(F.lit(1)).alias("cnt"))
        return self._keep(counts)

    @cached_property
    def column_stats(self) -> DataFrame:
        """One row per group and column with the counts behind every rule."""
        vc = self.value_counts
        null = F.col("txt").isNull() & F.col("num").isNull()
        kind = F.col("kind")
        agg = vc.groupBy(*self.by, "pos").agg(
            F.sum("cnt").alias("row_count"),
            F.sum(F.when(null, F.col("cnt")).otherwise(0)).alias("nulls"),
            F.count(F.when(~null, 1)).alias("distinct_values"),
            F.sum(F.when(F.col("num").isNotNull() | is_number(F.col("txt")), F.col("cnt")).otherwise(0)).alias("numeric"),
            F.sum(F.when(is_padded(F.col("txt")), F.col("cnt")).otherwise(0)).alias("padded"),
            F.bool_or(F.col("num").isNotNull() | F.coalesce(has_digit(F.col("txt")), F.lit(False))).alias("has_digit"),
            F.count_distinct(F.lower(F.col("txt"))).alias("distinct_lower"),
        )
        return self._keep(self._described(agg).select(
            *self.by, "pos", "column_name", "kind",
            "row_count", "nulls", "distinct_values",
            F.when(kind == "text", F.col("numeric")).when(kind == "numeric", F.col("row_count") - F.col("nulls")).otherwise(0).alias("numeric"),
            F.when(kind == "text", F.col("padded")).otherwise(0).cast("long").alias("padded"),
            F.coalesce(F.col("has_digit"), F.lit(False)).alias("has_digit"),
            F.when(kind == "text", F.col("distinct_lower")).alias("distinct_lower"),
        ))

    @cached_property
    def duplicates(self) -> DataFrame:
        """(group, duplicate_rows, total_rows): surplus copies per group."""
        counts = self.df.groupBy(*self.by, *[ref(c) for c in self.columns]).agg(F.count(F.lit(1)).alias("__n"))
        aggs = [F.sum(F.col("__n") - 1).alias("duplicate_rows"), F.sum("__n").alias("total_rows")]
        return self._keep(counts.groupBy(*self.by).agg(*aggs) if self.by else counts.agg(*aggs))

    @cached_property
    def id_like(self) -> DataFrame:
        """(group, pos, column_name, ratio, id_like) for numeric columns."""
        st = self.column_stats.where(F.col("kind") == "numeric")
        nonnull = F.col("row_count") - F.col("nulls")
        ratio = F.when(nonnull > 0, F.col("distinct_values") / nonnull).otherwise(0.0)
        return st.select(*self.by, "pos", "column_name", ratio.alias("ratio"), (ratio > self.id_ratio).alias("id_like"))

    @cached_property
    def fences(self) -> DataFrame:
        """(group, pos, n, q1, q3, lower, upper) for numeric columns, exact quartiles."""
        vc = self.value_counts.where(F.col("num").isNotNull())
        q = quantiles_from_counts(vc, [0.25, 0.75], ["q1", "q3"], by=[*self.by, "pos"], value="num", weight="cnt",
                                  sliced=not self.whole_groups)
        iqr = F.col("q3") - F.col("q1")
        return q.select(*self.by, "pos", "n", "q1", "q3",
                        (F.col("q1") - self.iqr_k * iqr).alias("lower"),
                        (F.col("q3") + self.iqr_k * iqr).alias("upper"))

    @cached_property
    def outliers(self) -> DataFrame:
        """(group, pos, column_name, affected, lower, upper) for checked columns."""
        checked = self.id_like.where(~F.col("id_like")).select(*self.by, "pos", "column_name")
        f = self.fences.where(F.col("q3") > F.col("q1")).join(checked, [*self.by, "pos"])
        vc = self.value_counts.where(F.col("num").isNotNull()).join(f.select(*self.by, "pos", "lower", "upper"), [*self.by, "pos"])
        out = vc.groupBy(*self.by, "pos").agg(
            F.sum(F.when((F.col("num") < F.col("lower")) | (F.col("num") > F.col("upper")), F.col("cnt")).otherwise(0)).alias("affected"))
        return self._keep(out.join(f.select(*self.by, "pos", "column_name", "lower", "upper"), [*self.by, "pos"]))

    def date_like(self) -> DataFrame:
        """(group, pos, column_name, date_like) for text columns.

        Judged on the first ``date_sample`` non-null values by the order
        column: date-like when at least ``date_share`` of them read under one
        single format.
        """
        if not self.order:
            raise ValueError("date detection needs an order column")
        cells = self._cells(with_order=True).where(F.col("txt").isNotNull())
        head = first_rows(cells, self.date_sample, [*self.by, "pos"], ["__ord"], "__rank")
        fits = [F.count_if(date_fits(F.col("txt"), f)).alias(f"__f{i}") for i, f in enumerate(DETECT_DATE_FORMATS)]
        agg = head.groupBy(*self.by, "pos").agg(F.count(F.lit(1)).alias("__k"), *fits)
        best = F.greatest(*[F.col(f"__f{i}") for i in range(len(DETECT_DATE_FORMATS))])
        judged = agg.select(*self.by, "pos", (best >= F.col("__k") * self.date_share - 1e-9).alias("date_like"))
        cols = self.column_stats.where(F.col("kind") == "text").select(*self.by, "pos", "column_name")
        return cols.join(judged, [*self.by, "pos"], "left").select(
            *self.by, "pos", "column_name", F.coalesce(F.col("date_like"), F.lit(False)).alias("date_like"))

    # -- the issue list -------------------------------------------------------
    @cached_property
    def issues(self) -> DataFrame:
        """Every issue, numbered per group in report order (``seq`` from 1).

        Columns: group keys, seq, column_name, issue, affected, lower, upper,
        plus ``pos`` and ``kind`` of the column (null for whole-table issues).
        """
        st = self.column_stats
        nul = F.lit(None).cast("double")
        pct = F.col("nulls") / F.col("row_count") * 100
        nonnull = F.col("row_count") - F.col("nulls")
        per_col = st.select(
            *self.by, "pos", "column_name", "kind",
            F.array(
                F.struct(F.lit(1).alias("o"), F.when(pct >= self.nearly_empty_pct, "nearly_empty").otherwise("missing_values").alias("issue"),
                         F.col("nulls").alias("affected"), (F.col("nulls") > 0).alias("hit")),
                F.struct(F.lit(2).alias("o"), F.lit("numbers_stored_as_text").alias("issue"),
                         (nonnull - F.col("numeric")).alias("affected"),
                         ((F.col("kind") == "text") & (F.col("numeric") > 0) & (F.col("numeric") >= nonnull * self.numeric_share)).alias("hit")),
                F.struct(F.lit(3).alias("o"), F.lit("whitespace").alias("issue"), F.col("padded").alias("affected"),
                         ((F.col("kind") == "text") & (F.col("padded") > 0)).alias("hit")),
                F.struct(F.lit(4).alias("o"), F.lit("mixed_case").alias("issue"), F.lit(None).cast("long").alias("affected"),
                         ((F.col("kind") == "text") & ~F.col("has_digit") & (F.col("distinct_lower") < F.col("distinct_values"))).alias("hit")),
            ).alias("__i"),
        ).select(*self.by, "pos", "column_name", "kind", F.inline("__i")).where("hit")
        per_col = per_col.select(*self.by, "pos", "column_name", "kind", "o", "issue", "affected",
                                 nul.alias("lower"), nul.alias("upper"))
        outl = self.outliers.where(F.col("affected") > 0).select(
            *self.by, "pos", "column_name", F.lit("numeric").alias("kind"), F.lit(5).alias("o"),
            F.lit("outliers").alias("issue"), "affected", "lower", "upper")
        dups = self.duplicates.where(F.col("duplicate_rows") > 0).select(
            *self.by, F.lit(-1).alias("pos"), F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("kind"), F.lit(0).alias("o"), F.lit("duplicate_rows").alias("issue"),
            F.col("duplicate_rows").alias("affected"), nul.alias("lower"), nul.alias("upper"))
        allx = dups.unionByName(per_col).unionByName(outl)
        w = Window.partitionBy(*self.by).orderBy("pos", "o") if self.by else Window.orderBy("pos", "o")
        seq = F.row_number().over(w).cast("int").alias("seq")
        return allx.select(*self.by, seq, "column_name", "issue", F.col("affected").cast("long").alias("affected"),
                           "lower", "upper", F.when(F.col("pos") >= 0, F.col("pos")).alias("pos"), "kind")


class JointProfile:
    """The results of several profiles that each cover other groups, as one."""

    def __init__(self, parts: Sequence[TableProfile]):
        self.parts = list(parts)

    def _joint(self, result: Callable[[TableProfile], DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(result, self.parts))

    @cached_property
    def column_stats(self) -> DataFrame:
        return self._joint(lambda p: p.column_stats)

    @cached_property
    def duplicates(self) -> DataFrame:
        return self._joint(lambda p: p.duplicates)

    @cached_property
    def id_like(self) -> DataFrame:
        return self._joint(lambda p: p.id_like)

    @cached_property
    def outliers(self) -> DataFrame:
        return self._joint(lambda p: p.outliers)

    def date_like(self) -> DataFrame:
        return self._joint(lambda p: p.date_like())

    @cached_property
    def issues(self) -> DataFrame:
        return self._joint(lambda p: p.issues)


class CellProfile(TableProfile):
    """The profile of tables that each have columns of their own.

    ``rows``: the ``by`` columns, ``order`` and ``cells``, the row's values as text.
    ``columns``: the ``by`` columns, ``pos`` (from 0), ``column_name`` and ``kind``:
    text, numeric or boolean. Booleans are checked for missing values only.
    """

    def __init__(self, rows: DataFrame, columns: DataFrame, by: Sequence[str], order: str, **thresholds):
        super().__init__(rows, ["cells"], by=by, order=order, kinds={"cells": "text"}, **thresholds)
        self.tables = columns

    def _described(self, stats: DataFrame) -> DataFrame:
        return stats.join(self.tables, [*self.by, "pos"])

    def _cells(self, with_order: bool = False) -> DataFrame:
        keep = [*self.by, *([F.col(self.order).alias("__ord")] if with_order else [])]
        cells = self.df.select(*keep, F.posexplode("cells").alias("pos", "value"))
        cells = cells.join(self.tables.select(*self.by, "pos", "kind"), [*self.by, "pos"])
        number = F.col("kind") == "numeric"
        return cells.select(*[c for c in cells.columns if c not in ("value", "kind")], F.when(~number, F.col("value")).alias("txt"),
                            F.when(number, F.col("value").try_cast("double")).alias("num"),
                            F.when(number, F.col("value").try_cast("long")).alias("whole"))
