"""Before-and-after reports as DataFrames (any Spark sink can write them)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.operators.common import first_rows, ref
from scrubjay.plans.validate import missing_cells, surplus_rows

SPARK_TYPE_NAMES = {"long": "bigint", "integer": "int", "short": "smallint", "byte": "tinyint"}


def type_name(df: DataFrame, column: str) -> str:
    t = df.schema[column].dataType.typeName()
    return SPARK_TYPE_NAMES.get(t, t)


def side_metrics(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(group, rows, duplicate_rows, missing_cells) for one side."""
    dup = surplus_rows(df, columns, by)
    miss = missing_cells(df, columns, by).drop("rows")
    both = dup.join(miss, list(by), "left") if by else dup.crossJoin(miss)
    return both.select(*by, "rows", F.col("surplus").alias("duplicate_rows"), "missing_cells")


def compare_summary(raw: DataFrame, clean: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                    clean_columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, columns, duplicate rows and missing cells: raw, clean and change."""
    by = list(by)
    clean_columns = list(clean_columns or columns)
    r = side_metrics(raw, columns, by).select(*by, *[F.col(c).alias("r_" + c) for c in ("rows", "duplicate_rows", "missing_cells")])
    c = side_metrics(clean, clean_columns, by).select(*by, *[F.col(x).alias("c_" + x) for x in ("rows", "duplicate_rows", "missing_cells")])
    both = r.join(c, by, "left") if by else r.crossJoin(c)
    metric = lambda name, rv, cv: F.struct(F.lit(name).alias("metric"), rv.cast("long").alias("raw"), F.coalesce(cv, F.lit(0)).cast("long").alias("clean"))
    rows = both.select(*by, F.inline(F.array(
        metric("rows", F.col("r_rows"), F.col("c_rows")),
        metric("columns", F.lit(len(columns)), F.lit(len(clean_columns))),
        metric("duplicate_rows", F.col("r_duplicate_rows"), F.col("c_duplicate_rows")),
        metric("missing_cells", F.col("r_missing_cells"), F.col("c_missing_cells")),
    )))
    return rows.withColumn("change", F.col("clean") - F.col("raw"))


def column_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per column: type, missing count, missing % (0 with no rows), exact distinct count.

    Distinct counts come from one unpivot and a (group, column, value) count,
    so a single job serves every column and no distinct aggregate is expanded
    per column.
    """
    by = list(by)
    cells = F.array(*[F.struct(F.lit(i).alias("pos"), ref(c).cast("string").alias("v")) for i, c in enumerate(columns)])
    vc = df.select(*by, F.inline(cells)).groupBy(*by, "pos", "v").agg(F.count(F.lit(1)).alias("n"))
    agg = vc.groupBy(*by, "pos").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count("v").alias("distinct_values"),
    )
    names = F.array(*[F.lit(c) for c in columns])
    types = F.array(*[F.lit(type_name(df, c)) for c in columns])
    pct = F.when(F.col("rows") > 0, F.col("missing") / F.col("rows") * 100).otherwise(F.lit(0.0))
    return agg.select(*by, F.element_at(names, F.col("pos") + 1).alias("column_name"),
                      F.element_at(types, F.col("pos") + 1).alias("data_type"),
                      F.col("missing").cast("long").alias("missing"), pct.alias("missing_pct"),
                      F.col("distinct_values").cast("long").alias("distinct_values"))


def sample_rows(df: DataFrame, columns: Sequence[str], k: int = 100, by: Sequence[str] = (), order: str = "line_id") -> DataFrame:
    """First ``k`` rows per group by ``order``, values as text, nulls as empty text."""
    head = first_rows(df, k, list(by), [order], "position")
    return head.select(*by, F.col("position").cast("int").alias("position"), order,
                       *[F.coalesce(ref(c).cast("string"), F.lit("")).alias(c) for c in columns])
