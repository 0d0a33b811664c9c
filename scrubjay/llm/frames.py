"""Column and numbering helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are numbered by one sort at most; larger groups are cut into slices.
SLICE_ROWS = 1000


def pick(df: DataFrame, **named: str) -> DataFrame:
    """Columns of ``df`` by exact name, under new names: ``pick(df, id="doc_id")``.

    Other columns never interfere, even those whose names hold dots or differ
    from a picked one in letter case only.
    """
    slots = [f"slot{i}" for i in range(len(df.columns))]
    where = {name: slots[df.columns.index(source)] for name, source in named.items()}
    return df.toDF(*slots).select(*[F.col(slot).alias(name) for name, slot in where.items()])


def with_picked(df: DataFrame, **named: str) -> DataFrame:
    """``pick`` that also keeps each whole row, as the struct column ``row``."""
    slots = [f"slot{i}" for i in range(len(df.columns))]
    flat = df.toDF(*slots)
    picked = [F.col(slots[df.columns.index(source)]).alias(name) for name, source in named.items()]
    return flat.select(F.struct(*slots).alias("row"), *picked)


def unpack(df: DataFrame, names: list[str], **replaced) -> DataFrame:
    """The rows kept by ``with_picked`` under their old column names, some of them replaced."""
    values = [replaced.get(name, F.col(f"row.slot{i}")) for i, name in enumerate(names)]
    return df.select(*[v.alias(f"slot{i}") for i, v in enumerate(values)]).toDF(*names)


def number_in_group(df: DataFrame, group: str, sizes: dict[int, int], order: list[str]) -> DataFrame:
    """Add ``rank``: the 0-based place of each row in its group, in any fixed order.

    ``sizes`` maps each group to its row count; the groups are few by
    construction (piece lengths, ring arcs). A large group is cut into slices
    of about ``SLICE_ROWS`` rows by a hash of ``order``, each slice is numbered
    alone and a small table adds the sizes of the earlier slices, so no task
    sorts a whole group.
    """
    spark = df.sparkSession
    cuts = [(int(g), -(-n // SLICE_ROWS)) for g, n in sizes.items()]
    cuts = F.broadcast(spark.createDataFrame(cuts, f"`{group}` long, cuts long"))
    sliced = df.join(cuts, group).withColumn("slice", F.pmod(F.xxhash64(*order), F.col("cuts"))).drop("cuts")
    earlier = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(group, "slice").count()
    starts = starts.select(group, "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(group, "slice").orderBy(*order)
    ranked = sliced.withColumn("inside", F.row_number().over(inside) - 1).join(starts, [group, "slice"])
    return ranked.withColumn("rank", F.col("before") + F.col("inside")).drop("slice", "before", "inside")
