"""The upload tables and the record columns of each kind of dataset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions.expressions import nan_to_null, null_tokens
from scrubjay.session import materialize


@dataclass(frozen=True)
class TableSpec:
    """Which rows table holds a kind of dataset, and its record columns."""

    kind: str
    table: str
    columns: tuple[str, ...]
    numeric: tuple[str, ...]
    key: str = "line_id"
    group: str = "dataset_id"

    @property
    def text(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.numeric)

    @property
    def floating(self) -> tuple[str, ...]:
        return ("rating",) if "rating" in self.columns else ()


STAFF = TableSpec(
    kind="staff",
    table="staff_rows",
    columns=("employee_id", "name", "department", "salary", "hire_date"),
    numeric=("employee_id",),
)

CUSTOMER = TableSpec(
    kind="customer",
    table="customer_rows",
    columns=(
        "customer_id", "customer_name", "product_code", "city", "department",
        "salary", "order_date", "rating", "purchase_amount", "status", "notes",
    ),
    numeric=("customer_id", "rating", "purchase_amount"),
)

#: Lines of a dataset that are kept together, by their line_id.
NEIGHBOURS = 100_000

SPECS = {"staff": STAFF, "customer": CUSTOMER}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lines(spark: SparkSession, folder: str, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """The raw lines of every dataset of one kind, each line_id once.

    Redelivered lines are identical copies, so ``distinct`` drops them without a
    sort.  With ``columns``, only dataset_id, line_id and these are read.

    Up to ``NEIGHBOURS`` lines that follow each other in a dataset share a
    partition, so that counts per dataset are nearly complete before a shuffle.
    """
    df = read_table(spark, folder, spec.table)
    return _spread_lines(df if columns is None else df.select(spec.group, spec.key, *columns), spec)


def _spread_lines(df: DataFrame, spec: TableSpec) -> DataFrame:
    near = df.withColumn("__near", F.floor(F.col(spec.key) / NEIGHBOURS)).repartition(spec.group, "__near")
    return near.distinct().drop("__near")


def lines_by_size(spark: SparkSession, folder: str, spec: TableSpec, columns: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """``lines`` in two parts: of small datasets, each whole in one partition, and of large ones.

    A dataset is large with more than ``NEIGHBOURS`` lines, so the stored list of
    large ones is short. Without any, the second part is None.
    """
    df = read_table(spark, folder, spec.table).select(spec.group, spec.key, *columns)
    large = materialize(df.groupBy(spec.group).count().where(F.col("count") > NEIGHBOURS).select(spec.group), "large-datasets")
    if large.isEmpty():
        return df.repartition(spec.group).distinct(), None
    small = df.join(large, spec.group, "left_anti").repartition(spec.group).distinct()
    return small, _spread_lines(df.join(large, spec.group, "left_semi"), spec)


def with_missing_as_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Missing-value tokens in text columns and NaN in floating columns -> null."""
    out = []
    for name in df.columns:
        if name in spec.text:
            out.append(null_tokens(name).alias(name))
        elif name in spec.floating:
            out.append(nan_to_null(name).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def with_nan_as_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NaN in floating columns -> null; everything else unchanged."""
    return df.select(*[nan_to_null(c).alias(c) if c in spec.floating else F.col(c) for c in df.columns])
