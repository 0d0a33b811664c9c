"""Staging tables: one row per line, tokens as null, merged idempotently.

``merge_lines`` appends only lines whose ``line_id`` the staging table does
not hold yet, compared by (dataset_id, line_id), and the append is one atomic
Spark job: rerunning after a failure, or merging a batch twice, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from scrubjay.sources.tables import TableSpec, with_missing_as_null

#: Groups that a batch names one by one to look up what is stored of them.
LISTED_GROUPS = 1000

#: The setting for the most tasks that list the folders of a table.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def staged_columns(spec: TableSpec) -> list[str]:
    return ["dataset_id", "line_id", "loaded_at", *spec.columns]


def stage_lines(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw lines -> staging rows: each line_id once, tokens (and NaN) as null."""
    return with_missing_as_null(df.select(*staged_columns(spec)).distinct(), spec)


def read_staged(spark: SparkSession, path: str, spec: TableSpec, schema: str) -> DataFrame | None:
    """The staging table at ``path`` in staging column order, or None if absent.

    Spark would list every dataset's folder in a task of its own; a few tasks
    per core list many folders each.
    """
    tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None
    finally:
        spark.conf.set(LISTING_TASKS, tasks)
    return df.select(*staged_columns(spec))


def only_groups(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The stored rows whose ``key`` may occur in ``batch``; others are not read if ``key`` partitions the table.

    A batch of up to ``LISTED_GROUPS`` groups names them, a larger one gives
    their range. No row of a group in the batch is left out.
    """
    groups = [r[0] for r in batch.select(key).distinct().limit(LISTED_GROUPS + 1).collect()]
    if len(groups) <= LISTED_GROUPS:
        return stored.where(F.col(key).isin(groups))
    return stored.where(F.col(key).between(*batch.agg(F.min(key), F.max(key)).first()))


def merge_lines(spark: SparkSession, batch: DataFrame, path: str, spec: TableSpec, schema: str) -> None:
    """Append the batch's new lines to the staging table, partitioned by dataset."""
    rows = stage_lines(batch, spec)
    existing = read_staged(spark, path, spec, schema)
    if existing is not None:
        held = only_groups(existing, batch, "dataset_id").select("dataset_id", "line_id")
        rows = rows.join(held, ["dataset_id", "line_id"], "left_anti")
    # Rebalance lets adaptive execution split a huge dataset over several
    # writers and merge small ones, instead of one task per dataset.
    (rows.hint("rebalance", "dataset_id").write.mode("append").partitionBy("dataset_id").parquet(path))
