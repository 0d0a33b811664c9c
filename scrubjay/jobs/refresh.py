"""Incremental profiling: keep a stored issue table current."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from scrubjay.jobs.profiling import ISSUE_COLUMNS
from scrubjay.plans.profile import TableProfile
from scrubjay.session import fresh_path, source_key, work_path
from scrubjay.sources.tables import CUSTOMER, STAFF, TableSpec, lines, with_nan_as_null

ISSUE_SCHEMA = "dataset_id long, seq int, column_name string, issue string, affected long, lower double, upper double"


def _read_state(spark: SparkSession, path: str) -> dict | None:
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException:
        return None
    return json.loads(rows[0][0]) if rows else None


def refresh_changed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The stored issues of all staff datasets, brought up to date."""
    return _refresh(spark, folder, STAFF, "issue_store")


def refresh_changed_customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The stored issues of all customer datasets, brought up to date."""
    return _refresh(spark, folder, CUSTOMER, "customer_issue_store")


def _refresh(spark: SparkSession, folder: str, spec: TableSpec, store: str) -> DataFrame:
    """Re-profile only datasets with lines that arrived since the last run.

    State (the current issue table and, per dataset, the number of lines
    profiled and the last time one was loaded) is named by one small JSON record written after the new tables; a
    run that stops before writing it is simply redone from the old state. A
    dataset with another number of lines has changed, whatever their times.
    """
    root = work_path(spark, source_key(folder), store)
    state = _read_state(spark, root + "/state")
    raw = lines(spark, folder, spec)
    seen = fresh_path(spark, "profiled-lines")
    arrived = lines(spark, folder, spec, ["loaded_at"]).groupBy("dataset_id")
    arrived.agg(F.count(F.lit(1)).alias("count"), F.max("loaded_at").alias("loaded_until")).write.parquet(seen)
    sizes = spark.read.parquet(seen)
    changed = sizes.select("dataset_id")
    if state is not None:
        changed = sizes.join(spark.read.parquet(state["lines"]), ["dataset_id", "count"], "left_anti").select("dataset_id")
        if changed.isEmpty():
            return spark.read.schema(ISSUE_SCHEMA).parquet(state["table"]).select(*ISSUE_COLUMNS)
    subset = with_nan_as_null(raw.join(changed, "dataset_id", "left_semi"), spec)
    kinds = {c: ("numeric" if c in spec.numeric else "text") for c in spec.columns}
    fresh = TableProfile(subset, list(spec.columns), by=["dataset_id"], order="line_id", kinds=kinds).issues.select(*ISSUE_COLUMNS)
    if state is not None:
        kept = spark.read.schema(ISSUE_SCHEMA).parquet(state["table"]).join(changed, "dataset_id", "left_anti")
        fresh = kept.unionByName(fresh)
    table = fresh_path(spark, "issues")
    fresh.write.parquet(table)
    record = json.dumps({"table": table, "lines": seen})
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("overwrite").text(root + "/state")
    return spark.read.schema(ISSUE_SCHEMA).parquet(table).select(*ISSUE_COLUMNS)
