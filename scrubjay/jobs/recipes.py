"""Jobs over recipes and approvals: audit status, validity, approval sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.plans.steps import step_problem, step_status
from scrubjay.session import source_key, work_path
from scrubjay.sources.tables import SPECS, read_table


def recipe_execution_log(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every recipe step when its dataset's approved steps run, also written as the audit log table."""
    steps = read_table(spark, folder, "recipe_steps")
    approvals = read_table(spark, folder, "approvals")
    path = work_path(spark, source_key(folder), "audit_log")
    log = step_status(steps, approvals).select("dataset_id", "step_no", "op", "column_name", "status")
    log.write.mode("overwrite").parquet(path)
    return spark.read.schema(log.schema).parquet(path)


def approved_step_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset with a recipe: its approved step positions, as the runner sees them."""
    steps = read_table(spark, folder, "recipe_steps").select("dataset_id", "step_no").distinct()
    approvals = read_table(spark, folder, "approvals").select("dataset_id", "step_no", "approved_at")
    marked = approvals.join(steps.withColumn("__valid", F.lit(True)), ["dataset_id", "step_no"], "left")
    per = marked.groupBy("dataset_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("__valid"), F.col("step_no")))).alias("approved"),
        F.count_if(F.col("__valid").isNull()).alias("ignored"),
        F.min(F.when(F.col("__valid"), F.col("approved_at"))).alias("first_approved_at"),
    )
    ds = steps.select("dataset_id").distinct()
    out = ds.join(per, "dataset_id", "left")
    return out.select("dataset_id",
                      F.coalesce("approved", F.array().cast("array<int>")).alias("approved"),
                      F.coalesce("ignored", F.lit(0)).cast("long").alias("ignored"),
                      "first_approved_at")


def recipe_op_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per tool name: recipe steps, datasets, approved steps and failing steps."""
    steps = read_table(spark, folder, "recipe_steps")
    approvals = read_table(spark, folder, "approvals")
    st = step_status(steps, approvals)
    return st.groupBy("op").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_distinct("dataset_id").alias("datasets"),
        F.count_if(F.col("status") != "skipped").alias("approved"),
        F.count_if(F.col("status") == "error").alias("errors"),
    )


def step_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Every recipe step that would fail or target a column its dataset lacks."""
    steps = read_table(spark, folder, "recipe_steps")
    kinds = read_table(spark, folder, "datasets").select("dataset_id", "kind")
    cols = F.when(F.col("kind") == "staff", F.array(*[F.lit(c) for c in SPECS["staff"].columns])).when(
        F.col("kind") == "customer", F.array(*[F.lit(c) for c in SPECS["customer"].columns]))
    s = steps.join(kinds, "dataset_id", "left")
    problem = step_problem(F.col("op"), F.col("column_name"), F.col("params"), F.coalesce(cols, F.array().cast("array<string>")))
    return s.select("dataset_id", "step_no", "op", problem.alias("problem")).where(F.col("problem").isNotNull())


def recipe_step_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid recipe steps; the quarantine table is returned."""
    path = work_path(spark, source_key(folder), "quarantine", "recipe_steps")
    step_problems(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: distinct approved steps and datasets, first and last approval."""
    steps = read_table(spark, folder, "recipe_steps").select("dataset_id", "step_no").distinct()
    approvals = read_table(spark, folder, "approvals")
    valid = approvals.join(steps, ["dataset_id", "step_no"], "left_semi")
    return valid.groupBy("reviewer").agg(
        F.count_distinct(F.struct("dataset_id", "step_no")).alias("steps"),
        F.count_distinct("dataset_id").alias("datasets"),
        F.min("approved_at").alias("first_at"),
        F.max("approved_at").alias("last_at"),
    )


# DuckDB statement stating what one of these jobs returns.

REVIEWER_ACTIVITY_SQL = """
WITH a AS (SELECT a.* FROM approvals a SEMI JOIN (SELECT DISTINCT dataset_id, step_no FROM recipe_steps) s
           ON a.dataset_id = s.dataset_id AND a.step_no = s.step_no)
SELECT reviewer, CAST(count(DISTINCT (dataset_id, step_no)) AS BIGINT) AS steps,
       CAST(count(DISTINCT dataset_id) AS BIGINT) AS datasets, min(approved_at) AS first_at, max(approved_at) AS last_at
FROM a GROUP BY reviewer
"""
