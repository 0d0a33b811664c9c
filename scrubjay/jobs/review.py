"""Jobs for the people who approve recipes: what was found, what is proposed and what stays open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.jobs.profiling import dataset_profile
from scrubjay.plans.explain import issue_detail, issue_harm, missing_share, step_reason
from scrubjay.plans.recommend import plan_steps
from scrubjay.plans.steps import params_map, step_status, target_column
from scrubjay.sources.tables import CUSTOMER, STAFF, read_table

# The tool that treats each kind of issue in a column, besides removing the column.
TREATMENTS = {
    "whitespace": "strip_whitespace", "mixed_case": "standardize_text", "numbers_stored_as_text": "coerce_type",
    "outliers": "remove_outliers", "missing_values": "fill_missing",
}


def recipe_approval_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Every recommended step of every dataset with the issue behind it, in figures and words."""
    sheets = []
    for spec in (STAFF, CUSTOMER):
        profile = dataset_profile(spark, folder, spec)
        steps = plan_steps(profile.issues, profile.date_like(), ["dataset_id"])
        sizes = profile.column_stats.groupBy("dataset_id").agg(F.max("row_count").alias("lines"))
        sheets.append(steps.join(sizes, "dataset_id").select(F.lit(spec.kind).alias("kind"), "*"))
    sheet = sheets[0].unionByName(sheets[1])
    issue, affected = F.col("issue"), F.col("affected")
    sheet = sheet.withColumn("missing_pct", missing_share(issue, affected, F.col("lines")))
    return sheet.select(
        "kind", "dataset_id", "step_no", "op", "column_name", "params", F.col("seq").alias("issue_seq"), "issue", "affected", "missing_pct",
        issue_detail(issue, affected, F.col("missing_pct"), F.col("lower"), F.col("upper")).alias("detail"),
        issue_harm(issue).alias("why"), step_reason(F.col("op"), F.col("params"), F.col("column_name")).alias("reason"))


def untreated_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issues of every dataset that none of its approved steps treats."""
    steps = step_status(read_table(spark, folder, "recipe_steps"), read_table(spark, folder, "approvals")).where("status = 'applied'")
    target = target_column(F.col("op"), F.col("column_name"), params_map(F.col("params")))
    steps = steps.select("dataset_id", "op", F.coalesce(target, F.lit("")).alias("target")).distinct()
    issues = None
    for spec in (STAFF, CUSTOMER):
        found = dataset_profile(spark, folder, spec).issues.select(F.lit(spec.kind).alias("kind"), "dataset_id", "seq", "column_name", "issue", "affected")
        issues = found if issues is None else issues.unionByName(found)
    own = F.try_element_at(F.create_map(*[F.lit(x) for pair in TREATMENTS.items() for x in pair]), F.col("issue"))
    tools = F.when(F.col("issue") == "duplicate_rows", F.array(F.lit("drop_duplicates"))).otherwise(F.array(own, F.lit("drop_column")))
    treated = issues.withColumn("op", F.explode(tools)).withColumn("target", F.coalesce("column_name", F.lit("")))
    treated = treated.join(steps, ["dataset_id", "op", "target"], "left_semi").select("kind", "dataset_id", "seq")
    return issues.join(treated, ["kind", "dataset_id", "seq"], "left_anti")
