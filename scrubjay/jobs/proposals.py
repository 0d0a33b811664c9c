"""Recipe proposals from a language model, validated, with rules as fallback.

The model sees only metadata: column names, the row count and the issue
list of a dataset, never its rows.  ``propose`` is any function from prompt
text to reply text (a client for a hosted model); it runs on the executors,
one Arrow batch of datasets at a time.  A reply is accepted only when it is a
JSON object whose steps all name one of the seven tools; otherwise, or when
no model is configured, the rule planner's recipe is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.jobs.profiling import dataset_profile
from scrubjay.operators.cleaning import TOOLS
from scrubjay.plans.recommend import recommend_steps
from scrubjay.session import materialize
from scrubjay.sources.tables import CUSTOMER, STAFF

REPLY_SCHEMA = ("struct<plan_reasoning:string, steps:array<struct<op:string, column:string, "
                "params:map<string,string>, reason:string>>>")


def _ask(prompts: DataFrame, propose: Callable[[str], str] | None) -> DataFrame:
    if propose is None:
        return prompts.withColumn("reply", F.lit(None).cast("string"))

    def call(batches):
        for b in batches:
            b = b.copy()
            b["reply"] = [propose(p) for p in b["prompt"]]
            yield b

    return prompts.mapInPandas(call, "dataset_id long, prompt string, reply string")


def model_recipe_proposals(spark: SparkSession, folder: str, propose: Callable[[str], str] | None = None) -> DataFrame:
    """Per dataset: the model's validated recipe, or the rule planner's."""
    out = None
    for spec in (STAFF, CUSTOMER):
        prof = dataset_profile(spark, folder, spec)
        issues = prof.issues.groupBy("dataset_id").agg(
            F.sort_array(F.collect_list(F.struct("seq", "column_name", "issue", "affected"))).alias("issues"))
        rows = prof.duplicates.select("dataset_id", F.col("total_rows").alias("row_count"))
        prompt = F.to_json(F.struct(F.array(*[F.lit(c) for c in spec.columns]).alias("columns"), "row_count",
                                    F.coalesce("issues", F.array()).alias("issues")))
        prompts = rows.join(issues, "dataset_id", "left").select("dataset_id", prompt.alias("prompt"))
        replies = materialize(_ask(prompts, propose), "replies")  # asked once, read twice
        replies = replies.withColumn("parsed", F.from_json("reply", REPLY_SCHEMA))
        ok = F.col("parsed.steps").isNotNull() & F.forall("parsed.steps", lambda s: s["op"].isin(list(TOOLS)))
        model = replies.where(ok).select("dataset_id", F.posexplode("parsed.steps").alias("step_no", "s")).select(
            "dataset_id", F.col("step_no").cast("int").alias("step_no"), F.col("s.op").alias("op"),
            F.col("s.column").alias("column_name"), F.to_json(F.coalesce(F.col("s.params"), F.create_map())).alias("params"),
            F.lit("model").alias("source"))
        rules = recommend_steps(prof.issues, prof.date_like(), by=["dataset_id"])
        fallback = rules.join(replies.where(ok).select("dataset_id"), "dataset_id", "left_anti").withColumn("source", F.lit("rules"))
        part = model.unionByName(fallback).withColumn("kind", F.lit(spec.kind))
        out = part if out is None else out.unionByName(part)
    return out
