"""Exact quantiles on a skewed table against DuckDB, and plan-shape checks."""

from __future__ import annotations

import os
import random

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from scrubjay.jobs import profiling
from scrubjay.operators.ordered import in_slices
from scrubjay.operators.quantiles import approx_quantiles, exact_quantiles
from scrubjay.sources import tables
from scrubjay.sources.tables import STAFF, lines


def test_exact_quantiles_hot_group(spark):
    rng = random.Random(7)
    # One group holds most rows, others are tiny or empty; values repeat and include NaN.
    rows = [(0, float(rng.randint(0, 3000))) for _ in range(6000)]
    rows += [(g, float(rng.randint(0, 40))) for g in range(1, 30) for _ in range(rng.randint(1, 9))]
    rows += [(99, None), (0, float("nan")), (98, 5.0)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(8)
    got = {r.g: (r.n, r.q25, r.q50, r.q75) for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], by=["g"]).collect()}
    pdf = pd.DataFrame([(g, v) for g, v in rows if v is not None and v == v], columns=["g", "v"])
    want = duckdb.sql("SELECT g, count(*), quantile_cont(v, 0.25), quantile_cont(v, 0.5), quantile_cont(v, 0.75) "
                      "FROM pdf GROUP BY g").fetchall()
    assert got == {g: (n, a, b, c) for g, n, a, b, c in want}


def test_approx_quantile_rank_error(spark):
    vals = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = approx_quantiles(df, "v", [0.25, 0.5, 0.75], accuracy=1000).first()
    for p, q in zip([0.25, 0.5, 0.75], [r.q25, r.q50, r.q75]):
        assert abs((q + 1) - p * 10000) <= 0.01 * 10000 + 1


def test_profile_plan_is_jvm_only(spark, data_root):
    df = profiling.profile_datasets(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_one_group_is_spread_over_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        slices = in_slices(spark.range(4000).selectExpr("0 AS g", "id AS v"), ["g", "v"]).groupBy("__p").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(slices) == 8 and max(r["count"] for r in slices) < 1500


def test_profile_shuffles_do_not_grow_with_width(spark):
    from scrubjay.plans.profile import TableProfile

    def exchanges(ncols):
        cols = ", ".join(f"c{i} string" for i in range(ncols))
        df = spark.createDataFrame([tuple(f"v{j}" for _ in range(ncols)) for j in range(5)], cols)
        df = df.withColumn("n", df.c0.substr(2, 1).cast("long"))
        plan = TableProfile(df).issues._jdf.queryExecution().executedPlan().toString()
        return plan.count("Exchange")

    assert exchanges(2) == exchanges(12)


def _staff(spark, folder, rows):
    """A folder whose staff table holds ``rows`` of dataset, line and name."""
    df = spark.createDataFrame(rows, "dataset_id long, line_id long, name string")
    df.selectExpr("dataset_id", "line_id", "timestamp_ntz'2026-01-01' loaded_at", "line_id employee_id", "name", "'' department",
                  "cast(null as string) salary", "name hire_date").write.parquet(f"{folder}/staff_rows.parquet")
    return str(folder)


def test_lines_of_a_dataset_stay_together(spark, tmp_path):
    folder = _staff(spark, tmp_path, [(d, 1000 * d + i // 2, "x") for d in range(5) for i in range(80)])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        places = lines(spark, folder, STAFF).withColumn("place", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(places) == 5 * 40 and len({(r.dataset_id, r.place) for r in places}) == 5


def test_small_datasets_are_profiled_where_their_lines_lie(spark, tmp_path):
    folder = _staff(spark, tmp_path, [(d, 1000 * d + i // 2, f"name {i % 7}") for d in range(5) for i in range(80)])
    counts = profiling.dataset_profile(spark, folder, STAFF).parts[0].value_counts
    assert counts.count() == 5 * (40 + 7 + 1 + 1 + 7)
    # The text names the cached counts, how they are made, then the cached lines.
    made = counts._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[1]
    assert "HashAggregate" in made and "Exchange" not in made


def test_large_datasets_are_profiled_like_small_ones(spark, tmp_path, monkeypatch):
    rows = [(d, 1000 * d + i, "Ann" if i % 3 else " ann") for d, n in enumerate([150, 20, 90, 5]) for i in [*range(n), n - 1]]
    folder = _staff(spark, tmp_path, rows)

    def found():
        profile = profiling.dataset_profile(spark, folder, STAFF)
        figures = [profile.issues, profile.column_stats, profile.duplicates, profile.id_like, profile.outliers, profile.date_like()]
        return len(profile.parts), [sorted(map(repr, df.collect())) for df in figures]

    parts, small = found()
    assert parts == 1 and len(small[2]) == 4
    monkeypatch.setattr(tables, "NEIGHBOURS", 50)
    assert found() == (2, small)


def test_distinct_counts_use_sketches_that_grow_with_their_values(spark, tmp_path):
    folder = _staff(spark, tmp_path, [(1, i, str(i % 3000)) for i in range(9000)] + [(2, 10_000 + i, "") for i in range(3)])
    counts = profiling.approx_distinct_counts(spark, folder)
    assert "hll_sketch_agg" in counts._jdf.queryExecution().toString()
    found = {(r.dataset_id, r.column_name): (r.non_null, r.approx_distinct) for r in counts.collect()}
    assert found[1, "name"][0] == 9000 and abs(found[1, "name"][1] - 3000) <= 150
    assert found[2, "name"] == found[2, "department"] == (3, 1) and found[1, "salary"] == (0, 0)
