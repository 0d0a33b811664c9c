"""Jobs that clean raw CSV uploads end to end and report on what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.jobs.staging import csv_field
from scrubjay.jobs.uploads import SLICE_LINES, parsed_uploads
from scrubjay.operators.common import first_rows
from scrubjay.plans.apply import step_log
from scrubjay.plans.explain import step_reason
from scrubjay.plans.uploads import (
    CleanedUploads, changed_cells, clean_uploads, combine_tables, compare_tables, repeated_lines, typed_cells, upload_tables,
)
from scrubjay.session import materialize, source_key, work_path
from scrubjay.sources.tables import read_table

SAMPLE_LINES = 100


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Lines and columns of every loadable upload; files with an over-long line go to quarantine."""
    records, names, report = parsed_uploads(spark, folder)
    report.where(F.col("status") == "rejected").select("upload_id").write.mode("overwrite").parquet(
        work_path(spark, source_key(folder), "quarantine", "csv_uploads"))
    tables = upload_tables(records, names, report)
    records.unpersist()
    return tables


def _clean(spark: SparkSession, folder: str) -> CleanedUploads:
    return clean_uploads(*_tables(spark, folder))


def _write_tables(lines: DataFrame, path: str) -> None:
    """One typed table per upload."""
    cells = typed_cells(lines).withColumnRenamed("dataset_id", "upload_id").withColumnRenamed("line_id", "row_no")
    (cells.repartition("upload_id", F.floor(F.col("row_no") / SLICE_LINES)).write.mode("overwrite")
     .partitionBy("upload_id").parquet(path))


def _write_files(cleaned: CleanedUploads, kept: DataFrame, path: str) -> None:
    """One CSV file per upload, with a header and no index."""
    def line(values: str):
        return F.array_join(F.transform(values, csv_field), ",")

    left = cleaned.tags().where(F.col("tag") != "dropped").groupBy("dataset_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "column_name"))).alias("c"))
    header = left.select("dataset_id", F.lit(0).cast("long").alias("line_id"), F.col("c.column_name").alias("values"))
    lines = header.unionByName(kept.where(F.size("cells") > 0).select("dataset_id", "line_id", F.col("cells").alias("values")))
    (lines.select(F.col("dataset_id").alias("upload_id"), "line_id", line("values").alias("line")).repartition("upload_id")
     .sortWithinPartitions("upload_id", "line_id").select("upload_id", "line").write.mode("overwrite").partitionBy("upload_id").text(path))


def clean_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every CSV upload and return the values that are left, each in the column of its type.

    Also writes a typed table and a CSV file per upload, the log of every step
    and the checks of the result.
    """
    base = work_path(spark, source_key(folder), "cleaned_uploads")
    cleaned = _clean(spark, folder)
    kept = materialize(cleaned.kept(), "cleaned-lines")
    _write_tables(kept, base + "/tables")
    _write_files(cleaned, kept, base + "/files")
    step_log(cleaned.run.steps).write.mode("overwrite").parquet(base + "/log")
    compare_tables(cleaned, kept).write.mode("overwrite").parquet(base + "/checks")
    columns = cleaned.columns.select("dataset_id", "column_name", (F.col("pos") + 1).cast("int").alias("column_no"))
    return typed_cells(kept).join(columns, ["dataset_id", "column_name"]).select(
        F.col("dataset_id").alias("upload_id"), F.col("line_id").alias("row_no"), "column_no", "column_name", "text_value", "number_value", "time_value")


def csv_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload before and after cleaning: sizes, checks, and why its recipe was chosen.

    Also writes statistics of the columns of both sides, the operations log and
    the first lines of both sides.
    """
    base = work_path(spark, source_key(folder), "cleaning_report")
    cleaned = _clean(spark, folder)
    kept = materialize(cleaned.kept(), "cleaned-lines")
    step = cleaned.steps.withColumn("reason", step_reason(F.col("op"), F.col("params"), F.col("column_name")))
    reasons = step.groupBy("dataset_id").agg(F.array_sort(F.collect_list(F.struct("step_no", "reason"))).alias("s"))
    reasons = reasons.select("dataset_id", F.array_join("s.reason", " ").alias("reasoning"))

    names = cleaned.columns.groupBy("dataset_id").agg(F.array_sort(F.collect_list(F.struct("pos", "column_name", "inferred_type"))).alias("c"))
    raw = cleaned.rows.join(names.select("dataset_id", F.col("c.column_name").alias("names"), F.col("c.inferred_type").alias("tags")), "dataset_id")
    stats = samples = None
    for side, lines in (("raw", raw), ("clean", kept)):
        cells = lines.select("dataset_id", F.inline(F.arrays_zip("names", "tags", "cells")))
        counts = cells.groupBy("dataset_id", "names", "tags", "cells").agg(F.count(F.lit(1)).alias("n")).groupBy(
            "dataset_id", F.lit(side).alias("side"), F.col("names").alias("column_name"), F.col("tags").alias("type")).agg(
            F.sum(F.when(F.col("cells").isNull(), F.col("n")).otherwise(0)).alias("missing"), F.sum("n").alias("n"), F.count("cells").alias("distinct_values"))
        counts = counts.withColumn("missing_pct", F.col("missing") / F.col("n") * 100).drop("n")
        texts = F.map_from_arrays("names", F.transform("cells", lambda v: F.coalesce(v, F.lit(""))))
        head = first_rows(lines, SAMPLE_LINES, ["dataset_id"], ["line_id"]).select("dataset_id", F.lit(side).alias("side"), "position", F.map_entries(texts).alias("line"))
        stats = counts if stats is None else stats.unionByName(counts)
        samples = head if samples is None else samples.unionByName(head)
    stats.write.mode("overwrite").parquet(base + "/columns")
    samples.write.mode("overwrite").parquet(base + "/samples")
    log = step_log(cleaned.run.steps).join(step.select("dataset_id", "step_no", "reason"), ["dataset_id", "step_no"])
    log.withColumn("message", F.coalesce("message", "reason")).write.mode("overwrite").parquet(base + "/log")

    out = compare_tables(cleaned, kept).join(reasons, "dataset_id", "left")
    out = out.withColumn("reasoning", F.coalesce("reasoning", F.lit("No issue was found, so nothing was changed.")))
    return out.select(
        F.col("dataset_id").alias("upload_id"), "raw_rows", "clean_rows", "raw_columns", "clean_columns", "raw_duplicates", "clean_duplicates",
        "raw_missing", "clean_missing", "loss_pct", "duplicates_status", "missing_status", "row_loss_status", "overall_pass", "reasoning")


def csv_execution_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every cleaning step did to its upload: rows removed, cells filled, emptied and replaced."""
    steps = _clean(spark, folder).run.steps
    messages = step_log(steps).select("dataset_id", "step_no", "message")
    return steps.join(messages, ["dataset_id", "step_no"]).select(
        F.col("dataset_id").alias("upload_id"), "step_no", "op", "column_name", "params", "rows_removed", "filled", "emptied", "replaced", "noop", "message")


def cleaning_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell that cleaning filled, replaced, emptied or removed, with the value it had."""
    return changed_cells(_clean(spark, folder)).select(
        F.col("dataset_id").alias("upload_id"), F.col("line_id").alias("row_no"), (F.col("pos") + 1).cast("int").alias("column_no"), "column_name", "change", "old_value")


def repair_cleaned_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cleaning made equal to an earlier one; the tables written here lack them."""
    base = work_path(spark, source_key(folder), "repaired_uploads")
    cleaned = _clean(spark, folder)
    kept = materialize(cleaned.kept(), "cleaned-lines")
    repeated = materialize(repeated_lines(kept), "repeated-lines")
    repaired = kept.join(repeated.select("dataset_id", "line_id"), ["dataset_id", "line_id"], "left_anti")
    _write_tables(repaired, base + "/tables")
    compare_tables(cleaned, repaired).write.mode("overwrite").parquet(base + "/checks")
    return repeated.select(F.col("dataset_id").alias("upload_id"), F.col("line_id").alias("row_no"), F.col("kept_line_id").alias("kept_row_no"))


def combine_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads with the same columns as one typed table; lines sent several times stay once."""
    received = read_table(spark, folder, "csv_uploads").select(F.col("upload_id").alias("dataset_id"), "received_at")
    lines, columns = combine_tables(*_tables(spark, folder), received)
    lines = materialize(lines, "combined-lines")
    base = work_path(spark, source_key(folder), "combined_uploads")
    types = columns.groupBy("table_id").agg(F.array_sort(F.collect_list(F.struct("pos", "column_name", "inferred_type"))).alias("c"))
    cells = lines.join(types, "table_id").select("table_id", F.col("dataset_id").alias("upload_id"), F.col("line_id").alias("row_no"), F.inline(F.zip_with(
        "c", "cells", lambda c, v: F.struct(
            c["column_name"].alias("column_name"), F.when(~c["inferred_type"].isin("integer", "float"), v).alias("text_value"),
            F.when(c["inferred_type"] == "integer", v.try_cast("long")).alias("integer_value"),
            F.when(c["inferred_type"] == "float", v.try_cast("double")).alias("float_value")))))
    cells.hint("rebalance", "table_id").write.mode("overwrite").partitionBy("table_id").parquet(base + "/tables")
    return lines.select("table_id", F.col("dataset_id").alias("upload_id"), F.col("line_id").alias("row_no"))
