"""Jobs over raw CSV uploads: shape report, cell table and column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.session import source_key, work_path
from scrubjay.sources.csv_text import column_types, csv_cells, csv_records, header_names, shape_report
from scrubjay.sources.tables import read_table

#: Lines of one upload that a task writes together; longer uploads are spread over several tasks.
SLICE_LINES = 50_000


def parsed_uploads(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Records, column names and shape report of every raw CSV upload."""
    records = csv_records(read_table(spark, folder, "csv_uploads")).persist()
    names = header_names(records)
    report = shape_report(records, names)
    return records, names, report


def csv_upload_shape_report(spark: SparkSession, folder: str) -> DataFrame:
    """Header, line counts and load verdict per upload; rejected ones quarantined."""
    _, _, report = parsed_uploads(spark, folder)
    report.where(F.col("status") == "rejected").write.mode("overwrite").parquet(work_path(spark, source_key(folder), "quarantine", "csv_uploads"))
    return report


def load_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Every loadable upload parsed into cells, written as one table per upload."""
    records, names, report = parsed_uploads(spark, folder)
    report.where(F.col("status") == "rejected").select("upload_id").write.mode("overwrite").parquet(
        work_path(spark, source_key(folder), "quarantine", "csv_uploads"))
    cells = csv_cells(records, names, report)
    path = work_path(spark, source_key(folder), "uploads", "cells")
    (cells.repartition("upload_id", F.floor(F.col("row_no") / SLICE_LINES)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("upload_id").parquet(path))
    column_types(cells).write.mode("overwrite").parquet(work_path(spark, source_key(folder), "uploads", "column_types"))
    stored = spark.read.schema("row_no long, column_no int, column_name string, value string, upload_id long").parquet(path)
    return stored.select("upload_id", "row_no", "column_no", "column_name", "value")


def csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of every column of every loadable upload."""
    records, names, report = parsed_uploads(spark, folder)
    return column_types(csv_cells(records, names, report))
