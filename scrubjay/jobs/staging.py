"""Staging and export jobs: idempotent ingest and per-dataset CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.operators.ordered import position_in_group
from scrubjay.session import source_key, work_path
from scrubjay.sources.staging import merge_lines, read_staged, stage_lines
from scrubjay.sources.tables import CUSTOMER, STAFF, TableSpec, read_table

STAFF_SCHEMA = ("line_id long, loaded_at timestamp_ntz, employee_id long, name string, department string, "
                "salary string, hire_date string, dataset_id long")
CUSTOMER_SCHEMA = ("line_id long, loaded_at timestamp_ntz, customer_id long, customer_name string, "
                   "product_code string, city string, department string, salary string, order_date string, "
                   "rating double, purchase_amount long, status string, notes string, dataset_id long")


def _ingest(spark: SparkSession, folder: str, spec: TableSpec, schema: str) -> DataFrame:
    path = work_path(spark, "staging", source_key(folder), spec.table)
    merge_lines(spark, read_table(spark, folder, spec.table), path, spec, schema)
    return read_staged(spark, path, spec, schema)


def ingest_staff_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all staff lines into the staff staging table and return it."""
    return _ingest(spark, folder, STAFF, STAFF_SCHEMA)


def ingest_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all customer lines into the customer staging table and return it."""
    return _ingest(spark, folder, CUSTOMER, CUSTOMER_SCHEMA)


def csv_field(c) -> F.Column:
    """One CSV field: null -> empty; quoted (quotes doubled) if it holds , \" CR or LF."""
    text = c.cast("string")
    needs = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def csv_lines(df: DataFrame, columns: list[str], by: str = "dataset_id", order: str = "line_id") -> DataFrame:
    """(group, line_no, line): a header line, then one CSV line per row in order."""
    body = position_in_group(df, [by], order, "pos").select(
        by, (F.col("pos") + 1).alias("line_no"), F.concat_ws(",", *[csv_field(F.col(c)) for c in columns]).alias("line"))
    header = df.select(by).distinct().select(by, F.lit(1).cast("long").alias("line_no"), F.lit(",".join(columns)).alias("line"))
    return header.unionByName(body)


def export_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write each staged staff dataset as one UTF-8 CSV file; return its lines."""
    staged = stage_lines(read_table(spark, folder, STAFF.table), STAFF)
    out = csv_lines(staged, list(STAFF.columns))
    path = work_path(spark, "export", source_key(folder), "staff_csv")
    (out.repartition("dataset_id").sortWithinPartitions("dataset_id", "line_no").select("dataset_id", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset_id").text(path))
    return out.select("dataset_id", F.col("line_no").cast("long").alias("line_no"), "line")
