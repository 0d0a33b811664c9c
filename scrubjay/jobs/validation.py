"""Validation and before-and-after report jobs over the staged datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.operators import cleaning
from scrubjay.plans import report
from scrubjay.plans.validate import loss_status, missing_cells, surplus_rows, validate_table
from scrubjay.sources.tables import CUSTOMER, STAFF, lines, with_nan_as_null

BY = ["dataset_id"]


def _raw_and_deduplicated(spark: SparkSession, folder: str):
    raw = lines(spark, folder, STAFF, STAFF.columns)
    clean = cleaning.drop_duplicates(raw, list(STAFF.columns), by=BY, order="line_id")
    return raw, clean


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw staff dataset: fail when any duplicate line remains."""
    s = surplus_rows(lines(spark, folder, STAFF, STAFF.columns), STAFF.columns, BY)
    return s.select("dataset_id", F.when(F.col("surplus") > 0, "fail").otherwise("pass").alias("status"), "surplus")


def check_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw customer dataset: warn when any record cell is null (or NaN)."""
    df = with_nan_as_null(lines(spark, folder, CUSTOMER), CUSTOMER)
    m = missing_cells(df, CUSTOMER.columns, BY)
    return m.select("dataset_id", F.when(F.col("missing_cells") > 0, "warn").otherwise("pass").alias("status"), "missing_cells")


def check_row_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Row loss per customer dataset after removing purchase-amount outliers."""
    raw = lines(spark, folder, CUSTOMER, ["purchase_amount"])
    kept = cleaning.remove_outliers(raw, "purchase_amount", by=BY)
    r = raw.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    k = kept.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("clean_rows"))
    both = r.join(k, "dataset_id", "left").fillna(0, ["clean_rows"])
    pct, status = loss_status(F.col("raw_rows"), F.col("clean_rows"))
    return both.select("dataset_id", "raw_rows", "clean_rows", pct.alias("loss_pct"), status.alias("status"))


def validate_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The three checks and the verdict for each staff dataset after dedupe."""
    raw, clean = _raw_and_deduplicated(spark, folder)
    return validate_table(raw, clean, STAFF.columns, BY)


def compare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, duplicates and missing cells, raw against deduplicated."""
    raw, clean = _raw_and_deduplicated(spark, folder)
    return report.compare_summary(raw, clean, STAFF.columns, BY)


def compare_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per column statistics of each staff dataset, raw and deduplicated."""
    raw, clean = _raw_and_deduplicated(spark, folder)
    r = report.column_stats(raw, STAFF.columns, BY).withColumn("side", F.lit("raw"))
    c = report.column_stats(clean, STAFF.columns, BY).withColumn("side", F.lit("clean"))
    return r.unionByName(c).select("dataset_id", "side", "column_name", "data_type", "missing", "missing_pct", "distinct_values")


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First 100 lines per staff dataset in file order, as text."""
    df = lines(spark, folder, STAFF)
    return report.sample_rows(df, STAFF.columns, 100, BY, "line_id")


# DuckDB statements stating what some of these jobs return.

CHECK_DUPLICATES_SQL = """
WITH l AS (SELECT DISTINCT * FROM staff_rows),
g AS (SELECT dataset_id, count(*) AS n FROM l GROUP BY dataset_id, employee_id, name, department, salary, hire_date)
SELECT dataset_id, CASE WHEN sum(n - 1) > 0 THEN 'fail' ELSE 'pass' END AS status, CAST(sum(n - 1) AS BIGINT) AS surplus
FROM g GROUP BY dataset_id
"""

CHECK_MISSING_SQL = """
WITH l AS (SELECT DISTINCT * FROM customer_rows)
SELECT dataset_id,
       CASE WHEN sum(x) > 0 THEN 'warn' ELSE 'pass' END AS status, CAST(sum(x) AS BIGINT) AS missing_cells
FROM (SELECT dataset_id,
        (customer_id IS NULL)::INT + (customer_name IS NULL)::INT + (product_code IS NULL)::INT + (city IS NULL)::INT
        + (department IS NULL)::INT + (salary IS NULL)::INT + (order_date IS NULL)::INT
        + (rating IS NULL OR isnan(rating))::INT + (purchase_amount IS NULL)::INT + (status IS NULL)::INT
        + (notes IS NULL)::INT AS x
      FROM l)
GROUP BY dataset_id
"""

CHECK_ROW_LOSS_SQL = """
WITH l AS (SELECT DISTINCT dataset_id, line_id, purchase_amount FROM customer_rows),
q AS (SELECT dataset_id, quantile_cont(purchase_amount, 0.25) AS q1, quantile_cont(purchase_amount, 0.75) AS q3
      FROM l GROUP BY dataset_id),
k AS (SELECT l.dataset_id, count(*) AS raw_rows,
             count_if(l.purchase_amount IS NULL OR q.q1 IS NULL OR q.q3 = q.q1
                      OR l.purchase_amount BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS clean_rows
      FROM l LEFT JOIN q USING (dataset_id) GROUP BY l.dataset_id)
SELECT dataset_id, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(clean_rows AS BIGINT) AS clean_rows,
       (raw_rows - clean_rows) / raw_rows * 100 AS loss_pct,
       CASE WHEN (raw_rows - clean_rows) / raw_rows * 100 > 30 THEN 'warn'
            WHEN raw_rows < clean_rows THEN 'fail' ELSE 'pass' END AS status
FROM k
"""

SAMPLE_ROWS_SQL = """
WITH l AS (SELECT DISTINCT * FROM staff_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY line_id) AS position FROM l)
SELECT dataset_id, CAST(position AS INTEGER) AS position, line_id,
       coalesce(CAST(employee_id AS VARCHAR), '') AS employee_id, coalesce(name, '') AS name,
       coalesce(department, '') AS department, coalesce(salary, '') AS salary, coalesce(hire_date, '') AS hire_date
FROM r WHERE position <= 100
"""
