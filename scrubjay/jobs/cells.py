"""Per-line cleaning jobs: one cleaning tool applied to every line of a kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions.expressions import (
    PARSE_DATE_FORMATS, first_date_format, number_words, parse_date_by,
    parse_numeric, strip_ws, title_case,
)
from scrubjay.operators import cleaning
from scrubjay.operators.common import attach
from scrubjay.operators.ordered import position_in_group
from scrubjay.session import materialize
from scrubjay.sources.tables import CUSTOMER, STAFF, lines, with_nan_as_null


def strip_whitespace_names(spark: SparkSession, folder: str) -> DataFrame:
    """Staff names trimmed, inner whitespace runs collapsed to one space."""
    df = lines(spark, folder, STAFF, ["name"])
    return df.select("line_id", strip_ws("name").alias("name_clean"))


def lowercase_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Staff departments under the full Unicode lowercase mapping."""
    df = lines(spark, folder, STAFF, ["department"])
    return df.select("line_id", F.lower("department").alias("department_lower"))


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    """Staff names in title case; any non-cased character starts a new word."""
    df = lines(spark, folder, STAFF, ["name"])
    return df.select("line_id", title_case("name").alias("name_title"))


def parse_numeric_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Staff salary text read as numbers: digits first, then number words."""
    df = lines(spark, folder, STAFF, ["salary"])
    return df.select("line_id", parse_numeric("salary").alias("salary_value"))


def parse_number_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct salary text holding a letter, read as an English number."""
    staff = spark.read.parquet(f"{folder.rstrip('/')}/{STAFF.table}.parquet").select("salary")
    cust = spark.read.parquet(f"{folder.rstrip('/')}/{CUSTOMER.table}.parquet").select("salary")
    texts = staff.unionByName(cust).where(F.col("salary").rlike(r"\p{L}")).distinct()
    return texts.select(F.col("salary").alias("salary_text"), number_words("salary").alias("value"))


def parse_hire_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Staff hire dates parsed with one format guessed per dataset."""
    df = lines(spark, folder, STAFF, ["hire_date"])
    guess = first_date_format("hire_date", PARSE_DATE_FORMATS)
    fmts = (df.select("dataset_id", "line_id", guess.alias("fmt")).where(F.col("fmt").isNotNull())
            .groupBy("dataset_id").agg(F.min_by("fmt", "line_id").alias("fmt")))
    out = attach(df.select("dataset_id", "line_id", "hire_date"), fmts, ["dataset_id"])
    return out.select("dataset_id", "line_id", parse_date_by("hire_date", "fmt").alias("hire_ts"))


def fill_missing_hire_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Staff hire dates, those missing or unreadable filled with the median date of their dataset."""
    # Stored, as the median mentions the date many times and would read the text anew for each.
    dates = materialize(parse_hire_dates(spark, folder), "hire-dates").withColumn("hire_filled", F.col("hire_ts"))
    filled = cleaning.fill_missing(dates, "hire_filled", "median", by=["dataset_id"])
    return filled.select("dataset_id", "line_id", "hire_filled", (F.col("hire_ts").isNull() & F.col("hire_filled").isNotNull()).alias("filled"))


def department_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct department values per staff dataset (its categories)."""
    df = lines(spark, folder, STAFF, ["department"])
    cats = df.select("dataset_id", "department").where(F.col("department").isNotNull()).distinct()
    numbered = position_in_group(cats, ["dataset_id"], "department", "position")
    return numbered.select("dataset_id", F.col("position").cast("int").alias("position"), F.col("department").alias("category"))


def drop_notes_column(spark: SparkSession, folder: str) -> DataFrame:
    """Customer lines without their notes column (exact name match)."""
    return cleaning.drop_column(lines(spark, folder, CUSTOMER), "notes")


def fill_constant_department(spark: SparkSession, folder: str) -> DataFrame:
    """Missing staff departments replaced by the text ``unknown``."""
    df = lines(spark, folder, STAFF, ["department"])
    out = cleaning.fill_missing(df, "department", "constant", fill_value="unknown")
    return out.select("line_id", F.col("department").alias("department_filled"))


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per staff dataset, the first line (lowest line_id) of each set of equal lines."""
    df = lines(spark, folder, STAFF, STAFF.columns)
    kept = cleaning.drop_duplicates(df, list(STAFF.columns), by=["dataset_id"], order="line_id")
    return kept.select("dataset_id", "line_id")


def fill_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Missing or NaN customer ratings filled with their dataset's mean rating."""
    df = lines(spark, folder, CUSTOMER, ["rating"])
    out = cleaning.fill_missing(with_nan_as_null(df, CUSTOMER), "rating", "mean", by=["dataset_id"])
    return out.select("dataset_id", "line_id", F.col("rating").alias("rating_filled"))


def fill_median_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Missing purchase amounts filled with their dataset's exact median."""
    df = lines(spark, folder, CUSTOMER, ["purchase_amount"])
    out = cleaning.fill_missing(df, "purchase_amount", "median", by=["dataset_id"])
    return out.select("dataset_id", "line_id", F.col("purchase_amount").cast("double").alias("amount_filled"))


def fill_mode_department(spark: SparkSession, folder: str) -> DataFrame:
    """Missing staff departments filled with their dataset's most frequent one."""
    df = lines(spark, folder, STAFF, ["department"])
    out = cleaning.fill_missing(df, "department", "mode", by=["dataset_id"])
    return out.select("dataset_id", "line_id", F.col("department").alias("department_filled"))


def remove_purchase_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer lines inside their dataset's 1.5-IQR purchase-amount fences."""
    df = lines(spark, folder, CUSTOMER, ["purchase_amount"])
    return cleaning.remove_outliers(df, "purchase_amount", by=["dataset_id"]).select("dataset_id", "line_id")


def salary_coercion_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per staff dataset: salaries already null, and those coercion nulls."""
    df = lines(spark, folder, STAFF, ["salary"])
    value = parse_numeric("salary")
    return df.groupBy("dataset_id").agg(
        F.count_if(F.col("salary").isNull()).alias("nulls_before"),
        F.count_if(F.col("salary").isNotNull() & value.isNull()).alias("new_nulls"),
    )


# DuckDB statements stating what some of these jobs return, over the raw
# tables registered as views under their names.

FILL_CONSTANT_DEPARTMENT_SQL = """
SELECT DISTINCT line_id, coalesce(department, 'unknown') AS department_filled FROM staff_rows
"""

DROP_DUPLICATE_ROWS_SQL = """
WITH l AS (SELECT DISTINCT * FROM staff_rows)
SELECT dataset_id, min(line_id) AS line_id FROM l
GROUP BY dataset_id, employee_id, name, department, salary, hire_date
"""

FILL_MODE_DEPARTMENT_SQL = """
WITH l AS (SELECT DISTINCT * FROM staff_rows),
c AS (SELECT dataset_id, department, count(*) AS n FROM l WHERE department IS NOT NULL GROUP BY ALL),
m AS (SELECT dataset_id, arg_min(department, (-n, department)) AS fill FROM c GROUP BY dataset_id)
SELECT l.dataset_id, l.line_id, coalesce(l.department, m.fill) AS department_filled
FROM l LEFT JOIN m USING (dataset_id)
"""

FILL_MEAN_RATING_SQL = """
WITH l AS (SELECT DISTINCT dataset_id, line_id, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating FROM customer_rows),
m AS (SELECT dataset_id, avg(rating) AS fill FROM l GROUP BY dataset_id)
SELECT l.dataset_id, l.line_id, coalesce(l.rating, m.fill) AS rating_filled FROM l LEFT JOIN m USING (dataset_id)
"""

FILL_MEDIAN_PURCHASE_SQL = """
WITH l AS (SELECT DISTINCT dataset_id, line_id, purchase_amount FROM customer_rows),
m AS (SELECT dataset_id, quantile_cont(purchase_amount, 0.5) AS fill FROM l GROUP BY dataset_id)
SELECT l.dataset_id, l.line_id, coalesce(CAST(l.purchase_amount AS DOUBLE), m.fill) AS amount_filled
FROM l LEFT JOIN m USING (dataset_id)
"""

REMOVE_PURCHASE_OUTLIERS_SQL = """
WITH l AS (SELECT DISTINCT dataset_id, line_id, purchase_amount FROM customer_rows),
q AS (SELECT dataset_id, quantile_cont(purchase_amount, 0.25) AS q1, quantile_cont(purchase_amount, 0.75) AS q3
      FROM l GROUP BY dataset_id)
SELECT l.dataset_id, l.line_id FROM l LEFT JOIN q USING (dataset_id)
WHERE l.purchase_amount IS NULL OR q.q1 IS NULL OR q.q3 = q.q1
   OR l.purchase_amount BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
"""

DEPARTMENT_CATEGORIES_SQL = """
WITH d AS (SELECT DISTINCT dataset_id, department FROM staff_rows WHERE department IS NOT NULL)
SELECT dataset_id, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY department COLLATE "C") AS INTEGER) AS position,
       department AS category
FROM d
"""
