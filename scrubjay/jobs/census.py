"""Census and analysis jobs: how values are written, repeats, conflicts, timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.functions.expressions import (
    MISSING_TOKENS, PARSE_DATE_FORMATS, WS, first_date_format, is_number,
    number_words, parse_numeric, strip_ws,
)
from scrubjay.operators import cleaning
from scrubjay.operators.ordered import suffix_min
from scrubjay.operators.quantiles import exact_quantiles
from scrubjay.plans.validate import loss_status
from scrubjay.sources.tables import CUSTOMER, STAFF, lines, read_table, with_nan_as_null

BY = ["dataset_id"]


def _canon(c):
    """Trimmed, whitespace-collapsed, lowercased text."""
    return F.lower(strip_ws(c))


def salary_text_census(spark: SparkSession, folder: str) -> DataFrame:
    """How each staff salary is written (null, token, number, words, other), per dataset."""
    df = lines(spark, folder, STAFF, ["salary"])
    s = F.col("salary")
    cls = (F.when(s.isNull(), "null").when(s.isin(MISSING_TOKENS), "token").when(is_number(s), "number")
           .when(number_words(s).isNotNull(), "words").otherwise("other"))
    return df.groupBy("dataset_id", cls.alias("value_class")).agg(F.count(F.lit(1)).alias("lines"))


def date_format_census(spark: SparkSession, folder: str) -> DataFrame:
    """Which date format each staff hire date is written in, per dataset."""
    df = lines(spark, folder, STAFF, ["hire_date"]).where(F.col("hire_date").isNotNull())
    fmt = F.coalesce(first_date_format("hire_date", PARSE_DATE_FORMATS), F.lit("none"))
    return df.groupBy("dataset_id", fmt.alias("date_format")).agg(F.count(F.lit(1)).alias("lines"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Staff lines equal once names and departments are normalised, written differently."""
    df = lines(spark, folder, STAFF)
    # The other columns are part of the normal form as written, so only these two can differ in a group.
    written = F.struct("name", "department")
    group = Window.partitionBy("dataset_id", "employee_id", "salary", "hire_date", _canon("name"), _canon("department"))
    found = df.select("dataset_id", "line_id", F.min("line_id").over(group).alias("group_key"),
                      F.min(written).over(group).alias("least"), F.max(written).over(group).alias("most"))
    return found.where(~F.col("least").eqNullSafe(F.col("most"))).select("dataset_id", "line_id", "group_key")


def cross_dataset_repeat_records(spark: SparkSession, folder: str) -> DataFrame:
    """Staff records written identically in more than one dataset."""
    df = lines(spark, folder, STAFF)
    g = df.groupBy(*STAFF.columns).agg(
        F.count_distinct("dataset_id").alias("datasets"), F.count(F.lit(1)).alias("lines"),
        F.min("line_id").alias("first_line_id"))
    return g.where(F.col("datasets") >= 2).select("first_line_id", "datasets", "lines")


def employee_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Employee numbers carrying two or more distinct (normalised) names in a dataset."""
    df = lines(spark, folder, STAFF, ["employee_id", "name"]).where(F.col("employee_id").isNotNull())
    g = df.groupBy("dataset_id", "employee_id").agg(
        F.count_distinct(_canon("name")).alias("names"), F.count(F.lit(1)).alias("lines"))
    return g.where(F.col("names") >= 2)


def department_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Department spellings grouped by canonical form, with the most common spelling."""
    dept = None
    for spec in (STAFF, CUSTOMER):
        part = lines(spark, folder, spec, ["department"]).select("department")
        dept = part if dept is None else dept.unionByName(part)
    dept = dept.where(F.col("department").isNotNull()).withColumn("canonical", _canon("department"))
    dept = dept.where(F.col("canonical") != "")
    spell = dept.groupBy("canonical", "department").agg(F.count(F.lit(1)).alias("n"))
    return spell.groupBy("canonical").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("lines"),
        F.min_by("department", F.struct((-F.col("n")).alias("a"), F.col("department").alias("b"))).alias("top_spelling"))


def salary_quartiles_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Exact salary quartiles and 1.5-IQR fences per normalised department."""
    df = lines(spark, folder, STAFF, ["department", "salary"]).select(_canon("department").alias("department"), parse_numeric("salary").alias("v"))
    df = df.where(F.col("department").isNotNull() & F.col("v").isNotNull())
    q = exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=["department"])
    iqr = F.col("q3") - F.col("q1")
    return q.select("department", "n", "q1", "median", "q3",
                    (F.col("q1") - 1.5 * iqr).alias("lower"), (F.col("q3") + 1.5 * iqr).alias("upper"))


def _both_kinds(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    out = None
    for spec in (STAFF, CUSTOMER):
        part = lines(spark, folder, spec, [c for c in cols if c not in (spec.group, spec.key)]).select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def late_rows_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Lines loaded after a later line of the same file, and the largest lag."""
    df = _both_kinds(spark, folder, ["dataset_id", "line_id", "loaded_at"])
    scanned = suffix_min(df, BY, "line_id", "loaded_at", "later_min")
    late = scanned.where(F.col("later_min") < F.col("loaded_at"))
    lag = F.timestamp_diff("MICROSECOND", F.col("later_min"), F.col("loaded_at"))
    return late.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("late"), F.floor(F.max(lag) / 1000000).cast("long").alias("max_lag_seconds"))


def _text_cells(spark: SparkSession, folder: str) -> DataFrame:
    """(kind, column_name, value) for every text cell of both kinds."""
    out = None
    for spec in (STAFF, CUSTOMER):
        df = lines(spark, folder, spec)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in spec.text])
        part = df.select(F.lit(spec.kind).alias("kind"), F.inline(cells))
        out = part if out is None else out.unionByName(part)
    return out


def missing_token_census(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value tokens written as text, per kind, column and token."""
    cells = _text_cells(spark, folder).where(F.col("value").isin(MISSING_TOKENS))
    return cells.groupBy("kind", "column_name", F.col("value").alias("token")).agg(F.count(F.lit(1)).alias("lines"))


def whitespace_kind_census(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace problems of each text column by kind of problem."""
    v = F.col("value")
    cells = _text_cells(spark, folder)
    return cells.groupBy("kind", "column_name").agg(
        F.count_if(v.rlike(f"^{WS}")).alias("leading"),
        F.count_if(v.rlike(f"{WS}$")).alias("trailing"),
        F.count_if(v.contains("  ")).alias("double_space"),
        F.count_if(v.contains("\t")).alias("tab"),
        F.count_if(v.contains("\n") | v.contains("\r")).alias("line_break"),
        F.count_if(v.contains("\u00a0")).alias("nbsp"),
    )


def daily_upload_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads and loaded lines per calendar day."""
    ds = read_table(spark, folder, "datasets")
    up = ds.groupBy(F.to_date("uploaded_at").alias("day")).agg(F.count(F.lit(1)).alias("datasets_uploaded"))
    ln = _both_kinds(spark, folder, ["dataset_id", "line_id", "loaded_at"])
    ld = ln.groupBy(F.to_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines_loaded"), F.count_distinct("dataset_id").alias("datasets_loading"))
    both = up.join(ld, "day", "full_outer")
    return both.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("datasets_uploaded", "lines_loaded", "datasets_loading")])


def repeated_file_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """File names uploaded as more than one dataset and the newest of them."""
    ds = read_table(spark, folder, "datasets")
    g = ds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("uploads"), F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"),
        F.max_by("dataset_id", F.struct("uploaded_at", "dataset_id")).alias("latest_dataset_id"))
    return g.where(F.col("uploads") >= 2)


def normalise_status_values(spark: SparkSession, folder: str) -> DataFrame:
    """Customer status after strip and lowercase, with lines and raw spellings."""
    df = lines(spark, folder, CUSTOMER, ["status"]).select("dataset_id", "status", _canon("status").alias("clean"))
    df = df.where(F.col("clean").isNotNull())
    return df.groupBy("dataset_id", F.col("clean").alias("status")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(F.col("status")).alias("spellings"))


def coerce_and_fill_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Staff salary coerced to numbers, gaps filled with the dataset's exact median."""
    df = lines(spark, folder, STAFF, ["salary"])
    df = cleaning.coerce_type(df, "salary", "numeric")
    out = cleaning.fill_missing(df, "salary", "median", by=BY)
    return out.select("dataset_id", "line_id", F.col("salary").cast("double").alias("salary_filled"))


def normalise_then_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Strip names and departments, lowercase departments, then drop duplicates."""
    df = lines(spark, folder, STAFF, STAFF.columns)
    for tool, col, params in (("strip_whitespace", "name", {}), ("strip_whitespace", "department", {}),
                              ("standardize_text", "department", {"mode": "lower"})):
        df = cleaning.apply_tool(df, tool, col, **params)
    kept = cleaning.drop_duplicates(df, list(STAFF.columns), by=BY, order="line_id")
    return kept.select("dataset_id", "line_id", "name", "department")


def sequential_outlier_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase-amount outliers removed, then rating outliers of the survivors."""
    df = with_nan_as_null(lines(spark, folder, CUSTOMER, ["purchase_amount", "rating"]), CUSTOMER)
    step1 = cleaning.remove_outliers(df, "purchase_amount", by=BY)
    step2 = cleaning.remove_outliers(step1, "rating", by=BY)
    return step2.select("dataset_id", "line_id")


def events_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Identifier check, fences, removal and row-loss verdict for event values."""
    ev = read_table(spark, folder, "events").select(F.when(~F.isnan("value"), F.col("value")).alias("value"))
    counts = ev.groupBy("value").agg(F.count(F.lit(1)).alias("c"))
    basic = counts.agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("c")).otherwise(0)).alias("non_null"),
        F.count("value").alias("distinct"))
    fences = cleaning.outlier_fences(ev, "value").select("q1", "q3", "lower", "upper")
    out = basic.join(fences, F.lit(True), "left")  # one row even without any value
    inside = counts.join(F.broadcast(fences.select("lower", "upper", "q1", "q3")), F.lit(True), "left").agg(
        F.sum(F.when((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")), F.col("c")).otherwise(0)).alias("outliers"),
        F.sum(F.when(F.col("value").isNull() | F.col("q1").isNull() | (F.col("q1") == F.col("q3")) | F.col("value").between(F.col("lower"), F.col("upper")), F.col("c")).otherwise(0)).alias("kept"))
    out = out.crossJoin(inside)
    ratio = F.when(F.col("non_null") > 0, F.col("distinct") / F.col("non_null")).otherwise(F.lit(0.0))
    pct, _ = loss_status(F.col("rows"), F.col("kept"))
    return out.select(
        F.col("rows").cast("long").alias("rows"), F.col("non_null").cast("long").alias("non_null"), ratio.alias("ratio"),
        (ratio > 0.9).alias("id_like"), "q1", "q3", "lower", "upper", F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"),
        F.coalesce(F.col("kept"), F.col("rows")).cast("long").alias("kept"), pct.alias("loss_pct"),
        F.when(pct > 30, "warn").otherwise("pass").alias("status"))


# DuckDB statements stating what some of these jobs return.

CROSS_DATASET_REPEAT_RECORDS_SQL = """
WITH l AS (SELECT DISTINCT * FROM staff_rows)
SELECT min(line_id) AS first_line_id, CAST(count(DISTINCT dataset_id) AS BIGINT) AS datasets, CAST(count(*) AS BIGINT) AS lines
FROM l GROUP BY employee_id, name, department, salary, hire_date HAVING count(DISTINCT dataset_id) >= 2
"""

REPEATED_FILE_UPLOADS_SQL = """
SELECT file_name, CAST(count(*) AS BIGINT) AS uploads, min(uploaded_at) AS first_uploaded_at,
       max(uploaded_at) AS last_uploaded_at, arg_max(dataset_id, (uploaded_at, dataset_id)) AS latest_dataset_id
FROM datasets GROUP BY file_name HAVING count(*) >= 2
"""

LATE_ROWS_BY_DATASET_SQL = """
WITH l AS (SELECT DISTINCT dataset_id, line_id, loaded_at FROM staff_rows
           UNION SELECT DISTINCT dataset_id, line_id, loaded_at FROM customer_rows),
s AS (SELECT *, min(loaded_at) OVER (PARTITION BY dataset_id ORDER BY line_id DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_min FROM l)
SELECT dataset_id, CAST(count(*) AS BIGINT) AS late,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(later_min)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM s WHERE later_min < loaded_at GROUP BY dataset_id
"""

DAILY_UPLOAD_ACTIVITY_SQL = """
WITH up AS (SELECT CAST(uploaded_at AS DATE) AS day, count(*) AS datasets_uploaded FROM datasets GROUP BY 1),
l AS (SELECT DISTINCT dataset_id, line_id, loaded_at FROM staff_rows
      UNION SELECT DISTINCT dataset_id, line_id, loaded_at FROM customer_rows),
ld AS (SELECT CAST(loaded_at AS DATE) AS day, count(*) AS lines_loaded, count(DISTINCT dataset_id) AS datasets_loading
       FROM l GROUP BY 1)
SELECT coalesce(up.day, ld.day) AS day, CAST(coalesce(datasets_uploaded, 0) AS BIGINT) AS datasets_uploaded,
       CAST(coalesce(lines_loaded, 0) AS BIGINT) AS lines_loaded, CAST(coalesce(datasets_loading, 0) AS BIGINT) AS datasets_loading
FROM up FULL OUTER JOIN ld ON up.day = ld.day
"""

SEQUENTIAL_OUTLIER_REMOVAL_SQL = """
WITH l AS (SELECT DISTINCT dataset_id, line_id, purchase_amount,
                  CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating FROM customer_rows),
q AS (SELECT dataset_id, quantile_cont(purchase_amount, 0.25) AS q1, quantile_cont(purchase_amount, 0.75) AS q3
      FROM l GROUP BY dataset_id),
s1 AS (SELECT l.* FROM l LEFT JOIN q USING (dataset_id)
       WHERE l.purchase_amount IS NULL OR q.q1 IS NULL OR q.q3 = q.q1
          OR l.purchase_amount BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)),
r AS (SELECT dataset_id, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.75) AS q3 FROM s1 GROUP BY dataset_id)
SELECT s1.dataset_id, s1.line_id FROM s1 LEFT JOIN r USING (dataset_id)
WHERE s1.rating IS NULL OR r.q1 IS NULL OR r.q3 = r.q1
   OR s1.rating BETWEEN r.q1 - 1.5 * (r.q3 - r.q1) AND r.q3 + 1.5 * (r.q3 - r.q1)
"""

EVENTS_VALUE_OUTLIERS_SQL = """
WITH e AS (SELECT CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM events),
s AS (SELECT count(*) AS rows, count(value) AS non_null, count(DISTINCT value) AS d,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM e),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
             CASE WHEN non_null > 0 THEN d / non_null ELSE 0.0 END AS ratio FROM s),
c AS (SELECT count_if(value < lower OR value > upper) AS outliers,
             count_if(value IS NULL OR q1 = q3 OR value BETWEEN lower AND upper) AS kept FROM e, f)
SELECT CAST(rows AS BIGINT) AS rows, CAST(non_null AS BIGINT) AS non_null, ratio, ratio > 0.9 AS id_like, q1, q3, lower, upper,
       CAST(outliers AS BIGINT) AS outliers, CAST(kept AS BIGINT) AS kept, (rows - kept) / rows * 100 AS loss_pct,
       CASE WHEN (rows - kept) / rows * 100 > 30 THEN 'warn' ELSE 'pass' END AS status
FROM f, c
"""
