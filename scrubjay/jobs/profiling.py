"""Profiling jobs: issue lists, per-rule detections and recommended recipes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions.expressions import is_number, is_padded
from scrubjay.operators.quantiles import approx_quantiles
from scrubjay.plans.profile import JointProfile, TableProfile
from scrubjay.plans.recommend import recommend_steps
from scrubjay.sources.tables import CUSTOMER, STAFF, TableSpec, lines, lines_by_size, read_table, with_nan_as_null

ISSUE_COLUMNS = ["dataset_id", "seq", "column_name", "issue", "affected", "lower", "upper"]


def dataset_profile(spark: SparkSession, folder: str, spec: TableSpec, columns: Sequence[str] | None = None) -> JointProfile:
    """The shared profile of every dataset of one kind (NaN counts as null), of all or some columns.

    The lines of a dataset move to one partition and are profiled there. Only
    datasets too large for that are spread, value by value.
    """
    columns = list(columns or spec.columns)
    kinds = {c: ("numeric" if c in spec.numeric else "text") for c in columns}

    def profile(df: DataFrame, whole: bool) -> TableProfile:
        return TableProfile(with_nan_as_null(df, spec), columns, by=["dataset_id"], order="line_id", kinds=kinds, whole_groups=whole)

    small, large = lines_by_size(spark, folder, spec, columns)
    return JointProfile([profile(small, True), *([profile(large, False)] if large is not None else [])])


def cell_counts(spark: SparkSession, folder: str, spec: TableSpec, columns: Sequence[str],
                test: Callable[[str], Column]) -> DataFrame:
    """(dataset_id, column_name, row_count, hits): cells that pass a test, in one aggregate."""
    df = with_nan_as_null(lines(spark, folder, spec, columns), spec)
    # Values are counted too, for rules that compare with the cells that hold one.
    counts = df.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("row_count"), *[
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled"), F.count_if(test(c)).alias("hits")).alias(c)
        for c in columns])
    return counts.select("dataset_id", "row_count", F.inline(F.array(*columns)))


def profile_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Every issue of every staff dataset, numbered in report order."""
    return dataset_profile(spark, folder, STAFF).issues.select(*ISSUE_COLUMNS)


def profile_customer_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Every issue of every customer dataset, numbered in report order."""
    return dataset_profile(spark, folder, CUSTOMER).issues.select(*ISSUE_COLUMNS)


def _recommend(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    prof = dataset_profile(spark, folder, spec)
    return recommend_steps(prof.issues, prof.date_like(), by=["dataset_id"])


def recommend_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """The rule planner's ordered recipe for each staff dataset."""
    return _recommend(spark, folder, STAFF)


def recommend_customer_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """The rule planner's ordered recipe for each customer dataset."""
    return _recommend(spark, folder, CUSTOMER)


def column_profile_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind every profiling rule, per staff dataset and column."""
    st = dataset_profile(spark, folder, STAFF).column_stats
    return st.select("dataset_id", "column_name", "row_count", "nulls", "distinct_values",
                     "numeric", "padded", "has_digit", "distinct_lower")


def detect_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staff datasets with duplicate lines and their surplus copies."""
    d = dataset_profile(spark, folder, STAFF).duplicates
    return d.where(F.col("duplicate_rows") > 0).select("dataset_id", "duplicate_rows", "total_rows")


def detect_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staff columns with some, but under 90 percent, nulls."""
    st = cell_counts(spark, folder, STAFF, STAFF.columns, lambda c: F.col(c).isNull())
    pct = F.col("hits") / F.col("row_count") * 100
    return st.where((F.col("hits") > 0) & (pct < 90)).select(
        "dataset_id", "column_name", F.col("hits").alias("missing"), pct.alias("pct"))


def detect_nearly_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Customer columns 90 percent or more null (NaN included)."""
    st = cell_counts(spark, folder, CUSTOMER, CUSTOMER.columns, lambda c: F.col(c).isNull())
    pct = F.col("hits") / F.col("row_count") * 100
    return st.where(pct >= 90).select("dataset_id", "column_name", F.col("hits").alias("missing"), pct.alias("pct"))


def detect_numbers_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Staff text columns where at least half of the non-nulls are numbers."""
    st = cell_counts(spark, folder, STAFF, STAFF.text, is_number)
    return st.where((F.col("hits") > 0) & (F.col("hits") * 2 >= F.col("filled"))).select(
        "dataset_id", "column_name", F.col("hits").alias("numeric"), (F.col("filled") - F.col("hits")).alias("unparsed"))


def detect_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Padded or double-spaced text values per dataset and column, both kinds."""
    out = None
    for spec in (STAFF, CUSTOMER):
        st = cell_counts(spark, folder, spec, spec.text, is_padded).where(F.col("hits") > 0)
        part = st.select("dataset_id", "column_name", F.col("hits").alias("affected"))
        out = part if out is None else out.unionByName(part)
    return out


def detect_mixed_case(spark: SparkSession, folder: str) -> DataFrame:
    """Customer text columns with case-only variants and no digits."""
    st = dataset_profile(spark, folder, CUSTOMER, CUSTOMER.text).column_stats
    return st.where(~F.col("has_digit") & (F.col("distinct_lower") < F.col("distinct_values"))).select(
        "dataset_id", "column_name", "distinct_values", "distinct_lower")


def detect_id_like(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric customer columns whose distinct ratio is above 0.9."""
    return dataset_profile(spark, folder, CUSTOMER, CUSTOMER.numeric).id_like.select("dataset_id", "column_name", "ratio", "id_like")


def detect_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the 1.5-IQR fences per numeric, non-identifier column."""
    o = dataset_profile(spark, folder, CUSTOMER, CUSTOMER.numeric).outliers
    return o.where(F.col("affected") > 0).select("dataset_id", "column_name", "affected", "lower", "upper")


def detect_date_like(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each staff text column's first ten values read as dates."""
    return dataset_profile(spark, folder, STAFF, STAFF.text).date_like().select("dataset_id", "column_name", "date_like")


def issue_counts_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets, (dataset, column) pairs and affected cells per kind of issue."""
    out = None
    for spec in (STAFF, CUSTOMER):
        iss = dataset_profile(spark, folder, spec).issues
        part = iss.groupBy("issue").agg(
            F.count_distinct("dataset_id").alias("datasets"),
            F.count(F.lit(1)).alias("column_pairs"),
            F.sum(F.coalesce(F.col("affected"), F.lit(0))).cast("long").alias("affected"),
        ).select(F.lit(spec.kind).alias("kind"), "issue", "datasets", "column_pairs", "affected")
        out = part if out is None else out.unionByName(part)
    return out


def issue_list_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The staff issue list labelled for reading (Entire Table, Missing Values...)."""
    iss = dataset_profile(spark, folder, STAFF).issues
    label = F.initcap(F.replace("issue", F.lit("_"), F.lit(" ")))
    return iss.select("dataset_id", "seq", F.coalesce("column_name", F.lit("Entire Table")).alias("column_label"),
                      label.alias("issue_label"))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset with its kind, line count, column count and issue count."""
    ds = read_table(spark, folder, "datasets").select("dataset_id", "kind")
    parts = None
    for spec in (STAFF, CUSTOMER):
        prof = dataset_profile(spark, folder, spec)
        rows = prof.duplicates.select("dataset_id", F.col("total_rows").alias("row_count"))
        n_issues = prof.issues.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("issues"))
        part = rows.join(n_issues, "dataset_id", "left").select(
            "dataset_id", F.lit(spec.kind).alias("kind"), "row_count", F.coalesce("issues", F.lit(0)).alias("issues"))
        parts = part if parts is None else parts.unionByName(part)
    out = ds.join(parts, ["dataset_id", "kind"], "left")
    ncols = F.when(F.col("kind") == "staff", len(STAFF.columns)).when(F.col("kind") == "customer", len(CUSTOMER.columns))
    return out.select("dataset_id", "kind", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                      ncols.cast("int").alias("column_count"), F.coalesce("issues", F.lit(0)).cast("long").alias("issues"))


def approx_purchase_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase-amount quartiles per customer dataset from a bounded sketch."""
    df = lines(spark, folder, CUSTOMER, ["purchase_amount"])
    return approx_quantiles(df, "purchase_amount", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], by=["dataset_id"], accuracy=1000)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog distinct counts per staff dataset and column (standard error below 1%).

    The sketches grow with the values they hold, so many small datasets take little memory.
    """
    df = lines(spark, folder, STAFF)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"), F.lit(i).alias("pos"))
             for i, c in enumerate(STAFF.columns)]
    long = df.select("dataset_id", F.inline(F.array(*cells)))
    # A sketch passes over empty text, so every value gets a first character.
    value = F.concat(F.lit("="), "v")
    agg = long.groupBy("dataset_id", "pos", "column_name").agg(
        F.count("v").alias("non_null"), F.hll_sketch_estimate(F.hll_sketch_agg(value, 14)).alias("approx_distinct"))
    return agg.select("dataset_id", "column_name", "non_null",
                      F.least(F.col("approx_distinct"), F.col("non_null")).alias("approx_distinct"))


# DuckDB statements stating what some of these jobs return.

DETECT_DUPLICATE_ROWS_SQL = """
WITH l AS (SELECT DISTINCT * FROM staff_rows),
g AS (SELECT dataset_id, count(*) AS n FROM l GROUP BY dataset_id, employee_id, name, department, salary, hire_date)
SELECT dataset_id, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows, CAST(sum(n) AS BIGINT) AS total_rows
FROM g GROUP BY dataset_id HAVING sum(n - 1) > 0
"""

DETECT_MISSING_VALUES_SQL = """
WITH l AS (SELECT DISTINCT * FROM staff_rows),
u AS (SELECT dataset_id, 'employee_id' AS column_name, employee_id IS NULL AS miss FROM l
      UNION ALL SELECT dataset_id, 'name', name IS NULL FROM l
      UNION ALL SELECT dataset_id, 'department', department IS NULL FROM l
      UNION ALL SELECT dataset_id, 'salary', salary IS NULL FROM l
      UNION ALL SELECT dataset_id, 'hire_date', hire_date IS NULL FROM l),
a AS (SELECT dataset_id, column_name, count_if(miss) AS missing, count(*) AS n FROM u GROUP BY ALL)
SELECT dataset_id, column_name, CAST(missing AS BIGINT) AS missing, missing / n * 100 AS pct
FROM a WHERE missing > 0 AND missing / n * 100 < 90
"""

DETECT_NEARLY_EMPTY_SQL = """
WITH l AS (SELECT DISTINCT * FROM customer_rows),
u AS (SELECT dataset_id, 'customer_id' AS column_name, customer_id IS NULL AS miss FROM l
      UNION ALL SELECT dataset_id, 'customer_name', customer_name IS NULL FROM l
      UNION ALL SELECT dataset_id, 'product_code', product_code IS NULL FROM l
      UNION ALL SELECT dataset_id, 'city', city IS NULL FROM l
      UNION ALL SELECT dataset_id, 'department', department IS NULL FROM l
      UNION ALL SELECT dataset_id, 'salary', salary IS NULL FROM l
      UNION ALL SELECT dataset_id, 'order_date', order_date IS NULL FROM l
      UNION ALL SELECT dataset_id, 'rating', rating IS NULL OR isnan(rating) FROM l
      UNION ALL SELECT dataset_id, 'purchase_amount', purchase_amount IS NULL FROM l
      UNION ALL SELECT dataset_id, 'status', status IS NULL FROM l
      UNION ALL SELECT dataset_id, 'notes', notes IS NULL FROM l),
a AS (SELECT dataset_id, column_name, count_if(miss) AS missing, count(*) AS n FROM u GROUP BY ALL)
SELECT dataset_id, column_name, CAST(missing AS BIGINT) AS missing, missing / n * 100 AS pct
FROM a WHERE missing / n * 100 >= 90
"""

_CUSTOMER_NUMERIC = """
WITH l AS (SELECT DISTINCT * FROM customer_rows),
u AS (SELECT dataset_id, 'customer_id' AS column_name, CAST(customer_id AS DOUBLE) AS v FROM l
      UNION ALL SELECT dataset_id, 'rating', CASE WHEN isnan(rating) THEN NULL ELSE rating END FROM l
      UNION ALL SELECT dataset_id, 'purchase_amount', CAST(purchase_amount AS DOUBLE) FROM l),
s AS (SELECT dataset_id, column_name, count(v) AS nn, count(DISTINCT v) AS d,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM u GROUP BY ALL)
"""

DETECT_ID_LIKE_SQL = _CUSTOMER_NUMERIC + """
SELECT dataset_id, column_name, CASE WHEN nn > 0 THEN d / nn ELSE 0.0 END AS ratio,
       CASE WHEN nn > 0 THEN d / nn ELSE 0.0 END > 0.9 AS id_like
FROM s
"""

DETECT_OUTLIERS_SQL = _CUSTOMER_NUMERIC + """
, f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s
        WHERE nn > 0 AND d / nn <= 0.9 AND q3 > q1)
SELECT f.dataset_id, f.column_name, CAST(count_if(u.v < f.lower OR u.v > f.upper) AS BIGINT) AS affected, f.lower, f.upper
FROM f JOIN u USING (dataset_id, column_name)
GROUP BY f.dataset_id, f.column_name, f.lower, f.upper
HAVING count_if(u.v < f.lower OR u.v > f.upper) > 0
"""
