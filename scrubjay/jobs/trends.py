"""Jobs that compare uploads over time: quality per month, changed records and changed columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.functions.expressions import parse_numeric
from scrubjay.jobs.uploads import parsed_uploads
from scrubjay.operators.ordered import previous_in_group
from scrubjay.plans.validate import null_cells
from scrubjay.session import materialize
from scrubjay.sources.csv_text import column_types, csv_cells
from scrubjay.sources.staging import stage_lines
from scrubjay.sources.tables import CUSTOMER, STAFF, TableSpec, read_table, with_missing_as_null


def _months(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Counts per dataset and month. Of equal lines the first one is not a repeat, in whatever month it was loaded."""
    lines = stage_lines(read_table(spark, folder, spec.table), spec).withColumn("month", F.trunc("loaded_at", "month"))
    unreadable = F.col("salary").isNotNull() & parse_numeric("salary").isNull()
    equal = lines.groupBy("dataset_id", *spec.columns).agg(F.min(F.struct("line_id", "month")).alias("first")).groupBy(
        "dataset_id", F.col("first.month").alias("month")).agg(F.count(F.lit(1)).alias("firsts"))
    months = lines.groupBy("dataset_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(null_cells(spec.columns)).alias("missing"), F.count_if(unreadable).alias("unreadable_salaries"))
    months = months.join(equal, ["dataset_id", "month"], "left")
    return months.select(
        F.lit(spec.kind).alias("kind"), "dataset_id", "month", "lines", (F.col("missing") / (F.col("lines") * len(spec.columns)) * 100).alias("missing_pct"),
        (F.col("lines") - F.coalesce("firsts", F.lit(0))).alias("repeats"), "unreadable_salaries")


def monthly_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells, repeated lines and unreadable salaries of every dataset per month of loading."""
    months = _months(spark, folder, STAFF).unionByName(_months(spark, folder, CUSTOMER))
    before = F.lag("missing_pct").over(Window.partitionBy("kind", "dataset_id").orderBy("month"))
    return months.withColumn("previous_missing_pct", before)


def changed_records(lines: DataFrame, sides: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(pair, record_id, change, changed_columns): records that differ between two versions of a file.

    ``lines``: dataset_id, record_id and ``columns`` as text. ``sides``: dataset_id, the ``pair`` it is
    compared in and whether it is the ``newer`` one. Equal lines of both versions meet first, so only
    records with a line that one version lacks are looked into.
    """
    keys = ["pair", "record_id"]
    found = lines.join(sides, "dataset_id").groupBy(*keys, *columns).agg(
        F.bool_or("newer").alias("new"), F.bool_or(~F.col("newer")).alias("old"))
    found = materialize(found, "record-lines")
    line = F.struct(*columns)
    records = found.groupBy(*keys).agg(
        F.count_if("new").alias("news"), F.count_if("old").alias("olds"),
        F.max(F.when(~F.col("old"), line)).alias("added"), F.max(F.when(~F.col("new"), line)).alias("dropped"))
    records = materialize(records.where("added is not null or dropped is not null"), "record-changes")
    none = F.array().cast("array<string>")
    one_sided = records.where("news = 0 or olds = 0").select(*keys, F.when(F.col("olds") == 0, "added").otherwise("removed").alias("change"), none.alias("changed_columns"))

    # One line on each side is compared directly, several by the set of values of each column.
    differs = F.array_compact(F.array(*[F.when(~F.col(f"added.{c}").eqNullSafe(F.col(f"dropped.{c}")), F.lit(c)) for c in columns]))
    single = records.where("news = 1 and olds = 1").select(*keys, differs.alias("changed_columns"))
    several = records.where("news > 0 and olds > 0 and news + olds > 2").select(*keys)
    cells = F.array(*[F.struct(F.lit(i).alias("pos"), F.col(c).alias("value")) for i, c in enumerate(columns)])
    values = found.join(several, keys).select(*keys, "new", "old", F.inline(cells)).groupBy(*keys, "pos", "value").agg(
        F.bool_or("new").alias("new"), F.bool_or("old").alias("old"))
    several = values.where("new != old").groupBy(*keys).agg(F.array_sort(F.collect_set("pos")).alias("differs"))
    several = several.select(*keys, F.transform("differs", lambda i: F.get(F.array(*[F.lit(c) for c in columns]), i)).alias("changed_columns"))
    changed = single.where(F.size("changed_columns") > 0).unionByName(several)
    return one_sided.unionByName(changed.select(*keys, F.lit("changed").alias("change"), "changed_columns"))


def reupload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records added, removed or changed since the previous upload of the same file."""
    datasets = read_table(spark, folder, "datasets").where(F.col("kind").isin(STAFF.kind, CUSTOMER.kind))
    datasets = datasets.select("kind", "file_name", "dataset_id", F.struct("uploaded_at", "dataset_id").alias("place"))
    pairs = previous_in_group(datasets, ["kind", "file_name"], "place", "dataset_id", "previous_dataset_id").where("previous_dataset_id is not null")
    pairs = materialize(pairs.select("kind", F.col("dataset_id").alias("pair"), "previous_dataset_id"), "upload-pairs")
    # Every line counts for the comparison with the version before and for that with the version after.
    sides = pairs.select("kind", "pair", F.inline(F.array(
        F.struct(F.col("pair").alias("dataset_id"), F.lit(True).alias("newer")),
        F.struct(F.col("previous_dataset_id").alias("dataset_id"), F.lit(False).alias("newer")))))

    def changes(spec: TableSpec) -> DataFrame:
        record, *others = spec.columns
        # A line that was delivered twice adds no value to its record.
        lines = with_missing_as_null(read_table(spark, folder, spec.table), spec).where(F.col(record).isNotNull())
        lines = lines.select("dataset_id", F.col(record).cast("long").alias("record_id"), *[F.col(c).cast("string").alias(c) for c in others])
        records = changed_records(lines, sides.where(F.col("kind") == spec.kind).drop("kind"), others)
        return records.join(pairs, "pair").select(
            "kind", F.col("pair").alias("dataset_id"), "previous_dataset_id", "record_id", "change", "changed_columns")

    return reduce(DataFrame.unionByName, map(changes, (STAFF, CUSTOMER)))


def csv_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added, removed or retyped since the previous CSV upload of the same file."""
    types = column_types(csv_cells(*parsed_uploads(spark, folder))).select("upload_id", "column_name", "inferred_type").persist()
    uploads = read_table(spark, folder, "csv_uploads").select("upload_id", "file_name", F.struct("received_at", "upload_id").alias("place"))
    uploads = uploads.join(types, "upload_id", "left_semi")
    pairs = previous_in_group(uploads, ["file_name"], "place", "upload_id", "previous_upload_id").where("previous_upload_id is not null")
    pairs = pairs.select("upload_id", "previous_upload_id")
    new = pairs.join(types, "upload_id").withColumnRenamed("inferred_type", "new_type")
    old = pairs.join(types.withColumnRenamed("upload_id", "previous_upload_id"), "previous_upload_id").withColumnRenamed("inferred_type", "previous_type")
    both = new.join(old, ["upload_id", "previous_upload_id", "column_name"], "full").where(~F.col("new_type").eqNullSafe(F.col("previous_type")))
    change = F.when(F.col("previous_type").isNull(), "added").when(F.col("new_type").isNull(), "removed").otherwise("retyped")
    return both.select("upload_id", "previous_upload_id", "column_name", change.alias("change"), "previous_type", "new_type")
