"""CSV uploads as tables: types, recipes and checks for files that each have columns of their own.

A line is one row with an array of cells in column order, so files with any
columns share every job. ``dataset_id`` is the upload and ``line_id`` the data
line, as for other tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.functions.expressions import null_tokens, number_text, parse_date_by, parse_numeric, strip_ws, to_number
from scrubjay.plans.apply import CellRun, run_cell_recipes
from scrubjay.plans.profile import CellProfile
from scrubjay.plans.recommend import plan_steps
from scrubjay.session import materialize
from scrubjay.sources.csv_text import column_types, csv_cells, text_type, type_counts

KINDS = {"integer": "numeric", "float": "numeric", "boolean": "boolean", "text": "text"}


@dataclass
class CleanedUploads:
    """Uploads before and after their recommended recipes.

    ``rows``: dataset_id, line_id, ``written`` (values as loaded) and ``cells``
    (the same as typed text: equal numbers and booleans have equal text).
    ``columns``: dataset_id, pos (from 0), column_name, inferred_type, kind.
    ``steps``: the recipes with the issue behind each step. ``run``: what they did.
    """

    rows: DataFrame
    columns: DataFrame
    steps: DataFrame
    run: CellRun

    def tags(self) -> DataFrame:
        """``columns`` with ``tag``, the type after cleaning (``dropped`` if the column is gone)."""
        typed = self.columns.join(self.run.types, "dataset_id")
        return typed.withColumn("tag", F.try_element_at("types", F.col("column_name"))).drop("types")

    def kept(self) -> DataFrame:
        """Lines that are left, with ``names``, ``tags`` and ``cells`` of the columns that are left."""
        left = _arrays(self.tags().where(F.col("tag") != "dropped"), "pos", "column_name", "tag")
        lines = self.run.rows.where(F.col("removed_at").isNull()).select("dataset_id", "line_id", F.col("cells").alias("all"))
        kept = lines.join(left, "dataset_id", "left")
        empty = F.array().cast("array<string>")
        return kept.select("dataset_id", "line_id", F.coalesce("column_name", empty).alias("names"), F.coalesce("tag", empty).alias("tags"),
                           F.coalesce(F.transform("pos", lambda i: F.get("all", i)), empty).alias("cells"))


def _arrays(columns: DataFrame, *names: str) -> DataFrame:
    """One row per upload: arrays of the named values in column order."""
    listed = columns.groupBy("dataset_id").agg(F.array_sort(F.collect_list(F.struct("pos", *[n for n in names if n != "pos"]))).alias("all"))
    return listed.select("dataset_id", *[F.col(f"all.{n}").alias(n) for n in names])


def _typed_text(value: Column, inferred_type: Column) -> Column:
    return (F.when(inferred_type == "integer", value.try_cast("long").cast("string"))
            .when(inferred_type == "float", number_text(to_number(value)))
            .when(inferred_type == "boolean", F.lower(value)).otherwise(value))


def upload_tables(records: DataFrame, names: DataFrame, report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines (``rows``) and ``columns`` of every loadable upload, as in ``CleanedUploads``."""
    types = column_types(csv_cells(records, names, report))
    kind = F.try_element_at(F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair]), F.col("inferred_type"))
    columns = materialize(types.select(
        F.col("upload_id").alias("dataset_id"), (F.col("column_no") - 1).alias("pos"), "column_name", "inferred_type", kind.alias("kind")), "upload-columns")
    lines = records.where("row_no > 0").select(F.col("upload_id").alias("dataset_id"), F.col("row_no").alias("line_id"), "fields")
    lines = lines.join(_arrays(columns, "inferred_type"), "dataset_id")
    lines = lines.withColumn("written", F.transform("inferred_type", lambda t, i: null_tokens(F.get("fields", i))))
    rows = lines.select("dataset_id", "line_id", "written", F.zip_with("written", "inferred_type", _typed_text).alias("cells"))
    return materialize(rows, "upload-lines"), columns


def combine_tables(rows: DataFrame, columns: DataFrame, received: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Uploads with the same set of column names as one table each.

    ``received``: dataset_id and ``received_at``. Returns the lines that stay
    (``table_id``, dataset_id, line_id, ``cells`` in order of the column names),
    the first of all equal ones, and the tables' columns (``table_id``, ``pos``,
    ``column_name``, ``inferred_type``). A table's types fit its cells in all uploads.
    """
    named = columns.groupBy("dataset_id").agg(F.array_sort(F.collect_list(F.struct("column_name", "pos"))).alias("c"))
    named = named.select("dataset_id", F.col("c.column_name").alias("names"), F.col("c.pos").alias("places"))
    tables = named.join(named.groupBy("names").agg(F.min("dataset_id").alias("table_id")), "names")
    lines = rows.join(tables, "dataset_id").withColumn("cells", F.transform("places", lambda i: F.get("written", i)))
    lines = materialize(lines.select("table_id", "dataset_id", "line_id", "names", "cells"), "aligned-lines")
    cells = lines.select("table_id", "names", F.posexplode("cells").alias("pos", "value"))
    types = cells.groupBy("table_id", "pos", F.get("names", "pos").alias("column_name")).agg(type_counts(F.col("value")).alias("counts"))
    types = materialize(types.select(F.col("table_id").alias("dataset_id"), "pos", "column_name", text_type(F.col("counts")).alias("inferred_type")), "table-types")
    typed = lines.join(_arrays(types, "inferred_type").withColumnRenamed("dataset_id", "table_id"), "table_id").join(received, "dataset_id")
    typed = typed.withColumn("cells", F.zip_with("cells", "inferred_type", _typed_text))
    first = typed.groupBy("table_id", "cells").agg(F.min(F.struct("received_at", "dataset_id", "line_id")).alias("first"))
    return first.select("table_id", "first.dataset_id", "first.line_id", "cells"), types.withColumnRenamed("dataset_id", "table_id")


def clean_uploads(rows: DataFrame, columns: DataFrame) -> CleanedUploads:
    """Profile every upload, recommend a recipe and run all of its steps."""
    profile = CellProfile(rows, columns.drop("inferred_type"), ["dataset_id"], "line_id")
    steps = materialize(plan_steps(profile.issues, profile.date_like(), ["dataset_id"]), "upload-steps")
    profile.unpersist()
    arrays = _arrays(columns, "column_name", "kind")
    state = arrays.select("dataset_id", F.col("column_name").alias("names"), F.map_from_arrays("column_name", "kind").alias("types"))
    return CleanedUploads(rows, columns, steps, run_cell_recipes(rows, steps, steps.select("dataset_id", "step_no"), state))


def typed_cells(kept: DataFrame) -> DataFrame:
    """One row per line and column that is left, its value in the column of its type."""
    cells = kept.select("dataset_id", "line_id", F.inline(F.arrays_zip("names", "tags", "cells")))
    tag = F.col("tags")
    return cells.select(
        "dataset_id", "line_id", F.col("names").alias("column_name"), F.when(~tag.isin("numeric", "datetime"), F.col("cells")).alias("text_value"),
        F.when(tag == "numeric", to_number("cells")).alias("number_value"),
        F.when(tag == "datetime", F.col("cells").try_cast("timestamp_ntz")).alias("time_value"))


def table_sizes(lines: DataFrame) -> DataFrame:
    """(dataset_id, rows, duplicates, missing) of lines held as ``cells``; lines without columns are no duplicates."""
    equal = lines.groupBy("dataset_id", "cells").agg(F.count(F.lit(1)).alias("n"))
    return equal.groupBy("dataset_id").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.size("cells") > 0, F.col("n") - 1).otherwise(0)).alias("duplicates"),
        F.sum(F.col("n") * F.size(F.filter("cells", lambda v: v.isNull()))).alias("missing"))


def compare_tables(cleaned: CleanedUploads, kept: DataFrame) -> DataFrame:
    """Size of every upload before and after cleaning, and the three checks of the result."""
    def side(lines: DataFrame, columns: DataFrame, name: str) -> DataFrame:
        both = columns.groupBy("dataset_id").agg(F.count(F.lit(1)).cast("int").alias("columns")).join(table_sizes(lines), "dataset_id", "full")
        return both.select("dataset_id", *[F.col(c).alias(f"{name}_{c}") for c in ("rows", "columns", "duplicates", "missing")])

    tags = cleaned.tags()
    out = side(cleaned.rows, tags, "raw").join(side(kept, tags.where(F.col("tag") != "dropped"), "clean"), "dataset_id", "left")
    out = out.fillna(0, [c for c in out.columns if c.startswith("clean_")])
    out = out.withColumn("loss_pct", (F.col("raw_rows") - F.col("clean_rows")) / F.col("raw_rows") * 100)
    return out.withColumns({
        "duplicates_status": F.when(F.col("clean_duplicates") > 0, "fail").otherwise("pass"),
        "missing_status": F.when(F.col("clean_missing") > 0, "warn").otherwise("pass"),
        "row_loss_status": F.when(F.col("loss_pct") > 30, "warn").otherwise("pass"),
        "overall_pass": F.col("clean_duplicates") == 0})


def repeated_lines(kept: DataFrame) -> DataFrame:
    """Lines equal to an earlier one in every column that is left: dataset_id, line_id, kept_line_id."""
    lines = kept.where(F.size("cells") > 0)
    first = lines.groupBy("dataset_id", "cells").agg(F.min("line_id").alias("kept_line_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return lines.join(first, ["dataset_id", "cells"]).where(F.col("line_id") > F.col("kept_line_id")).select("dataset_id", "line_id", "kept_line_id")


def changed_cells(cleaned: CleanedUploads) -> DataFrame:
    """Every cell that was filled, replaced, emptied or removed, with the value it had.

    A value that a conversion could read counts as that number or date, so a new
    type alone is no change.
    """
    steps = cleaned.run.steps.where("status = 'applied'")
    act = F.col("act")
    read = steps.groupBy("dataset_id", F.col("target").alias("column_name")).agg(
        F.bool_or(act == "strip").alias("stripped"), F.bool_or(act == "numeric").alias("read_number"), F.max(F.when(act == "datetime", F.col("fmt"))).alias("fmt"))
    columns = cleaned.tags().join(read, ["dataset_id", "column_name"], "left")
    after = cleaned.run.rows.select("dataset_id", "line_id", F.col("cells").alias("after"), F.col("removed_at").isNotNull().alias("gone"))
    cells = cleaned.rows.join(after, ["dataset_id", "line_id"])
    cells = cells.select("dataset_id", "line_id", "gone", F.posexplode(F.arrays_zip("written", "cells", "after")).alias("pos", "v"))
    cells = cells.select("dataset_id", "line_id", "gone", "pos", "v.*").join(columns, ["dataset_id", "pos"])
    cells = cells.withColumn("text", F.when(F.col("stripped"), strip_ws("written")).otherwise(F.col("written")))
    number, date = number_text(parse_numeric("text")), parse_date_by("text", "fmt").cast("string")
    before = (F.when((F.col("tag") == "numeric") & F.col("read_number"), number).when(F.col("tag") == "datetime", date).otherwise(F.col("cells")))
    had, has = F.col("written").isNotNull(), F.col("after").isNotNull()
    change = (F.when(had & (F.col("tag") == "dropped"), "column_dropped").when(had & F.col("gone"), "row_removed")
              .when((F.col("tag") == "dropped") | F.col("gone"), F.lit(None))
              .when(~had & has, "filled").when(had & ~has, "emptied").when(had & ~F.col("after").eqNullSafe(before), "replaced"))
    return cells.select("dataset_id", "line_id", "pos", "column_name", change.alias("change"), F.col("written").alias("old_value")).where("change is not null")
