"""CSV files held as text: tokenising, column naming, cells and type inference.

The uploads table stores each raw CSV file as one text value.  A small
per-file tokenizer (Python's ``csv`` module, run Arrow-batched inside
``mapInPandas`` on the executors) turns a body into records, honouring quoted
commas, doubled quotes, quoted line breaks and CRLF.  Everything after that is
Spark: header naming, missing-value tokens, short-line padding, rejection of
files with over-long lines and type inference are column expressions, joins
and aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.functions.expressions import MISSING_TOKENS

RECORD_SCHEMA = "upload_id long, row_no long, fields array<string>"

BOOLEAN_WORDS = ["True", "TRUE", "true", "False", "FALSE", "false"]
# Numbers may have spaces, tabs and line breaks around their digits; infinity and booleans may not.
INTEGER_PATTERN = r"^[ \t\r\n]*[+-]?\d+[ \t\r\n]*\z"
FLOAT_PATTERN = r"(?i)^([ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[ \t\r\n]*|[+-]?inf(inity)?)\z"


def csv_records(uploads: DataFrame) -> DataFrame:
    """(upload_id, row_no, fields): row_no 0 is the header, data lines from 1.

    The tokenizer is defined inside this function so that it is shipped to
    the executors by value and needs no installed package there.
    """

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import csv as _csv
        import io as _io

        import pandas as _pd

        _csv.field_size_limit(2**31 - 1)  # no limit in practice; Python's own would fail the whole job
        for batch in batches:
            ids, nos, fields = [], [], []
            for upload_id, body in zip(batch["upload_id"], batch["body"]):
                body = body or ""
                if body.startswith("\ufeff"):
                    body = body[1:]
                row_no = 0
                for rec in _csv.reader(_io.StringIO(body, newline="")):
                    if not rec or (len(rec) == 1 and rec[0] and not rec[0].strip(" \t")):
                        continue
                    ids.append(upload_id)
                    nos.append(row_no)
                    fields.append(rec)
                    row_no += 1
                if not row_no:  # an empty file has a header without names
                    ids.append(upload_id)
                    nos.append(0)
                    fields.append([])
            yield _pd.DataFrame({"upload_id": _pd.Series(ids, dtype="int64"),
                                 "row_no": _pd.Series(nos, dtype="int64"),
                                 "fields": _pd.Series(fields, dtype="object")})

    return uploads.select("upload_id", "body").mapInPandas(tokenize, RECORD_SCHEMA)


def header_names(records: DataFrame) -> DataFrame:
    """(upload_id, column_no, written, column_name) with the loader's renaming.

    An empty name becomes ``Unnamed: i`` (0-based position). Of equal names the
    first one stays, written ones before filled-in ones; each other gets the
    lowest of ``.1``, ``.2``, ... that no other name has (a, a, a.1 gives
    a, a.2, a.1). Windows here range over one file's header cells only.
    """
    head = records.where(F.col("row_no") == 0).select("upload_id", F.posexplode("fields").alias("i", "written"))
    base = F.when(F.col("written") == "", F.concat(F.lit("Unnamed: "), F.col("i").cast("string"))).otherwise(F.col("written"))
    head = head.withColumn("__base", base)
    order = Window.partitionBy("upload_id", "__base").orderBy(F.col("written") == "", "i")
    head = head.withColumn("__rep", F.row_number().over(order) - 1)
    numbered = r"(?s)^(.*)\.([1-9][0-9]{0,8})\z"
    taken = head.where(F.col("__base").rlike(numbered)).groupBy(
        "upload_id", F.regexp_extract("__base", numbered, 1).alias("__base")
    ).agg(F.collect_set(F.regexp_extract("__base", numbered, 2).cast("int")).alias("__taken"))
    head = head.join(taken, ["upload_id", "__base"], "left")
    used = F.coalesce("__taken", F.array().cast("array<int>"))
    free = F.filter(F.sequence(F.lit(1), F.col("__rep") + F.size(used) + 1), lambda k: ~F.array_contains(used, k))
    number = F.get(free, F.col("__rep") - 1).cast("string")
    name = F.when(F.col("__rep") > 0, F.concat(F.col("__base"), F.lit("."), number)).otherwise(F.col("__base"))
    return head.select("upload_id", (F.col("i") + 1).cast("int").alias("column_no"), "written", name.alias("column_name"))


def shape_report(records: DataFrame, names: DataFrame) -> DataFrame:
    """Per upload: column_count, renamed, data_lines, short_lines, long_lines, status."""
    renamed = names.groupBy("upload_id").agg(F.count_if(F.col("written") != F.col("column_name")).cast("int").alias("renamed"))
    hdr = records.where(F.col("row_no") == 0).select("upload_id", F.size("fields").alias("column_count"))
    hdr = hdr.join(renamed, "upload_id", "left").fillna(0, ["renamed"])
    data = records.where(F.col("row_no") > 0).join(hdr.select("upload_id", "column_count"), "upload_id")
    n = F.size("fields")
    lines = data.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(n < F.col("column_count")).alias("short_lines"),
        F.count_if(n > F.col("column_count")).alias("long_lines"))
    out = hdr.join(lines, "upload_id", "left").fillna(0, ["data_lines", "short_lines", "long_lines"])
    status = F.when(F.col("long_lines") > 0, "rejected").otherwise("loaded")
    return out.select("upload_id", "column_count", "renamed", "data_lines", "short_lines", "long_lines", status.alias("status"))


def csv_cells(records: DataFrame, names: DataFrame, report: DataFrame) -> DataFrame:
    """(upload_id, row_no, column_no, column_name, value) for loadable uploads.

    Short lines are padded with nulls; a field equal to a missing-value token
    is null; rejected uploads give no rows.
    """
    ok = report.where(F.col("status") == "loaded").select("upload_id")
    data = records.where(F.col("row_no") > 0).join(ok, "upload_id", "left_semi")
    cells = data.join(names.select("upload_id", "column_no", "column_name"), "upload_id")
    raw = F.get(F.col("fields"), F.col("column_no") - 1)
    value = F.when(~raw.isin(MISSING_TOKENS), raw)
    return cells.select("upload_id", "row_no", "column_no", "column_name", value.alias("value"))


def type_counts(v: Column) -> Column:
    """Aggregate: how many non-null texts there are, and how many fit each type."""
    return F.struct(
        F.count(v).alias("n"),
        F.count_if(v.isin(BOOLEAN_WORDS)).alias("b"),
        F.count_if(v.rlike(INTEGER_PATTERN) & v.try_cast("long").isNotNull()).alias("i"),
        F.count_if(v.rlike(FLOAT_PATTERN)).alias("f"))


def text_type(counts: Column) -> Column:
    """The type that every counted text fits, from ``type_counts``."""
    n = counts["n"]
    return (F.when(n == 0, "float").when(counts["b"] == n, "boolean")
            .when(counts["i"] == n, "integer").when(counts["f"] == n, "float").otherwise("text"))


def column_types(cells: DataFrame) -> DataFrame:
    """(upload_id, column_no, column_name, inferred_type) over non-null cells."""
    agg = cells.groupBy("upload_id", "column_no", "column_name").agg(type_counts(F.col("value")).alias("counts"))
    return agg.select("upload_id", "column_no", "column_name", text_type(F.col("counts")).alias("inferred_type"))
