"""CSV files on storage: read into a typed DataFrame, write back out.

``read_csv`` lets Spark's CSV reader parse the files as text columns, then
applies the missing-value tokens and one type per column over all files.
``write_csv`` writes with Spark's CSV writer set up so that text is written
unchanged: no trimming, quotes doubled inside quoted fields, nulls as empty
fields, a header line.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from scrubjay.functions.expressions import null_tokens
from scrubjay.operators.common import ref
from scrubjay.sources.csv_text import BOOLEAN_WORDS, text_type, type_counts

SPARK_TYPES = {"integer": "bigint", "float": "double", "boolean": "boolean", "text": "string"}
CORRUPT = "_corrupt_record"


def _typed(value: Column, kind: str) -> Column:
    if kind == "boolean":
        return F.when(value.isNotNull(), value.isin([w for w in BOOLEAN_WORDS if w.lower() == "true"]))
    return value.try_cast(SPARK_TYPES[kind])


def unique_names(written: list[str | None]) -> list[str]:
    """Column names of a header, each different even with letter case ignored.

    An empty name becomes ``Unnamed: i`` (0-based position). Of equal names the
    first one stays, written ones before filled-in ones; each other gets the
    lowest of ``.1``, ``.2``, ... that is free.
    """
    names = [name or f"Unnamed: {i}" for i, name in enumerate(written)]
    taken, seen = {name.lower() for name in names}, {"_row_id", CORRUPT}
    for i in sorted(range(len(names)), key=lambda i: not written[i]):
        if names[i].lower() in seen:
            names[i] = next(name for k in count(1) if (name := f"{names[i]}.{k}").lower() not in taken)
            taken.add(names[i].lower())
        seen.add(names[i].lower())
    return names


def _require_one_header(lines: DataFrame, header: list[str | None], path: str) -> None:
    """Raise an error unless the first line of every file equals ``header``."""
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place")
    placed = lines.select("_metadata.file_path", place, F.struct(*lines.columns).alias("line"))
    heads = placed.groupBy("file_path").agg(F.min_by("line", "place").alias("head"))
    same = F.lit(True)
    for column, name in zip(lines.columns, header):
        same &= F.col(f"head.{column}").eqNullSafe(F.lit(name))
    if not heads.where(~same).isEmpty():
        raise ValueError(f"the CSV files have different headers ({path})")


def read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV files sharing one header into a DataFrame with inferred types.

    Adds ``_row_id`` (file, then line) for order-dependent tools.  Short lines
    end in nulls.  Repeated and empty names are changed as by ``unique_names``.
    A header that differs between files raises an error, as does a line with
    more fields than the header.

    One task streams through each file, as line breaks may stand inside quotes.
    Where none do, ``multi_line=False`` lets Spark split large files.
    """
    options = {"multiLine": multi_line, "quote": '"', "escape": '"'}
    lines = spark.read.options(**options).csv(path)
    header = list(lines.first() or [])
    names = unique_names(header)
    if names != header:  # Spark can compare files with usable names only
        _require_one_header(lines, header, path)
    schema = StructType()
    for name in [*names, CORRUPT]:
        schema = schema.add(name, StringType())
    reader = spark.read.options(**options, header=True)
    raw = reader.options(enforceSchema=names != header, columnNameOfCorruptRecord=CORRUPT).schema(schema).csv(path)
    # Spark reports lines of any other length; separators outside quotes tell the long ones.
    separators = F.length(F.regexp_replace(F.regexp_replace(CORRUPT, '"[^"]*+"', ""), "[^,]++", ""))
    checked = F.when(separators >= len(names), F.raise_error(F.lit(f"a CSV line has more fields than its header ({path})")))
    row_id = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"))
    cells = raw.select(row_id.alias("_row_id"), checked.cast("string").alias(CORRUPT), *[null_tokens(ref(c)).alias(c) for c in names])
    counts = cells.agg(F.max(CORRUPT).alias("refused"), *[type_counts(ref(c)).alias(f"c{i}") for i, c in enumerate(names)])
    # Reading "refused" too makes Spark check every line.
    *kinds, _ = counts.select(*[text_type(F.col(f"c{i}")) for i in range(len(names))], "refused").first()
    return cells.select("_row_id", *[_typed(ref(c), kind).alias(c) for c, kind in zip(names, kinds)])


def write_csv(df: DataFrame, path: str, order: str | None = None) -> None:
    """Write ``df`` as UTF-8 CSV with a header; text is written unchanged."""
    out = df.drop("_row_id") if order is None else df.orderBy(order).drop(order)
    (out.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("nullValue", "")
     .csv(path))
