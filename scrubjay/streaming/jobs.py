"""Streaming versions of the intake jobs.

Each job reads a table folder as a file stream (new Parquet files are new
input), keeps exactly-once results through its checkpoint, and is run here
with ``availableNow`` so that one call processes everything that has arrived
and stops.  Calling a job again resumes from its checkpoint: files already
processed are not read again, and every sink write is idempotent, so a replayed
micro-batch after a failure adds nothing.

* ``stream_ingest_staff_rows``: each micro-batch is merged into the staging
  table by line_id (anti-join, then one atomic append).
* ``stream_dataset_counts``, ``stream_customer_counts`` and ``stream_hourly_arrivals``: streaming
  deduplication by line_id (state in the state store, no watermark, so no line
  is dropped for lateness) feeding a streaming aggregation in complete mode;
  each trigger overwrites the small result table.
* ``stream_load_csv_uploads``: each micro-batch of files is parsed, files with
  an upload_id already loaded or quarantined are skipped, and the rest are
  appended to the cell table or the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from scrubjay.jobs.staging import STAFF_SCHEMA
from scrubjay.session import source_key, work_path
from scrubjay.sources.csv_text import csv_cells, csv_records, header_names, shape_report
from scrubjay.sources.staging import merge_lines, only_groups, read_staged
from scrubjay.sources.tables import CUSTOMER, STAFF, TableSpec, with_nan_as_null


def _stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one table: a folder of Parquet files, or a single file."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _disk_backed_state(spark: SparkSession) -> None:
    """Keep deduplication state in RocksDB (on local disk, checkpointed to the
    shared folder) unless the session already chose a state store: the set of
    line_ids seen grows with the data and must not live in executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _paths(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    base = work_path(spark, "streams", source_key(folder), name)
    return base + "/table", base + "/checkpoint"


def stream_ingest_staff_rows(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Continuously merge staff lines into a staging table, exactly once per line."""
    table, ckpt = _paths(spark, folder, "staff_staging")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_lines(batch.sparkSession, batch, table, STAFF, STAFF_SCHEMA)

    q = (_stream(spark, folder, STAFF.table, max_files).writeStream.foreachBatch(merge)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    _run(q)
    return read_staged(spark, table, STAFF, STAFF_SCHEMA)


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stream_dataset_counts(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Running per-dataset line and null counts over the staff line stream."""
    return _count_lines(spark, folder, STAFF, "dataset_counts", max_files)


def stream_customer_counts(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Running per-dataset line and null counts over the customer line stream; NaN counts as null."""
    return _count_lines(spark, folder, CUSTOMER, "customer_counts", max_files)


def _count_lines(spark: SparkSession, folder: str, spec: TableSpec, name: str, max_files: int | None) -> DataFrame:
    table, ckpt = _paths(spark, folder, name)
    _disk_backed_state(spark)
    lines = with_nan_as_null(_stream(spark, folder, spec.table, max_files), spec).dropDuplicates(["line_id"])
    counts = lines.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in spec.columns],
        F.max("loaded_at").alias("last_loaded_at"))
    q = (counts.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(table))
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(table)


def stream_hourly_arrivals(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines and datasets per loaded_at hour over both line streams."""
    table, ckpt = _paths(spark, folder, "hourly_arrivals")
    _disk_backed_state(spark)
    cols = ["dataset_id", "line_id", "loaded_at"]
    both = _stream(spark, folder, STAFF.table, max_files).select(*cols).unionByName(
        _stream(spark, folder, CUSTOMER.table, max_files).select(*cols))
    per = (both.dropDuplicates(["line_id"])
           .groupBy(F.window("loaded_at", "1 hour").start.alias("hour_start"), "dataset_id")
           .agg(F.count(F.lit(1)).alias("lines")))
    q = (per.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(table))
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(table).groupBy(F.col("hour_start").cast("timestamp_ntz").alias("hour_start")).agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("datasets"))


CELLS_SCHEMA = "row_no long, column_no int, column_name string, value string, upload_id long"


def stream_load_csv_uploads(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Load arriving CSV files once each into the cell table, quarantining bad ones."""
    base = work_path(spark, "streams", source_key(folder), "csv_uploads")
    cells_path, quarantine, ckpt = base + "/cells", base + "/quarantine", base + "/checkpoint"

    def load(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        seen = None
        for path, schema in ((cells_path, CELLS_SCHEMA), (quarantine, "upload_id long")):
            try:
                ids = only_groups(s.read.schema(schema).parquet(path), batch, "upload_id").select("upload_id").distinct()
            except AnalysisException:
                continue
            seen = ids if seen is None else seen.unionByName(ids)
        fresh = batch.dropDuplicates(["upload_id"])
        if seen is not None:
            fresh = fresh.join(seen, "upload_id", "left_anti")
        records = csv_records(fresh).persist()
        names = header_names(records)
        report = shape_report(records, names).persist()
        report.where(F.col("status") == "rejected").select("upload_id").write.mode("append").parquet(quarantine)
        cells = csv_cells(records, names, report)
        cells.write.mode("append").partitionBy("upload_id").parquet(cells_path)
        report.unpersist()
        records.unpersist()

    q = (_stream(spark, folder, "csv_uploads", max_files).writeStream.foreachBatch(load)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    _run(q)
    try:
        stored = spark.read.schema(CELLS_SCHEMA).parquet(cells_path)
    except AnalysisException:
        stored = spark.createDataFrame([], CELLS_SCHEMA)
    return stored.select("upload_id", "row_no", "column_no", "column_name", "value")
