"""Streaming jobs over a table split into several files equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scrubjay.jobs import staging, uploads
from scrubjay.sources.tables import CUSTOMER, STAFF, lines, with_nan_as_null
from scrubjay.streaming import jobs as streams
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def split_folder(spark, data_root):
    """sf0.01 staff, customer and upload tables rewritten as several files each,
    shuffled, with a redelivered slice of lines in a later file."""
    src = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="scrubjay-stream-")
    for table in ("staff_rows", "customer_rows", "csv_uploads"):
        df = spark.read.parquet(f"{src}/{table}.parquet")
        df.repartition(4).write.parquet(f"{out}/{table}.parquet")
        if table != "csv_uploads":
            df.sample(fraction=0.05, seed=3).write.mode("append").parquet(f"{out}/{table}.parquet")
    return src, out


def test_stream_ingest_equals_batch(spark, split_folder):
    src, folder = split_folder
    got = streams.stream_ingest_staff_rows(spark, folder, max_files=2)
    want = staging.ingest_staff_rows(spark, src)
    assert rows_of(got.collect()) == rows_of(want.collect())
    again = streams.stream_ingest_staff_rows(spark, folder, max_files=2)
    assert again.count() == want.count()


def test_stream_counts(spark, split_folder):
    src, folder = split_folder
    got = streams.stream_dataset_counts(spark, folder, max_files=2)
    df = lines(spark, src, STAFF)
    want = df.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in STAFF.columns],
        F.max("loaded_at").alias("last_loaded_at"))
    assert rows_of(got.select(*want.columns).collect()) == rows_of(want.collect())


def test_stream_customer_counts(spark, split_folder):
    src, folder = split_folder
    got = streams.stream_customer_counts(spark, folder, max_files=2)
    want = with_nan_as_null(lines(spark, src, CUSTOMER), CUSTOMER).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in CUSTOMER.columns],
        F.max("loaded_at").alias("last_loaded_at"))
    assert got.columns == want.columns and rows_of(got.collect()) == rows_of(want.collect())


def test_stream_hourly(spark, split_folder):
    src, folder = split_folder
    got = streams.stream_hourly_arrivals(spark, folder, max_files=2)
    both = lines(spark, src, STAFF).select("dataset_id", "line_id", "loaded_at").unionByName(
        spark.read.parquet(f"{src}/customer_rows.parquet").select("dataset_id", "line_id", "loaded_at").dropDuplicates(["line_id"]))
    want = both.groupBy(F.date_trunc("hour", "loaded_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("dataset_id").alias("datasets"))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_stream_csv_equals_batch(spark, split_folder):
    src, folder = split_folder
    got = streams.stream_load_csv_uploads(spark, folder, max_files=1)
    want = uploads.load_csv_uploads(spark, src)
    assert rows_of(got.collect()) == rows_of(want.collect())
