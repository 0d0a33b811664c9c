"""Staging ingest, incremental profile refresh and real CSV uploads."""

from __future__ import annotations

import io
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scrubjay.jobs import cells, profiling, refresh, staging, uploads
from tests import bruteforce as B
from tests.conftest import rows_of


def test_ingest_matches_rules(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = pd.read_parquet(f"{folder}/customer_rows.parquet").drop_duplicates("line_id")
    raw = raw.astype(object).where(raw.notna(), None)
    text = ["customer_name", "product_code", "city", "department", "salary", "order_date", "status", "notes"]
    want = []
    for r in raw.itertuples(index=False):
        d = r._asdict()
        for c in text:
            if d[c] in B.TOKENS:
                d[c] = None
        want.append(tuple(d.values()))
    got = staging.ingest_customer_rows(spark, folder)
    assert got.columns == list(raw.columns)
    assert rows_of(got.collect()) == rows_of(want)
    assert staging.ingest_customer_rows(spark, folder).count() == len(want)


def test_drop_notes_column(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = cells.drop_notes_column(spark, folder)
    assert "notes" not in got.columns and got.count() == pd.read_parquet(f"{folder}/customer_rows.parquet").line_id.nunique()


@pytest.mark.parametrize("table, refreshed, profiled", [
    ("staff_rows", refresh.refresh_changed_profiles, profiling.profile_datasets),
    ("customer_rows", refresh.refresh_changed_customer_profiles, profiling.profile_customer_datasets)])
def test_refresh_follows_new_lines(spark, data_root, table, refreshed, profiled):
    src = os.path.join(data_root, "sf0.01")
    folder = tempfile.mkdtemp(prefix="scrubjay-refresh-")
    rows = spark.read.parquet(f"{src}/{table}.parquet")
    cut = rows.selectExpr("percentile_approx(loaded_at, 0.6)").first()[0]
    rows.where(rows.loaded_at <= cut).write.parquet(f"{folder}/{table}.parquet")
    first = refreshed(spark, folder)
    assert rows_of(first.collect()) == rows_of(profiled(spark, folder).collect())
    rows.where(rows.loaded_at > cut).write.mode("append").parquet(f"{folder}/{table}.parquet")
    second = refreshed(spark, folder)
    assert rows_of(second.collect()) == rows_of(profiled(spark, src).collect())
    again = refreshed(spark, folder)
    assert rows_of(again.collect()) == rows_of(second.collect())


def test_real_uploads_against_pandas(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    bodies = pd.read_parquet(f"{folder}/csv_uploads.parquet")
    report = {r.upload_id: r for r in uploads.csv_upload_shape_report(spark, folder).collect()}
    got = uploads.load_csv_uploads(spark, folder)
    for r in bodies.itertuples():
        try:
            frame = pd.read_csv(io.StringIO(r.body.lstrip("﻿")), dtype=str)
        except pd.errors.ParserError:
            assert report[r.upload_id].status == "rejected"
            continue
        if report[r.upload_id].status == "rejected":
            continue
        want = [(i, j, name, None if pd.isna(v) else v)
                for i, row in enumerate(frame.itertuples(index=False), start=1)
                for j, (name, v) in enumerate(zip(frame.columns, row), start=1)]
        have = got.where(f"upload_id = {r.upload_id}").select("row_no", "column_no", "column_name", "value").collect()
        assert rows_of(have) == rows_of(want), r.upload_id


def test_long_uploads_are_written_by_several_tasks(spark, data_root, tmp_path):
    table = spark.read.parquet(f"{data_root}/sf0.001/csv_uploads.parquet").limit(1)
    body = "n\n" + "\n".join(map(str, range(200_000)))
    table.withColumn("body", F.lit(body)).write.parquet(str(tmp_path / "csv_uploads.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = uploads.load_csv_uploads(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got.count() == got.select("row_no").distinct().count() == 200_000
    assert len(got.inputFiles()) > 1
