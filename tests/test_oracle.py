"""Jobs against DuckDB statements of what they return, on real and odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from scrubjay.jobs import cells, census, profiling, recipes, validation
from tests.conftest import rows_of

MODULES = [cells, census, profiling, recipes, validation]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m) if name.endswith("_SQL") and not name.startswith("_")]
TABLES = ["datasets", "staff_rows", "customer_rows", "recipe_steps", "approvals", "events"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_job_matches_oracle(spark, data_root, scale, module, job):
    folder = os.path.join(data_root, scale)
    got = getattr(module, job)(spark, folder)
    expected = duck(folder, getattr(module, job.upper() + "_SQL"))
    assert rows_of(got.collect()) == rows_of(expected)
