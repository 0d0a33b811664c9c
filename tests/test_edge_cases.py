"""Small cases that once gave wrong results. All inputs are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from scrubjay.functions.expressions import title_case
from scrubjay.jobs.recipes import recipe_execution_log
from scrubjay.jobs.refresh import refresh_changed_profiles
from scrubjay.operators.ordered import position_in_group
from scrubjay.plans.profile import TableProfile
from scrubjay.sources.csv_text import csv_cells, csv_records, column_types, header_names, shape_report


def test_positions_do_not_depend_on_sampled_bounds(spark):
    spark.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", "1")
    try:
        df = spark.range(3000, numPartitions=7).select((F.col("id") % 4).alias("g"), F.xxhash64("id").alias("x"))
        rows = position_in_group(df, ["g"], "x", "place").orderBy("g", "x").collect()
    finally:
        spark.conf.unset("spark.sql.execution.rangeExchange.sampleSizePerPartition")
    assert [r.place for r in rows] == list(range(1, 751)) * 4


def test_title_case_of_letters_that_change_length(spark):
    df = spark.createDataFrame([("\u00dfeta o'neil",), ("\u01c6ungla A1B",)], "name string")
    assert [r[0] for r in df.select(title_case("name")).collect()] == ["\u00df".title() + "eta O'Neil", "\u01c5ungla A1B"]


def test_odd_csv_bodies(spark):
    bodies = ["a\n" + "y" * 200_000 + "\n", "", 'b\n""\n7\n', 'n\n"12\n"\n']
    records = csv_records(spark.createDataFrame(list(enumerate(bodies)), "upload_id long, body string")).persist()
    names = header_names(records)
    report = shape_report(records, names)
    assert {r.upload_id: (r.column_count, r.data_lines, r.status) for r in report.collect()} == {
        0: (1, 1, "loaded"), 1: (0, 0, "loaded"), 2: (1, 2, "loaded"), 3: (1, 1, "loaded")}
    cells = csv_cells(records, names, report)
    assert {(r.upload_id, len(r.value or "")) for r in cells.collect()} == {(0, 200_000), (2, 0), (2, 1), (3, 3)}
    assert {r.upload_id: r.inferred_type for r in column_types(cells).collect()} == {0: "text", 2: "integer", 3: "integer"}


def test_padding_around_numbers_in_csv_files(spark):
    columns = {"spaces": [" 12 ", "7"], "tab": ["\t1.5", "2"], "wide": ["\u00a012", "7"], "endless": [" inf", "1"], "flag": [" True", "True"]}
    body = ",".join(columns) + "\n" + "".join(",".join(line) + "\n" for line in zip(*columns.values()))
    records = csv_records(spark.createDataFrame([(1, body)], "upload_id long, body string"))
    names = header_names(records)
    types = column_types(csv_cells(records, names, shape_report(records, names))).collect()
    assert {r.column_name: r.inferred_type for r in types} == {"spaces": "integer", "tab": "float", "wide": "text", "endless": "text", "flag": "text"}


def test_repeated_csv_names_differ_from_all_others(spark):
    headers = ["a,a,a.1", "a,a.1,a,a,a.3", ",Unnamed: 0,Unnamed: 0"]
    records = csv_records(spark.createDataFrame(list(enumerate(headers)), "upload_id long, body string"))
    found = [[], [], []]
    for row in header_names(records).orderBy("upload_id", "column_no").collect():
        found[row.upload_id].append(row.column_name)
    assert found == [["a", "a.2", "a.1"], ["a", "a.1", "a.2", "a.4", "a.3"], ["Unnamed: 0.2", "Unnamed: 0", "Unnamed: 0.1"]]


def test_late_lines_are_profiled(spark, tmp_path):
    schema = ("dataset_id long, line_id long, loaded_at timestamp_ntz, employee_id long, name string, department string, "
              "salary string, hire_date string")
    table = str(tmp_path / "staff_rows.parquet")

    def load(day: int, line: int, name: str | None) -> None:
        row = spark.sql(f"select timestamp_ntz'2026-01-{day:02d} 00:00:00' t").first().t
        spark.createDataFrame([(1, line, row, line, name, "x", "5", "z")], schema).write.mode("append").parquet(table)

    load(9, 1, "Ann")
    load(9, 2, "Bea")
    first = refresh_changed_profiles(spark, str(tmp_path)).collect()
    load(3, 3, None)
    spark.catalog.refreshByPath(table)
    later = refresh_changed_profiles(spark, str(tmp_path)).collect()
    missing = lambda rows: [r for r in rows if (r.column_name, r.issue) == ("name", "missing_values")]
    assert not missing(first) and missing(later)


def test_audit_log_is_written(spark, data_root):
    log = recipe_execution_log(spark, f"{data_root}/sf0.001")
    assert log.inputFiles() and log.count() == spark.read.parquet(f"{data_root}/sf0.001/recipe_steps.parquet").count()


def test_whole_numbers_beyond_double_precision_stay_distinct(spark):
    table = spark.createDataFrame([(2**53 + i, float(i)) for i in range(10)], "id long, x double")
    ratios = {r.column_name: r.ratio for r in TableProfile(table).id_like.collect()}
    assert ratios == {"id": 1.0, "x": 1.0}
