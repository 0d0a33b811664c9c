"""The cleaning tools and profiler on small tables built here (odd rows included)."""

from __future__ import annotations

from datetime import datetime

from scrubjay.operators import cleaning
from scrubjay.plans.profile import TableProfile


def col(df, name):
    return [r[0] for r in df.select(name).collect()]


def test_drop_duplicates_keeps_first(spark):
    df = spark.createDataFrame([(4, "fig", 2), (9, "fig", 2), (7, "fig", None), (8, "fig", None), (5, "Fig", 2)], "rid long, fruit string, n long")
    out = cleaning.drop_duplicates(df, ["fruit", "n"], order="rid")
    assert sorted(col(out, "rid")) == [4, 5, 7]


def test_fills(spark):
    heights = spark.createDataFrame([(1.0,), (2.0,), (2.5,), (8.5,), (None,), (float("nan"),)], "height double")
    assert sorted(col(cleaning.fill_missing(heights, "height", "median"), "height")) == [1.0, 2.0, 2.25, 2.25, 2.5, 8.5]
    assert sorted(col(cleaning.fill_missing(heights, "height", "mean"), "height")) == [1.0, 2.0, 2.5, 3.5, 3.5, 8.5]
    trees = spark.createDataFrame([("yew",), ("elm",), ("oak",), ("elm",), ("yew",), (None,)], "tree string")
    assert col(cleaning.fill_missing(trees, "tree", "mode"), "tree").count("elm") == 3  # a tie goes to the smallest
    assert col(cleaning.fill_missing(trees, "tree", "constant", fill_value="?"), "tree")[-1] == "?"
    assert col(cleaning.fill_missing(trees, "tree", "constant"), "tree")[-1] == ""


def test_columns_without_numbers_keep_every_row(spark):
    df = spark.createDataFrame([(None, "low"), (None, "high")], "level double, word string")
    for column in df.columns:
        assert cleaning.fill_missing(df, column, "median").collect() == df.collect()
        assert cleaning.remove_outliers(df, column).collect() == df.collect()


def test_fill_per_group(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (1, None), (2, 10.0), (2, None), (3, None)], "g int, x double")
    out = {(r.g, r.x) for r in cleaning.fill_missing(df, "x", "median", by=["g"]).collect()}
    assert out == {(1, 1.0), (1, 3.0), (1, 2.0), (2, 10.0), (3, None)}


def test_coerce_numeric_and_words(spark):
    readings = {" 3.5e2 ": 350.0, "Nine hundred and four": 904.0, "-17": -17.0, "12 apples": None, "": None}
    df = spark.createDataFrame([(text,) for text in readings], "weight string")
    assert col(cleaning.coerce_type(df, "weight", "numeric"), "weight") == list(readings.values())


def test_whole_numbers_stay_exact(spark):
    df = spark.createDataFrame([("9007199254740993",), (" 12.0",), ("six",), ("none",), (None,)], "n string")
    out = cleaning.coerce_type(df, "n", "numeric")
    assert out.dtypes == [("n", "bigint")] and col(out, "n") == [9007199254740993, 12, 6, None, None]
    assert cleaning.coerce_type(df.where("n = 'none'"), "n", "numeric").dtypes == [("n", "double")]


def test_times_of_day_are_kept_in_any_zone(spark):
    # The clocks of New York skip the hour from 2 to 3 on this day.
    texts = ["2024-03-10 02:30:00", "2024-03-10T23:59:59.25", "2024-03-10", "2024-13-10 02:30:00", None]
    df = spark.createDataFrame(list(enumerate(texts)), "place long, seen string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out = cleaning.coerce_type(df, "seen", "datetime", order="place").orderBy("place")
            assert col(out, "seen") == [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 23, 59, 59, 250000), None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_coerce_datetime(spark):
    # The first readable value sets the format: day first here, so the last two do not fit.
    texts = ["soon", "31.12.1999", "1.2.2003", "2003.2.1", "2.31.2003"]
    df = spark.createDataFrame(list(enumerate(texts)), "place long, due string")
    out = cleaning.coerce_type(df, "due", "datetime", order="place").orderBy("place")
    assert dict(out.dtypes)["due"] == "timestamp_ntz"
    assert col(out, "due") == [None, datetime(1999, 12, 31), datetime(2003, 2, 1), None, None]


def test_strip_and_standardize(spark):
    ports = spark.createDataFrame([("\tPort\u00a0 Said\n", 4), ("port said", 7), (None, 9)], "port string, berths long")
    stripped = cleaning.strip_whitespace(ports, "port")
    assert col(stripped, "port") == ["Port Said", "port said", None]
    assert col(cleaning.standardize_text(stripped, "port", "lower"), "port") == ["port said", "port said", None]
    for unchanged in (cleaning.strip_whitespace(ports, "berths"), cleaning.standardize_text(ports, "port", "backwards")):
        assert unchanged.collect() == ports.collect()


def test_remove_outliers(spark):
    # Quartiles 2 and 4 put the fences at -1 and 7, which belong to the inside.
    df = spark.createDataFrame([(v,) for v in [-2, -1, 2, 2, 3, 4, 4, 7, 8, None]], "depth long")
    fences = cleaning.outlier_fences(df, "depth").first()
    assert (fences.lower, fences.upper) == (-1.0, 7.0)
    assert col(cleaning.remove_outliers(df, "depth"), "depth") == [-1, 2, 2, 3, 4, 4, 7, None]
    level = spark.createDataFrame([(6,)] * 9 + [(600,)], "depth long")
    assert cleaning.remove_outliers(level, "depth").count() == 10  # no spread, no fences


def test_drop_column_exact_name(spark):
    df = spark.createDataFrame([("x", 1)], "name string, id long")
    assert cleaning.drop_column(df, "id").columns == ["name"]
    assert cleaning.drop_column(df, "ID").columns == ["name", "id"]


def test_unknown_column_is_a_no_op(spark):
    df = spark.createDataFrame([("x",)], "a string")
    for op, kw in [("fill_missing", {"strategy": "mode"}), ("coerce_type", {"to": "numeric"}),
                   ("strip_whitespace", {}), ("remove_outliers", {})]:
        assert cleaning.apply_tool(df, op, "nope", **kw).collect() == df.collect()


def issues_of(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [(r.column_name, r.issue) for r in TableProfile(df).issues.orderBy("seq").collect()]


def test_profile_cases(spark):
    # One column for each rule, on its boundary: exactly half numbers, exactly nine tenths null, a copy of one row.
    rows = [(str(i) if i % 2 else "n" + "abcdefghij"[i // 2], None if i else "only", i % 3) for i in range(10)]
    found = issues_of(spark, rows, "code string, memo string, part long")
    assert ("code", "numbers_stored_as_text") in found and ("memo", "nearly_empty") in found
    assert not any(column == "part" for column, _ in found) and (None, "duplicate_rows") not in found
    assert (None, "duplicate_rows") in issues_of(spark, [*rows, rows[4]], "code string, memo string, part long")
    assert issues_of(spark, [("Ab", 1), ("aB", 2), ("cd", 2)], "tag string, part long") == [("tag", "mixed_case")]
