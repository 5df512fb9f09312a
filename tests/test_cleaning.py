"""Null filling, validation and latest-row selection."""

import datetime

from pyspark.sql import functions as F

from tidelake.operators.cleaning import (
    dedupe_dimension,
    fill_numeric_nulls,
    latest_case_revision,
    latest_per_key,
    latest_vaccination_record,
    validate_reports,
)
from tidelake.operators.upsert import merge_latest
from tests.helpers import rows

T = datetime.datetime


def test_fill_sets_null_and_nan_in_numeric_columns_only(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), None, None, None, (None, 1.0), [])],
        "a BIGINT, b DOUBLE, c INT, s STRING, d DATE, h STRUCT<x: DOUBLE, y: DOUBLE>, t ARRAY<STRING>",
    )
    r = fill_numeric_nulls(df).first()
    assert (r["a"], r["b"], r["c"]) == (0, 0.0, 0)
    assert r["s"] is None and r["d"] is None and r["h"]["x"] is None and r["t"] == []


def _cases(spark):
    return spark.createDataFrame(
        [
            ("AAA", "A1", "2021-01-01", 5, T(2021, 1, 2, 1)),
            ("AAA", "A1", "2021-01-01", 6, T(2021, 3, 1, 1)),
            ("AAA", "A1", "2021-01-01", 4, T(2021, 1, 5, 1)),
            ("AAA", "A1", "2021-01-01", 6, T(2021, 3, 1, 1)),
            ("AAA", "A1-OLD", "2021-01-02", 1, T(2021, 1, 3)),
            ("AAA", "A1", "2021-02-30", 1, T(2021, 3, 3)),
            ("AAA", "A1", "2021-01-03 ", 1, T(2021, 1, 4)),
            ("aaa", "A1", "n/a", None, T(2021, 1, 4)),
        ],
        "iso_code STRING, location_key STRING, date STRING, new_cases BIGINT, reported_at TIMESTAMP_NTZ",
    ).withColumn("new_deaths", F.lit(None).cast("bigint")).withColumn("total_cases", F.col("new_cases")).withColumn(
        "total_deaths", F.lit(0).cast("bigint")
    )


def test_latest_case_revision_keeps_the_last_publication(spark):
    got = {(r["location_key"], r["obs_date"]): (r["new_cases"], r["reported_at"]) for r in latest_case_revision(_cases(spark)).collect()}
    assert got == {
        ("A1", datetime.date(2021, 1, 1)): (6, T(2021, 3, 1, 1)),
        ("A1-OLD", datetime.date(2021, 1, 2)): (1, T(2021, 1, 3)),
    }


def test_validate_marks_each_row_once(spark):
    locations = spark.createDataFrame([("A1",), ("A1",), ("B1",)], "location_key STRING")
    out = validate_reports(_cases(spark), locations)
    assert out.count() == 8
    reasons = sorted((r["date"], r["location_key"], r["reject_reason"] or "") for r in out.collect())
    assert [x[2] for x in reasons].count("bad_date") == 3
    assert ("2021-01-02", "A1-OLD", "unknown_location") in reasons
    assert sum(1 for x in reasons if x[2] == "") == 4


def test_latest_vaccination_record_breaks_ties_by_record_id(spark):
    d = datetime.date(2021, 5, 1)
    df = spark.createDataFrame(
        [(1, "AAA", "A1", d, 10, T(2021, 5, 2)), (2, "AAA", "A1", d, 12, T(2021, 5, 3)), (3, "AAA", "A1", d, 11, T(2021, 5, 3))],
        "record_id BIGINT, iso_code STRING, location_key STRING, date DATE, total_vaccinations BIGINT, updated_at TIMESTAMP_NTZ",
    )
    (r,) = latest_vaccination_record(df).collect()
    assert (r["record_id"], r["total_vaccinations"]) == (3, 11)


def test_dimension_dedupe_prefers_fuller_lines_then_population(spark):
    df = spark.createDataFrame(
        [("AAA", "Asia", 5), ("AAA", "Asia", 5), ("AAA", None, None), ("BBB", "X", 1), ("BBB", "X", 9), (" bbb ", None, 3)],
        "iso_code STRING, continent STRING, population BIGINT",
    )
    got = sorted(tuple(r) for r in dedupe_dimension(df, "iso_code", "population").collect())
    assert got == [(" bbb ", None, 3), ("AAA", "Asia", 5), ("BBB", "X", 9)]


def test_latest_per_key_matches_brute_force(spark):
    data = [(k % 5, k % 3, k) for k in range(40)]
    df = spark.createDataFrame(data, "a INT, b INT, v INT")
    got = {(r["a"], r["b"]): r["v"] for r in latest_per_key(df, ["a", "b"], [F.col("v")]).collect()}
    expected = {}
    for a, b, v in data:
        expected[(a, b)] = max(expected.get((a, b), v), v)
    assert got == expected


def test_merge_prefers_later_then_incoming_and_is_idempotent(spark):
    schema = "k STRING, at INT, v STRING"
    table = spark.createDataFrame([("a", 5, "old"), ("b", 5, "keep"), ("c", 1, "c0")], schema)
    batch = spark.createDataFrame([("a", 5, "new"), ("b", 4, "late"), ("d", 2, "d0")], schema)
    once = merge_latest(table, batch, ["k"], "at")
    twice = merge_latest(once, batch, ["k"], "at")
    expected = {("a", 5, "new"), ("b", 5, "keep"), ("c", 1, "c0"), ("d", 2, "d0")}
    assert {tuple(r) for r in once.collect()} == expected
    assert rows(twice) == rows(once)


def test_latest_row_is_shuffled_with_each_value_once(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", None, "z")], "k STRING, at LONG, note STRING")
    latest = latest_per_key(df, ["k"], ["at"])
    assert sorted(map(tuple, latest.collect())) == [("a", 2, "y"), ("b", None, "z")]
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    (step,) = [line for line in plan.splitlines() if "Aggregate" in line]
    assert step.count("at#") == 1


def test_latest_row_may_hold_a_map(spark):
    df = spark.createDataFrame([("a", 1, {"n": 1}), ("a", 2, {"n": 2})], "k STRING, at LONG, tags MAP<STRING, INT>")
    assert [tuple(r) for r in latest_per_key(df, ["k"], ["at"]).collect()] == [("a", 2, {"n": 2})]
