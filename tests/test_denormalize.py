"""The dimension-and-two-facts join: key alignment, multiplicity, column order, clashes."""

import datetime

import pytest

from tidelake.operators.denormalize import align_key_types, denormalize
from tests.helpers import rows


def _inputs(spark):
    dim = spark.createDataFrame(
        [("AAA", "Asia", 10), ("AAA", "Asia", 10), ("BBB", None, None), ("CCC", "Europe", 5)],
        "iso_code STRING, continent STRING, population BIGINT",
    )
    cases = spark.createDataFrame(
        [
            ("AAA", "A1", "2021-01-01", 5),
            ("AAA", "A1", "2021-01-01", 7),
            ("AAA", "A1", "2021-02-30", 1),
            ("AAA", "A1", "2021-01-02 ", 1),
            ("aaa", "A1", "2021-01-01", 1),
            ("BBB", "B1", "01/02/2021", 2),
            ("BBB", "B1", "2021-01-03", None),
            ("DDD", "D1", "2021-01-01", 3),
        ],
        "iso_code STRING, location_key STRING, date STRING, new_cases BIGINT",
    )
    vacc = spark.createDataFrame(
        [
            (1, "AAA", "A1", datetime.date(2021, 1, 1), 100),
            (2, "BBB", "B1", datetime.date(2021, 1, 3), None),
            (3, "BBB", "B1", datetime.date(2021, 1, 3), 30),
            (4, "CCC", "C1", datetime.date(2021, 1, 1), 1),
        ],
        "record_id BIGINT, iso_code STRING, location_key STRING, date DATE, total_vaccinations BIGINT",
    )
    return dim, cases, vacc


def test_join_multiplies_repeats_and_drops_unmatched_and_bad_dates(spark):
    dim, cases, vacc = _inputs(spark)
    wide = denormalize(dim, cases, vacc, ["iso_code"], ["iso_code", "location_key", "date"])
    assert wide.columns == [
        "iso_code", "location_key", "date", "continent", "population", "new_cases", "record_id", "total_vaccinations",
    ]
    assert wide.schema["date"].dataType.simpleString() == "date"
    d1, d3 = datetime.date(2021, 1, 1), datetime.date(2021, 1, 3)
    expected = [("AAA", "A1", d1, "Asia", 10, n, 1, 100) for n in (5, 5, 7, 7)]
    expected += [("BBB", "B1", d3, None, None, None, 2, None), ("BBB", "B1", d3, None, None, None, 3, 30)]
    assert rows(wide) == rows(spark.createDataFrame(expected, wide.schema))


def test_shared_non_key_column_is_reported_by_name(spark):
    dim, cases, vacc = _inputs(spark)
    with pytest.raises(ValueError, match="new_cases"):
        denormalize(dim, cases, vacc.withColumn("new_cases", vacc.record_id), ["iso_code"], ["iso_code", "location_key", "date"])


def test_integer_keys_of_different_width_align(spark):
    a = spark.createDataFrame([(1, "x")], "k INT, a STRING")
    b = spark.createDataFrame([(1, "y")], "k BIGINT, b STRING")
    assert align_key_types(a, b, ["k"]).schema["k"].dataType.simpleString() == "bigint"


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from tidelake.functions.joins import bounded_broadcast

    small = spark.createDataFrame([(i, "x" * 10) for i in range(5)], "k INT, v STRING")
    fact = spark.range(100).withColumnRenamed("id", "k")

    def plan(dim):
        return fact.join(dim, "k")._jdf.queryExecution().executedPlan().toString()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(bounded_broadcast(small))
        assert "BroadcastHashJoin" not in plan(bounded_broadcast(small, max_rows=4))
        assert "BroadcastHashJoin" not in plan(bounded_broadcast(small, max_bytes=50))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
