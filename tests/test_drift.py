"""Comparison of two curations, and the generated variant of the sample table."""

import datetime

from tidelake.plans import reports

DAY = datetime.date(2021, 5, 1)
SPLIT = "location_key string, date date, iso_code string, split string"


def test_moves_between_two_splits(spark):
    before = spark.createDataFrame(
        [("a", DAY, "X", "curated"), ("b", DAY, "X", "anomaly"), ("c", DAY, "X", "curated"), ("d", DAY, "Y", "curated")], SPLIT
    )
    now = spark.createDataFrame(
        [("a", DAY, "X", "anomaly"), ("b", DAY, "X", "anomaly"), ("d", DAY, "Y", "curated"), ("e", DAY, "Z", "anomaly")], SPLIT
    )
    moves = {tuple(r) for r in reports.split_moves(before, now).collect()}
    assert moves == {("X", 2, 1, 0), ("Y", 1, 0, 0)}
    assert {tuple(r) for r in reports.split_moves(now, before).collect()} == {("X", 2, 0, 1), ("Y", 1, 0, 0)}
    assert all(r.n_to_anomaly == r.n_to_curated == 0 for r in reports.split_moves(now, now).collect())


def test_drift_over_the_panel(spark, data_root):
    found = reports.curation_drift_report(spark, f"{data_root}/sf0.01").collect()
    assert {r.version for r in found} == {1, 2}
    assert len({(r.version, r.iso_code) for r in found}) == len(found)
    assert all(r.n_compared >= r.n_to_anomaly + r.n_to_curated for r in found)
