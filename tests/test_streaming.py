"""Streaming jobs over arriving CSV files: exactly-once across stops and restarts."""

import datetime
import os

from pyspark.sql import functions as F

from tidelake.sinks.files import sink_csv
from tidelake.streaming import reports as streams
from tidelake.tables.store import TableStore
from tests.helpers import rows

T = datetime.datetime
SCHEMA = "iso_code STRING, location_key STRING, date STRING, new_cases BIGINT, reported_at TIMESTAMP_NTZ, notes STRING"


def _reports(spark):
    # Made-up case reports: repeats, revisions, a late row, bad dates, an unknown location.
    return spark.createDataFrame(
        [
            ("AAA", "A1", "2021-01-01", 5, T(2021, 1, 2), None),
            ("AAA", "A1", "2021-01-01", 5, T(2021, 1, 2), None),
            ("AAA", "A1", "2021-01-02", 3, T(2021, 1, 3), 'said "hi", then\nleft'),
            ("AAA", "A1", "2021-01-01", 9, T(2021, 1, 5), "revised"),
            ("AAA", "A1", "2021-01-01", 1, T(2021, 1, 4), "late and older"),
            ("AAA", "A9-OLD", "2021-01-02", 2, T(2021, 1, 3), None),
            ("AAA", "A1", "2021-02-30", 2, T(2021, 1, 4), None),
            ("aaa ", "A1", "n/a", None, T(2021, 1, 5), ""),
        ],
        SCHEMA,
    )


def _arrive(df, landing, day):
    sink_csv(df.where(F.to_date("reported_at") == F.lit(day).cast("date")), f"{landing}/{day}")


def _waves(spark, work, run):
    df = _reports(spark)
    days = ["2021-01-02", "2021-01-03", "2021-01-04", "2021-01-05"]
    for i, day in enumerate(days):
        _arrive(df, f"{work}/landing", day)
        if i % 2 == 1:
            run()
    run()
    return df


def test_ingest_stream_keeps_every_row_once(spark, work):
    def run():
        streams.ingest_reports(spark, f"{work}/landing/*", SCHEMA, f"{work}/out", f"{work}/ckpt")

    df = _waves(spark, work, run)
    assert rows(spark.read.parquet(f"{work}/out")) == rows(df)


def test_upsert_stream_keeps_the_latest_publication(spark, work):
    store = TableStore(spark, f"{work}/lake")
    def run():
        streams.upsert_reports_stream(
            spark, f"{work}/landing/*", SCHEMA, store, "latest", f"{work}/ckpt",
            columns=("location_key", "obs_date", "reported_at", "new_cases"),
        )

    _waves(spark, work, run)
    got = {(r["location_key"], r["obs_date"].isoformat()): (r["reported_at"], r["new_cases"]) for r in store.read("latest").collect()}
    assert got == {
        ("A1", "2021-01-01"): (T(2021, 1, 5), 9),
        ("A1", "2021-01-02"): (T(2021, 1, 3), 3),
        ("A9-OLD", "2021-01-02"): (T(2021, 1, 3), 2),
    }


def test_validate_stream_partitions_rows(spark, work):
    locations = spark.createDataFrame([("A1",)], "location_key STRING")
    def run():
        streams.validate_reports_stream(
            spark, f"{work}/landing/*", SCHEMA, locations, f"{work}/valid", f"{work}/bad", f"{work}/ckpt"
        )

    _waves(spark, work, run)
    valid = spark.read.parquet(f"{work}/valid")
    bad = spark.read.parquet(f"{work}/bad")
    assert valid.count() == 5
    assert sorted(r["reject_reason"] for r in bad.collect()) == ["bad_date", "bad_date", "unknown_location"]
    assert os.path.isdir(f"{work}/ckpt/valid")
