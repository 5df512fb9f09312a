"""Changing file layouts, refreshed wide tables and matched feeds, over rows made up for the test."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tidelake.operators.cleaning import merge_case_revisions
from tidelake.plans import refresh
from tidelake.plans.reports import _wide_latest
from tidelake.sinks.files import sink_csv
from tidelake.sources.files import scan_csv_layouts
from tidelake.streaming.matching import end_feeds, match_feeds, matched_reports
from tidelake.tables.store import TableStore
from tests.helpers import rows

T = datetime.datetime


def test_files_are_read_by_their_own_header(spark, work):
    schema = spark.createDataFrame([], "id LONG, name STRING, at TIMESTAMP_NTZ, n LONG").schema
    sink_csv(spark.createDataFrame([("a,\n\"b\"", 1)], "title STRING, id LONG"), f"{work}/1")
    sink_csv(spark.createDataFrame([(5, "", T(2021, 1, 2, 3, 4, 5, 6), 2, "x")], "n LONG, name STRING, at TIMESTAMP_NTZ, id LONG, more STRING"), f"{work}/2")
    sink_csv(spark.createDataFrame([(3, None)], "id LONG, name STRING"), f"{work}/3")
    found = scan_csv_layouts(spark, work, schema, {"title": "name"}, multiLine=True)
    expected = [(1, "a,\n\"b\"", None, None), (2, "", T(2021, 1, 2, 3, 4, 5, 6), 5), (3, None, None, None)]
    assert found.schema == schema
    assert sorted(map(tuple, found.collect())) == expected
    with pytest.raises(ValueError, match="twice"):
        scan_csv_layouts(spark, work, schema, {"title": "id"})


def test_changes_in_order_give_the_rebuilt_wide_table(spark, data_root):
    folder = f"{data_root}/odd"
    changes = refresh.refresh_wide_table(spark, folder)
    last = changes.groupBy(*refresh.KEYS).agg(F.max_by(F.struct("change", *refresh.COMPARED), "delivery").alias("r"))
    current = last.where("r.change != 'deleted'").select(*refresh.KEYS, *[F.col("r")[c].alias(c) for c in refresh.COMPARED])
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    cases = read("case_reports").withColumn("obs_date", F.when(F.col("date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("date", "yyyy-MM-dd")))
    cases = cases.where("obs_date IS NOT NULL").select("location_key", "obs_date", "reported_at", "iso_code", "new_cases", "total_cases", "total_deaths")
    rebuilt = _wide_latest(merge_case_revisions(cases, ["location_key", "obs_date"]), read("vaccination_reports"), read("country_info"))
    assert rows(current) == rows(rebuilt.select(*refresh.KEYS, *refresh.COMPARED))
    assert changes.where("change = 'updated'").count()
    assert changes.groupBy("delivery", *refresh.KEYS).count().where("count > 1").isEmpty()


def test_a_delivery_that_stopped_or_comes_again_counts_once(spark, work, monkeypatch):
    countries = spark.createDataFrame([("AAA", "X", 5), ("BBB", "X", 6)], "iso_code STRING, continent STRING, population LONG")
    case = lambda *found: spark.createDataFrame([("a", day, at, iso, n, n, None) for day, at, iso, n in found], "location_key STRING, date DATE, reported_at TIMESTAMP_NTZ, iso_code STRING, new_cases LONG, total_cases LONG, total_deaths LONG")
    record = lambda *found: spark.createDataFrame([("a", day, i, T(2021, 1, 1), i) for day, i in found], "location_key STRING, date DATE, record_id LONG, updated_at TIMESTAMP_NTZ, total_vaccinations LONG")
    first, second = datetime.date(2021, 1, 1), datetime.date(2021, 2, 1)
    store = TableStore(spark, work)
    deliveries = {
        "2021-01-01": (case((first, T(2021, 1, 3), "AAA", 1), (second, T(2021, 2, 3), "AAA", 1)), record((first, 1), (second, 2))),
        "2021-04-01": (case((first, T(2021, 4, 1), "ZZZ", 2), (second, T(2021, 1, 1), "BBB", 9)), record()),
        "2021-07-01": (case((first, T(2021, 7, 1), "BBB", 3)), record((second, 5))),
    }
    original = TableStore.append
    for delivery, (cases, records) in deliveries.items():
        monkeypatch.setattr(TableStore, "append", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.apply_delivery(store, delivery, cases, records, countries)
        monkeypatch.setattr(TableStore, "append", original)
        for _ in range(2):
            refresh.apply_delivery(store, delivery, cases, records, countries)
    found = store.read(refresh.CHANGES).orderBy("delivery", "date").collect()
    assert [(str(r["delivery"]), r["date"], r["change"], r["iso_code"], r["new_cases"], r["record_id"]) for r in found] == [
        ("2021-01-01", first, "inserted", "AAA", 1, 1),
        ("2021-01-01", second, "inserted", "AAA", 1, 2),
        ("2021-04-01", first, "deleted", "AAA", 1, 1),
        ("2021-07-01", first, "inserted", "BBB", 3, 1),
        ("2021-07-01", second, "updated", "AAA", 1, 5),
    ]


def test_matched_feeds_equal_the_join_of_whole_tables(spark, work):
    random.seed(1)
    start = T(2021, 1, 1)
    day = lambda: str((start + datetime.timedelta(days=random.randrange(4))).date())
    at = lambda: start + datetime.timedelta(hours=random.randrange(24 * 300))
    cases = [("A", random.choice("xyz"), random.choice([day(), day(), "n/a"]), i, i, at()) for i in range(150)]
    cases += [("A", "edge", "2021-01-01", 1, 1, start)] * 2
    records = [(i, "A", random.choice("xyz"), datetime.date.fromisoformat(day()), i, at()) for i in range(150)]
    records += [(500 + i, "A", "edge", start.date(), i, start + datetime.timedelta(days=60, microseconds=i)) for i in range(2)]
    case_schema = "iso_code STRING, location_key STRING, date STRING, new_cases LONG, total_cases LONG, reported_at TIMESTAMP_NTZ"
    record_schema = "record_id LONG, iso_code STRING, location_key STRING, date DATE, total_vaccinations LONG, updated_at TIMESTAMP_NTZ"
    feeds = spark.createDataFrame(cases, case_schema), spark.createDataFrame(records, record_schema)
    folders = f"{work}/cases", feeds[0].schema, f"{work}/records", feeds[1].schema
    for low, high, ahead in ((0, 100, 150), (100, 400, 400)):
        since = lambda d: F.lit(start + datetime.timedelta(days=d)).cast("timestamp_ntz")
        feeds[0].where((F.col("reported_at") >= since(low)) & (F.col("reported_at") < since(high))).write.mode("append").parquet(folders[0])
        feeds[1].where((F.col("updated_at") >= since(low and 150)) & (F.col("updated_at") < since(ahead))).write.mode("append").parquet(folders[2])
        match_feeds(spark, *folders, f"{work}/out", f"{work}/checkpoint")
    end_feeds(spark, *folders)
    match_feeds(spark, *folders, f"{work}/out", f"{work}/checkpoint")
    found = spark.read.parquet(f"{work}/out")
    assert rows(found) == rows(matched_reports(*feeds))
    assert found.where("location_key = 'edge'").count() == 2 and found.where("record_id IS NULL").count() > 0


def test_waiting_rows_are_stored_and_a_stopped_batch_counts_once(spark, work, monkeypatch):
    case_schema = "iso_code STRING, location_key STRING, date STRING, new_cases LONG, total_cases LONG, reported_at TIMESTAMP_NTZ"
    record_schema = "record_id LONG, iso_code STRING, location_key STRING, date DATE, total_vaccinations LONG, updated_at TIMESTAMP_NTZ"
    cases = spark.createDataFrame([("A", place, "2021-01-01", 1, 1, T(2021, 1, 2)) for place in "xyz"], case_schema)
    records = spark.createDataFrame([(i, "A", place, datetime.date(2021, 1, 1), i, T(2021, month, 1)) for i, (place, month) in enumerate([("x", 1), ("y", 2), ("z", 9)])], record_schema)
    folders = f"{work}/cases", cases.schema, f"{work}/records", records.schema
    original = TableStore.replace
    for early in (True, False):
        cases.where(F.lit(early)).write.mode("append").parquet(folders[0])
        records.where((F.col("updated_at") < "2021-01-15") == early).write.mode("append").parquet(folders[2])
        # The second write of a batch fails, when its matches have been passed on.
        monkeypatch.setattr(TableStore, "replace", lambda self, name, *args: 1 / 0 if name == "waiting" else original(self, name, *args))
        with pytest.raises(Exception, match="ZeroDivisionError"):
            match_feeds(spark, *folders, f"{work}/out", f"{work}/checkpoint")
        monkeypatch.setattr(TableStore, "replace", original)
        match_feeds(spark, *folders, f"{work}/out", f"{work}/checkpoint")
    found = spark.read.parquet(f"{work}/out").orderBy("location_key").collect()
    assert [(r["location_key"], r["record_id"]) for r in found] == [("x", 0), ("y", 1), ("z", None)]
    waiting = TableStore(spark, f"{work}/checkpoint/feeds").read("waiting")
    assert waiting.where("is_case").isEmpty() and waiting.where("record_id = 2").count() == 1
