"""Rows that arrive late, out of order, from several streams or with unusual partition values stay."""

import pytest
from pyspark.sql import functions as F

from tidelake.plans.jobs import curate_table
from tidelake.streaming.reports import upsert_reports_stream
from tidelake.tables.store import TableStore

REPORTS = (
    "iso_code string, location_key string, date string, new_cases long, new_deaths long, total_cases long, "
    "total_deaths long, reported_at timestamp"
)


def test_split_write_refuses_rows_without_a_table(spark, work):
    store = TableStore(spark, work)
    rows = spark.createDataFrame([(1, "a:b"), (2, "other")], "id long, kind string")
    with pytest.raises(ValueError, match="no table"):
        store.replace_split(rows, "kind", {"a:b": "one"})
    assert not store.exists("one")
    store.replace_split(rows, "kind", {"a:b": "one", "other": "two"})
    assert [r["id"] for r in store.read("one").collect()] == [1]


def test_two_streams_into_one_table(spark, work):
    store = TableStore(spark, f"{work}/tables")
    for place in ("here", "there"):
        row = spark.createDataFrame([("AAA", place, "2021-01-05", 1, 0, 1, 0)], REPORTS.rpartition(",")[0])
        row.withColumn("reported_at", F.timestamp_seconds(F.lit(1))).write.option("header", True).csv(f"{work}/{place}")
        upsert_reports_stream(spark, f"{work}/{place}", REPORTS, store, "latest", f"{work}/checkpoint-{place}")
    assert {r["location_key"] for r in store.read("latest").collect()} == {"here", "there"}


def test_curation_leaves_columns_named_like_its_own(spark, work):
    store = TableStore(spark, work)
    own = ["cluster_rank", "split", "features", "prediction"]
    rows = spark.range(40).select("id", (F.col("id") % 40 > 36).cast("long").alias("x"), *[(F.col("id") + i).alias(c) for i, c in enumerate(own)])
    store.create("wide", rows)
    curate_table(store, "wide", "curated", "anomalies", features=["x"], tie_features=None)
    back = store.read("curated").union(store.read("anomalies"))
    assert back.columns == rows.columns and back.exceptAll(rows).isEmpty() and back.count() == 40
