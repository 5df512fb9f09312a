"""Versioned tables: create, overwrite, replace, append, time travel and failed writes."""

import pytest
from pyspark.sql import functions as F

from tidelake.tables.store import SchemaMismatchError, TableExistsError, TableStore, VersionNotFoundError
from tests.helpers import rows


def _people(spark):
    return spark.createDataFrame(
        [(1, "Ana Lima", 44), (2, "Zoë  Ng ", 81), (2, "Zoë  Ng ", 81), (3, None, None)],
        "id INT, name STRING, age INT",
    )


def test_create_then_second_create_fails_and_keeps_version0(spark, work):
    store = TableStore(spark, work)
    assert store.create("people", _people(spark)) == 0
    with pytest.raises(TableExistsError):
        store.create("people", _people(spark).limit(1))
    assert store.versions("people") == [0]
    assert rows(store.read("people")) == rows(_people(spark))


def test_repeated_overwrite_never_accumulates(spark, work):
    store = TableStore(spark, work)
    df = _people(spark)
    store.create("people", df)
    for _ in range(3):
        store.overwrite("people", df)
    assert store.versions("people") == [0, 1, 2, 3]
    assert [store.read("people", v).count() for v in range(4)] == [4, 4, 4, 4]


def test_overwrite_matches_by_name_and_fills_missing_columns(spark, work):
    store = TableStore(spark, work)
    store.create("people", _people(spark))
    store.overwrite("people", _people(spark).select("age", "id"))
    back = store.read("people")
    assert back.columns == ["id", "name", "age"]
    assert back.where(F.col("name").isNotNull()).count() == 0


@pytest.mark.parametrize(
    "change",
    [lambda df: df.withColumn("extra", F.lit(1)), lambda df: df.withColumn("age", F.col("age").cast("string"))],
)
def test_incompatible_overwrite_is_rejected_without_a_version(spark, work, change):
    store = TableStore(spark, work)
    store.create("people", _people(spark))
    with pytest.raises(SchemaMismatchError):
        store.overwrite("people", change(_people(spark)))
    assert store.versions("people") == [0]


def test_replace_changes_schema_and_old_versions_stay_readable(spark, work):
    store = TableStore(spark, work)
    store.create("people", _people(spark))
    store.replace("people", _people(spark).select(F.col("id").cast("string").alias("key")))
    assert store.read("people", 0).columns == ["id", "name", "age"]
    assert store.read("people").columns == ["key"]


def test_failed_write_uses_no_version_number(spark, work):
    store = TableStore(spark, work)
    store.create("people", _people(spark))
    failing = _people(spark).withColumn("age", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("age")))
    with pytest.raises(Exception):
        store.overwrite("people", failing)
    assert store.versions("people") == [0]
    assert store.overwrite("people", _people(spark).limit(2)) == 1


def test_unknown_version_is_an_error(spark, work):
    store = TableStore(spark, work)
    store.create("people", _people(spark))
    with pytest.raises(VersionNotFoundError):
        store.read("people", 5)
    with pytest.raises(VersionNotFoundError):
        store.read("nobody")


def test_empty_version_keeps_its_schema(spark, work):
    store = TableStore(spark, work)
    store.create("people", _people(spark).limit(0))
    back = store.read("people")
    assert back.count() == 0
    assert back.columns == ["id", "name", "age"]


def test_append_shares_earlier_folders(spark, work):
    store = TableStore(spark, work)
    store.create("people", _people(spark).limit(1))
    store.append("people", _people(spark).where("id = 2"))
    store.append("people", _people(spark).where("id = 3"))
    assert store.read("people", 0).count() == 1
    assert store.read("people", 1).count() == 3
    assert rows(store.read("people")) == rows(_people(spark).where("id = 1").unionByName(_people(spark).where("id >= 2")))
    assert len(store.data_paths("people")) == 3


def test_list_versions_reports_counts_and_ddl(spark, work):
    store = TableStore(spark, work)
    store.create("people", _people(spark))
    store.replace("people", _people(spark).drop("age").limit(2))
    listed = {r["version"]: (r["n_rows"], r["schema_ddl"]) for r in store.list_versions("people").collect()}
    assert listed == {0: (4, "id INT,name STRING,age INT"), 1: (2, "id INT,name STRING")}


def test_split_write_commits_each_value_and_empty_values(spark, work):
    store = TableStore(spark, work)
    df = _people(spark).withColumn("kind", F.when(F.col("id") == 1, "one").otherwise("rest"))
    versions = store.replace_split(df, "kind", {"one": "ones", "rest": "rests", "none": "nones"})
    assert versions == {"ones": 0, "rests": 0, "nones": 0}
    assert store.read("ones").count() == 1
    assert store.read("rests").count() == 3
    assert store.read("nones").count() == 0
    assert store.read("nones").columns == ["id", "name", "age"]


def test_partitioned_versions_share_untouched_partitions(spark, work):
    store = TableStore(spark, work)
    df = spark.createDataFrame([(m, i) for m in ("a", "b", "c") for i in range(3)], "m STRING, i INT")
    store.replace_partitions("t", df, F.col("m"))
    store.replace_partitions("t", spark.createDataFrame([("b", 10)], "m STRING, i INT"), F.col("m"))
    assert rows(store.read("t", 0)) == rows(df)
    assert rows(store.read("t")) == rows(df.where("m != 'b'").unionByName(spark.createDataFrame([("b", 10)], "m STRING, i INT")))
    shared = [p for p in store.data_paths("t") if "/v0/" in p]
    assert len(shared) == 2
    assert rows(store.read_partitions("t", ["b", "zz"], df.schema)) == rows(spark.createDataFrame([("b", 10)], df.schema))
    with pytest.raises(ValueError):
        store.create("plain", df)
        store.replace_partitions("plain", df, F.col("m"))


def test_work_folder_comes_from_the_session(spark):
    from tidelake.session import new_work_dir, shared_dir

    root = shared_dir(spark)
    assert root and new_work_dir(spark, "a").startswith(root + "/a-")
    assert new_work_dir(spark, "a") != new_work_dir(spark, "a")
