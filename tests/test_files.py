"""File readers and sinks: CSV regimes, line JSON, Parquet, documents, catalog tables."""

import datetime
import os


from tidelake.sinks.catalog import sink_catalog_table
from tidelake.sinks.files import sink_csv, sink_json, sink_parquet
from tidelake.sources.files import (
    scan_csv_headerless,
    scan_csv_inferred,
    scan_csv_schema,
    scan_csv_untyped,
    scan_file,
    scan_json,
    scan_json_permissive,
)
from tests.helpers import rows

TS = datetime.datetime(2021, 3, 4, 5, 6, 7, 123456)


def _tricky(spark):
    # Made-up rows for the test: quotes, commas, newlines, padding, Unicode, empty and null text.
    return spark.createDataFrame(
        [
            (1, ' padded, "quoted" ', "line one\nline two", TS, 1.5),
            (2, "", None, None, None),
            (2, "", None, None, None),
            (3, "Zoë — Ñandú", "tab\there", TS.replace(microsecond=1), float("nan")),
        ],
        "id BIGINT, name STRING, note STRING, at TIMESTAMP_NTZ, x DOUBLE",
    )


def test_csv_round_trip_keeps_every_value(spark, work):
    df = _tricky(spark)
    sink_csv(df, work)
    sink_csv(df, work)
    back = scan_csv_schema(spark, work, df.schema, multiLine=True)
    assert rows(back) == rows(df)


def test_csv_untyped_reads_text_and_nulls(spark, work):
    df = _tricky(spark)
    sink_csv(df, work)
    back = scan_csv_untyped(spark, work, multiLine=True)
    assert back.columns == ["id", "name", "note", "at", "x"]
    assert all(f.dataType.simpleString() == "string" for f in back.schema.fields)
    by_id = {r["id"]: r for r in back.collect()}
    assert by_id["2"]["name"] == "" and by_id["2"]["note"] is None
    assert by_id["1"]["at"] == "2021-03-04T05:06:07.123456"


def test_csv_inferred_types(spark, work):
    df = spark.createDataFrame(
        [(1, "2021-01-01", 3000000000, 0.5, TS), (2, "n/a", None, None, None)],
        "a INT, d STRING, big BIGINT, r DOUBLE, at TIMESTAMP_NTZ",
    )
    sink_csv(df, work)
    back = scan_csv_inferred(spark, work)
    types = {f.name: f.dataType.simpleString() for f in back.schema.fields}
    assert types == {"a": "int", "d": "string", "big": "bigint", "r": "double", "at": "timestamp"}
    assert back.where("a = 1").first()["at"].replace(tzinfo=None) == TS


def test_csv_declared_schema_by_position_pads_and_nulls_bad_fields(spark, work):
    path = os.path.join(work, "in.csv")
    os.makedirs(work, exist_ok=True)
    with open(path, "w") as f:
        f.write("x,y,z\n1,a,2\nnot-a-number,b,3\n4\n5,c,6,extra")
    back = scan_csv_schema(spark, path, "p INT, q STRING, r INT")
    got = sorted(((r["p"], r["q"], r["r"]) for r in back.collect()), key=repr)
    assert got == sorted([(1, "a", 2), (None, "b", 3), (4, None, None), (5, "c", 6)], key=repr)


def test_headerless_csv_without_final_newline(spark, work):
    os.makedirs(work, exist_ok=True)
    path = os.path.join(work, "people.csv")
    with open(path, "w") as f:
        f.write('1, Ana Lima ,44\n2,ZOË,\n3,"Comma, Name",73')
    back = scan_csv_headerless(spark, path, "id BIGINT, name STRING, population BIGINT")
    assert sorted(tuple(r) for r in back.collect()) == [(1, " Ana Lima ", 44), (2, "ZOË", None), (3, "Comma, Name", 73)]


def test_json_round_trip_with_schema(spark, work):
    df = _tricky(spark)
    sink_json(df, work)
    back = scan_json(spark, work, df.schema)
    assert rows(back) == rows(df)


def test_json_inference_sorts_fields_and_widens_integers(spark, work):
    df = spark.createDataFrame(
        [(1, "b", (1.0, 2.0), ["x"]), (2, None, (None, 3.0), [])],
        "z INT, a STRING, s STRUCT<q: DOUBLE, p: DOUBLE>, tags ARRAY<STRING>",
    )
    sink_json(df, work)
    back = scan_json(spark, work)
    assert back.columns == ["a", "s", "tags", "z"]
    assert back.schema["z"].dataType.simpleString() == "bigint"
    assert [f.name for f in back.schema["s"].dataType.fields] == ["p", "q"]
    assert sorted(len(r["tags"]) for r in back.collect()) == [0, 1]


def test_permissive_json_sets_bad_lines_apart(spark, work):
    os.makedirs(work, exist_ok=True)
    with open(os.path.join(work, "c.json"), "w") as f:
        f.write('{"iso_code":"AAA","population":5}\n{"iso_code":"BB\n{"iso_code":" abc ","population":null}\n')
    back = scan_json_permissive(spark, work)
    got = sorted(((r["iso_code"], r["population"], r["corrupt_record"]) for r in back.collect()), key=str)
    assert got == sorted([("AAA", 5, None), (None, None, '{"iso_code":"BB'), (" abc ", None, None)], key=str)


def test_scan_file_format_name_is_case_insensitive(spark, work):
    df = _tricky(spark).drop("x")
    sink_parquet(df, work)
    assert rows(scan_file(spark, work, "PARQUET")) == rows(df)


def test_catalog_table_is_replaced(spark, work):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS test_catalog LOCATION '{work}'")
    df = _tricky(spark)
    sink_catalog_table(df, "test_catalog.things")
    sink_catalog_table(df, "test_catalog.things")
    assert rows(spark.table("test_catalog.things")) == rows(df)
    assert spark.sql("SELECT count(*) AS n FROM test_catalog.things WHERE id = 2").first()["n"] == 2
    spark.sql("DROP TABLE test_catalog.things")
    spark.sql("DROP DATABASE test_catalog")


def test_ingested_csv_keeps_line_breaks_with_reader_options(spark, work):
    from tidelake.plans.jobs import ingest_file
    from tidelake.tables.store import TableStore

    df = _tricky(spark)
    sink_csv(df, f"{work}/csv")
    store = TableStore(spark, f"{work}/lake")
    ingest_file(spark, store, f"{work}/csv", "csv", "notes", df.schema, options={"multiLine": True})
    assert rows(store.read("notes")) == rows(df)


def _size(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, names in os.walk(folder) for f in names)


def test_json_files_are_packed(spark, work):
    df = spark.range(20_000).selectExpr("id AS a_rather_long_field_name", "'the same text' AS another_long_field_name")
    sink_json(df, work)
    assert _size(work) < 400_000  # as plain text, more than 1,500,000
    assert scan_json(spark, work, df.schema).exceptAll(df).isEmpty()


def test_csv_files_hold_a_bounded_number_of_rows(spark, work):
    df = spark.range(10).selectExpr("id", "concat('a\\n', id) AS text").coalesce(1)
    sink_csv(df, work, rows_per_file=3)
    assert len([f for f in os.listdir(work) if f.endswith(".csv")]) == 4
    assert rows(scan_csv_schema(spark, work, df.schema, multiLine=True)) == rows(df)
