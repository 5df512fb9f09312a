"""File readers: a format named at run time, CSV in its four regimes, line JSON.

Every reader returns a lazy DataFrame; Spark splits the files across tasks, and
Parquet reads get column pruning and filter pushdown from the plan that uses them.

Text formats share one timestamp layout with microseconds, so a table written by
:mod:`tidelake.sinks.files` reads back to the same instants.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidelake.tables.fs import HadoopFS

# Timestamp text layouts used on both the writing and the reading side (microseconds kept).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS[XXX]"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}

# Readers take only an unquoted empty field as null: with a null marker that never
# occurs in text, a quoted empty field ("") reads back as an empty string.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}

JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}

# Line JSON repeats its field names in every row; readers unpack it by the file name.
JSON_WRITE_OPTIONS = {**JSON_OPTIONS, "compression": "gzip"}


def _csv(spark: SparkSession, **options) -> object:
    reader = spark.read.format("csv")
    for k, v in {**CSV_READ_OPTIONS, **options}.items():
        reader = reader.option(k, v)
    return reader


def scan_file(spark: SparkSession, uri: str, fmt: str, schema: StructType | str | None = None, **options) -> DataFrame:
    """Reads ``uri`` in the format named at run time (case-insensitive).

    CSV gets a header and inferred types, JSON an inferred schema; any other format
    is passed to Spark as named. A declared ``schema`` skips inference. CSV is read by
    lines, so a large file is split over tasks; if quoted fields hold line breaks, pass
    ``multiLine=True``, here or to any ``scan_csv`` function: a file is then one task.
    """
    name = fmt.strip().lower()
    if name == "csv":
        return scan_csv_inferred(spark, uri, **options) if schema is None else scan_csv_schema(spark, uri, schema, **options)
    if name == "json":
        return scan_json(spark, uri, schema, **options)
    reader = spark.read.format(name).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)


def scan_csv_inferred(spark: SparkSession, uri: str, **options) -> DataFrame:
    """Headed CSV with types inferred from the whole file (an extra pass over it)."""
    return _csv(spark, header="true", inferSchema="true", **options).load(uri)


def scan_csv_untyped(spark: SparkSession, uri: str, **options) -> DataFrame:
    """Headed CSV, every column a string under its header name; empty fields are null."""
    return _csv(spark, header="true", inferSchema="false", **options).load(uri)


def scan_csv_schema(spark: SparkSession, uri: str, schema: StructType | str, **options) -> DataFrame:
    """Headed CSV with a declared schema applied by position; header names are ignored.

    The file is read once. A field that does not parse becomes null, a short line is
    padded with nulls and extra fields are dropped (PERMISSIVE mode).
    """
    return _csv(spark, header="true", mode="PERMISSIVE", enforceSchema="true", **options).schema(schema).load(uri)


def scan_csv_headerless(spark: SparkSession, uri: str, schema: StructType | str, **options) -> DataFrame:
    """CSV whose first line is data, named and typed by a declared schema."""
    return _csv(spark, header="false", mode="PERMISSIVE", **options).schema(schema).load(uri)


def scan_csv_layouts(
    spark: SparkSession, folder: str, schema: StructType, renamed: Mapping[str, str] | None = None, **options
) -> DataFrame:
    """All headed CSV files below ``folder``, each read by its own header, with the columns of ``schema``.

    Files may have their columns in any order, lack some or have further ones, which are
    ignored. ``renamed`` maps former column names to those of ``schema``. Only one line of
    each file is read to plan the scan; files with equal headers are then read together.
    """
    renamed = renamed or {}
    fs = HadoopFS(spark, folder)
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path in fs.files_below(folder):
        header = next(csv.reader([fs.first_line(path)]), [])
        if header:
            layouts.setdefault(tuple(renamed.get(name, name) for name in header), []).append(path)
    types = {field.name: field.dataType for field in schema}
    tables = [spark.createDataFrame([], schema)]
    for names, paths in layouts.items():
        twice = {name for name in names if name in types and names.count(name) > 1}
        if twice:
            raise ValueError(f"columns that occur twice in {paths[0]}: {sorted(twice)}")
        layout = StructType([StructField(name if name in types else f"_{i}", types.get(name, StringType())) for i, name in enumerate(names)])
        table = _csv(spark, header="true", mode="PERMISSIVE", enforceSchema="true", **options).schema(layout).load(paths)
        tables.append(table.select(*[F.col(f"`{f.name}`") if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]))
    return reduce(DataFrame.union, tables)


def scan_json_permissive(spark: SparkSession, uri: str, corrupt_column: str = "corrupt_record") -> DataFrame:
    """Line JSON with an inferred schema where each malformed line keeps its exact text in
    ``corrupt_column`` and has null in every other field; good lines have a null there."""
    df = scan_json(spark, uri, corrupt_column=corrupt_column)
    if corrupt_column not in df.columns:
        return df.withColumn(corrupt_column, F.lit(None).cast("string"))
    bad = F.col(corrupt_column).isNotNull()
    fields = [f.name for f in df.schema.fields if f.name != corrupt_column]
    return df.select(
        *[F.when(~bad, F.col(f"`{c}`")).alias(c) for c in fields], F.col(corrupt_column)
    )


def scan_json(
    spark: SparkSession, uri: str, schema: StructType | str | None = None, corrupt_column: str | None = None, **options
) -> DataFrame:
    """Line-delimited JSON; fields in name order with inferred types unless a schema is given.

    With ``corrupt_column`` a malformed line keeps its text in that column and nulls
    elsewhere, so good and bad lines can be set apart downstream.
    """
    reader = spark.read.format("json").options(**{**JSON_OPTIONS, **options})
    if corrupt_column:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)
