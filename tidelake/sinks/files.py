"""File sinks: each task writes its own part files, so the write scales with the data.

Text sinks use the timestamp layouts of :mod:`tidelake.sources.files`, keeping
microseconds, and quote CSV fields by RFC 4180 (a quote inside a field is doubled)
so commas, quotes, newlines and Unicode survive a round trip. A null is written
as an empty field and an empty string as ``""``, so the two stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelake.sources.files import CSV_OPTIONS, JSON_WRITE_OPTIONS


def sink_json(df: DataFrame, uri: str) -> None:
    """Replaces the folder ``uri`` with gzipped line-delimited JSON (null fields are omitted)."""
    df.write.mode("overwrite").options(**JSON_WRITE_OPTIONS).json(uri)


def sink_parquet(df: DataFrame, uri: str) -> None:
    """Replaces the folder ``uri`` with Parquet files."""
    df.write.mode("overwrite").parquet(uri)


def sink_csv(df: DataFrame, uri: str, header: bool = True, rows_per_file: int = 1_000_000) -> None:
    """Replaces the folder ``uri`` with quoted CSV part files, each with a header line.

    A file whose fields may hold line breaks is read by one task, hence ``rows_per_file`` at most."""
    (
        df.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("quoteAll", "false")
        .option("maxRecordsPerFile", rows_per_file)
        .csv(uri)
    )
