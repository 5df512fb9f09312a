"""Structured Streaming jobs over case report files as they arrive.

Case reports land as headed CSV files in one folder (for example one file per
publication day). Every job reads them with a declared schema through Spark's
file source, which records in its checkpoint which files each micro-batch read;
a restarted job resumes after the last committed batch and never reads a file
twice or skips one.

* Append jobs (ingest, validate, denormalize) write with Spark's Parquet file sink,
  whose own commit log makes the output exactly-once: a batch replayed after a
  crash replaces its uncommitted files, and readers see committed batches only.
* The keyed merge runs in ``foreachBatch`` and commits one table version per
  batch, labelled with the stream's batch id; a replayed batch finds its label
  already committed and is skipped, so the merge is applied exactly once.

Run with ``available_now=True`` a job processes what has arrived and stops (a
scheduled run); otherwise it keeps polling the folder until stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidelake.operators.cleaning import revision_tie_break, validate_reports, with_obs_date
from tidelake.operators.denormalize import denormalize
from tidelake.plans.jobs import merge_batch
from tidelake.sources.files import CSV_READ_OPTIONS
from tidelake.tables.store import TableStore


def report_stream(
    spark: SparkSession, landing: str, schema: StructType | str, max_files_per_trigger: int | None = 500
) -> DataFrame:
    """The headed CSV files arriving in ``landing`` as a stream, typed by ``schema``."""
    # Landing files are small and many, so each may be one task and hold quoted line breaks.
    reader = spark.readStream.format("csv").schema(schema).options(**CSV_READ_OPTIONS, header="true", multiLine="true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def append_to_folder(
    stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Appends a stream to a Parquet folder with Spark's exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    return _finish(_start(writer.option("path", table_dir), available_now), available_now)


def run_batches(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Calls ``handle`` with each micro-batch and its id; a batch that stopped half-way comes again."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _finish(_start(writer, available_now), available_now)


def ingest_reports(
    spark: SparkSession,
    landing: str,
    schema: StructType | str,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Every arriving case report appended, unchanged, to the Parquet table ``table_dir``."""
    return append_to_folder(report_stream(spark, landing, schema), table_dir, checkpoint, available_now)


def validate_reports_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType | str,
    locations: DataFrame,
    valid_dir: str,
    quarantine_dir: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Arriving reports checked against the (static) location registry: valid rows go to
    ``valid_dir``, rejected rows with their reason to ``quarantine_dir``."""
    checked = validate_reports(report_stream(spark, landing, schema), locations)
    valid = checked.where(F.col("reject_reason").isNull())
    rejected = checked.where(F.col("reject_reason").isNotNull())
    q_valid = append_to_folder(valid, valid_dir, f"{checkpoint_root}/valid", available_now)
    q_rejected = append_to_folder(rejected, quarantine_dir, f"{checkpoint_root}/quarantine", available_now)
    return q_valid, q_rejected


def denormalize_reports_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType | str,
    countries: DataFrame,
    vaccinations: DataFrame,
    out_dir: str,
    checkpoint: str,
    dim_keys: Sequence[str] = ("iso_code",),
    fact_keys: Sequence[str] = ("iso_code", "location_key", "date"),
    available_now: bool = True,
) -> StreamingQuery:
    """Arriving reports joined with the stored country and vaccination tables (stream-static
    joins); the joined rows are appended to ``out_dir``."""
    wide = denormalize(countries, report_stream(spark, landing, schema), vaccinations, dim_keys, fact_keys)
    return append_to_folder(wide, out_dir, checkpoint, available_now)


def upsert_reports_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType | str,
    store: TableStore,
    table: str,
    checkpoint: str,
    columns: Sequence[str] = (
        "location_key", "obs_date", "reported_at", "iso_code", "new_cases", "new_deaths", "total_cases", "total_deaths",
    ),
    keys: Sequence[str] = ("location_key", "obs_date"),
    order_col: str = "reported_at",
    partition: Column | None = None,
    available_now: bool = True,
    on_batch_committed: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Arriving reports with a valid date merged into ``table``: per (location_key, obs_date)
    the latest publication is kept, and a late, older row never replaces a newer one.

    Each micro-batch commits one table version labelled with its stream and batch id and
    rewrites only the partitions it touches (``partition``, by default the month of
    obs_date). ``on_batch_committed`` is called with the batch id after each commit.
    """
    partition = F.date_format("obs_date", "yyyy-MM") if partition is None else partition
    stream = with_obs_date(report_stream(spark, landing, schema)).where(F.col("obs_date").isNotNull())
    stream = stream.select(*columns)

    def merge_one(batch: DataFrame, batch_id: int) -> None:
        # The id that Spark keeps in the checkpoint tells this stream from all others.
        stream_id = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        done = store.latest_label(table, "stream_batch", stream=stream_id)
        if done is not None and done >= batch_id:
            return
        labels = {"stream": stream_id, "stream_batch": batch_id}
        merge_batch(
            store, table, batch, keys, order_col, partition, labels, None, revision_tie_break(columns)
        )
        if on_batch_committed is not None:
            on_batch_committed(batch_id)

    return run_batches(stream, merge_one, checkpoint, available_now)
