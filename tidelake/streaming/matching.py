"""Two live feeds joined while either waits for the other's late rows.

Case reports and vaccination records arrive as Parquet files in two folders. From how late
rows may come and the greatest distance between two matching rows follows when a waiting row
can no longer match; it is then forgotten, and a case report that stayed alone is passed on.
Neither feed loses rows when the other runs ahead.

Waiting rows are a stored table, not the state of a streaming join: each micro-batch joins them
with the new rows as tables, so that any number of rows can wait without filling the memory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidelake.functions.columns import strict_iso_date
from tidelake.streaming.reports import run_batches
from tidelake.tables.fs import HadoopFS
from tidelake.tables.store import TableStore

# Publication time of the last row of an ended feed, later than any real one.
END = datetime(9000, 1, 1)
# Of a feed that has not begun, earlier than any real one.
START = datetime(1, 1, 1)

KEYS = ("iso_code", "location_key", "date")
CASE_COLUMNS = ("new_cases", "total_cases", "reported_at")
RECORD_COLUMNS = ("record_id", "total_vaccinations", "updated_at")
WAITING = "waiting"


def _dated(cases: DataFrame) -> DataFrame:
    """The columns of case rows that take part, without rows that lack a valid date."""
    return cases.select("iso_code", "location_key", strict_iso_date(F.col("date")).alias("date"), *CASE_COLUMNS).where("date IS NOT NULL")


def _time(name: str) -> Column:
    """A publication time as it is written, whose distances are the same in every time zone."""
    return F.col(name).cast("timestamp_ntz")


def _with_matches(cases: DataFrame, records: DataFrame, apart: str) -> DataFrame:
    """Each row of ``cases`` with every one of ``records`` that matches it, or with nulls."""
    names = {c: f"_{c}" for c in KEYS}
    same = [F.col(c) == F.col(name) for c, name in names.items()]
    distance = F.expr(f"INTERVAL {apart}")
    near = _time("updated_at").between(_time("reported_at") - distance, _time("reported_at") + distance)
    return cases.join(records.withColumnsRenamed(names), [*same, near], "left").drop(*names.values())


def matched_reports(cases: DataFrame, records: DataFrame, apart: str = "60 days") -> DataFrame:
    """Each case row with every vaccination record of its country, location and day published at
    most ``apart`` from it, or with nulls if there is none.

    Case rows without a valid date are left out, and repeated rows count each time.
    """
    return _with_matches(_dated(cases), records.select(*KEYS, *RECORD_COLUMNS), apart)


def match_feeds(
    spark: SparkSession,
    cases: str,
    case_schema: StructType,
    records: str,
    record_schema: StructType,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    lateness: str = "7 days",
    apart: str = "60 days",
) -> StreamingQuery:
    """Appends the ``matched_reports`` of two feeds to the Parquet folder ``out``, each once, also after a restart.

    Rows may come up to ``lateness`` out of order. A match is passed on with the later of its
    two rows, a case row without any as soon as none can come. The files of a micro-batch
    appear in ``out`` one after the other.
    """
    left = _dated(spark.readStream.schema(case_schema).parquet(cases)).withColumn("is_case", F.lit(True))
    right = spark.readStream.schema(record_schema).parquet(records).select(*KEYS, *RECORD_COLUMNS).withColumn("is_case", F.lit(False))
    store, found = TableStore(spark, f"{checkpoint}/feeds"), TableStore(spark, f"{out}/_batches")
    files = HadoopFS(spark, out)
    written: dict[int, list[tuple[HadoopFS, str]]] = {}

    def replace_once(tables: TableStore, name: str, rows: DataFrame, info: dict) -> str:
        """The folder of the version that the batch in ``info`` wrote, now or before it stopped."""
        version = tables.latest_version(name)
        if version is None or tables.commit_info(name, version)["batch"] < info["batch"]:
            version = tables.replace(name, rows, info)
            written.setdefault(info["batch"], []).append((HadoopFS(spark, tables.root), tables.version_path(name, version)))
        return tables.version_path(name, version)

    def before(batch_id: int) -> tuple[int | None, dict]:
        """The waiting rows that earlier batches left, and how far each feed had come."""
        for version in reversed(store.versions(WAITING)):
            info = store.commit_info(WAITING, version)
            if info["batch"] < batch_id:
                return version, info
        return None, {"cases": str(START), "records": str(START)}

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        # The id that Spark keeps in the checkpoint tells this stream from others into the same folder.
        stream, label = spark.read.json(f"{checkpoint}/metadata").first()["id"], {"batch": batch_id}
        version, reached = before(batch_id)
        newest = batch.groupBy("is_case").agg(F.max(F.coalesce(_time("reported_at"), _time("updated_at"))).cast("string").alias("at"))
        for row in newest.where("at IS NOT NULL").collect():
            feed = "cases" if row["is_case"] else "records"
            reached[feed] = max(reached[feed], row["at"])
        # No row older than these is still to come.
        next_case, next_record = (F.expr(f"TIMESTAMP_NTZ '{reached[feed]}' - INTERVAL {lateness}") for feed in ("cases", "records"))
        distance = F.expr(f"INTERVAL {apart}")
        settled = F.coalesce(_time("reported_at") + distance < next_record, F.lit(True))

        rows = batch.withColumn("is_new", F.lit(True))
        if version is not None:
            rows = rows.unionByName(store.read(WAITING, version).withColumn("is_new", F.lit(False)))
        known = rows.where("is_case").select(*KEYS, *CASE_COLUMNS, "is_new")
        partners = rows.where("NOT is_case").select(*KEYS, *RECORD_COLUMNS, F.col("is_new").alias("is_new_record"))
        due = F.when(F.col("is_new_record").isNull(), settled).otherwise(F.col("is_new") | F.col("is_new_record"))
        matches = _with_matches(known, partners, apart).where(due).drop("is_new", "is_new_record")
        folder = replace_once(found, stream, matches, label)
        for name in files.list_files(folder):
            if not name.startswith(("_", ".")):
                files.rename(f"{folder}/{name}", f"{out}/{name}")

        # A record also stays while a case row waits that it has matched.
        needed = _time("updated_at") + distance >= F.least(next_case, next_record - distance)
        left_over = rows.where(F.when(F.col("is_case"), ~settled).otherwise(needed)).drop("is_new")
        replace_once(store, WAITING, left_over, {**reached, **label})
        # What this run wrote two batches ago is of no more use, even after a restart.
        for fs, folder in written.pop(batch_id - 2, []):
            fs.delete(folder)

    return run_batches(left.unionByName(right, allowMissingColumns=True), match_batch, checkpoint, available_now)


def end_feeds(spark: SparkSession, cases: str, case_schema: StructType, records: str, record_schema: StructType) -> None:
    """Marks both feeds as ended, so that the next run passes on all case rows that still wait.

    Each feed gets one last row that matches nothing and never appears in the result.
    """
    for folder, schema, at in ((cases, case_schema, "reported_at"), (records, record_schema, "updated_at")):
        # A row with a null key would be filtered out before it moves the watermark.
        last = {at: F.lit(END), "date": F.lit("9000-01-01"), "iso_code": F.lit("end"), "location_key": F.lit(f"end of {at}")}
        columns = [last.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
        spark.range(1).select(*columns).write.mode("append").parquet(folder)
