"""The wide table of the latest reports, kept current from deliveries of new rows.

A delivery touches some months of report dates. Only those months are read again, merged
and joined, and only their partitions are written; what changed in them is stored as rows
of its own. Every table version carries the delivery it came from, so a delivery that
stopped half-way continues where it was, and a repeated one changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.joins import bounded_broadcast
from tidelake.operators.cleaning import dedupe_dimension, latest_vaccination_record, merge_case_revisions, with_obs_date
from tidelake.session import new_work_dir, read_table
from tidelake.tables.store import TableStore

CASES, VACCINATIONS, WIDE, CHANGES = "latest_cases", "latest_vaccinations", "wide_reports", "wide_changes"
KEYS = ("location_key", "date")
COMPARED = ("iso_code", "new_cases", "total_cases", "total_deaths", "record_id", "total_vaccinations")
CASE_COLUMNS = ("location_key", "date", "reported_at", "iso_code", "new_cases", "total_cases", "total_deaths")
RECORD_COLUMNS = ("location_key", "date", "record_id", "updated_at", "total_vaccinations")


def month() -> Column:
    return F.date_format("date", "yyyy-MM")


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """``keys``, change (inserted, updated or deleted) and ``compared`` of rows that differ between two tables.

    Both have one row per key. Nulls equal each other. Deleted rows have their old values.
    """
    side = lambda table, name: table.select(*keys, F.struct(*compared).alias(name))
    both = side(old, "_old").join(side(new, "_new"), list(keys), "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").otherwise("updated")
    return both.select(*keys, change.alias("change"), F.coalesce("_new", "_old").alias("_row")).select(*keys, "change", "_row.*")


def touched_months(rows: DataFrame, *by: str) -> DataFrame:
    return rows.select(*by, month().alias("month")).distinct()


def apply_delivery(
    store: TableStore, delivery: str, cases: DataFrame, records: DataFrame, countries: DataFrame, months: Sequence[str] | None = None
) -> None:
    """Brings the wide table up to date with newly delivered case rows and vaccination records.

    ``cases`` has a valid DATE as ``date``, and ``countries`` one line per iso_code. Rows count
    as in ``merge_case_revisions`` and ``latest_vaccination_record``, in whatever order they
    are delivered. ``months`` lists the months of both if the caller knows them.
    """
    label = {"delivery": delivery}
    if store.version_with(CHANGES, label) is not None:
        return
    if months is None:
        months = [r["month"] for r in touched_months(cases).union(touched_months(records)).distinct().collect()]

    def merged(table: str, batch: DataFrame, merge) -> DataFrame:
        """The touched months of ``table`` with ``batch`` merged in, written once."""
        if store.version_with(table, label) is None:
            known = store.read_partitions(table, months, batch.schema)
            store.replace_partitions(table, merge(known.unionByName(batch)), month(), label)
        return store.read_partitions(table, months, batch.schema)

    latest_cases = merged(CASES, cases.select(*CASE_COLUMNS), merge_case_revisions)
    newest = lambda rows: latest_vaccination_record(rows.withColumn("iso_code", F.lit(None).cast("string"))).select(*RECORD_COLUMNS)
    latest_records = merged(VACCINATIONS, records.select(*RECORD_COLUMNS), newest)

    version = store.version_with(WIDE, label)
    if version is None:
        wide = latest_cases.join(latest_records, list(KEYS)).join(countries, "iso_code")
        version = store.replace_partitions(WIDE, wide, month(), label, whole=months)
    schema = store.schema(WIDE, version)
    old = store.read_partitions(WIDE, months, schema, version - 1) if version else store.spark.createDataFrame([], schema)
    new = store.read_partitions(WIDE, months, schema, version)
    store.append(CHANGES, changed_rows(old, new, KEYS, COMPARED).select(F.lit(delivery).cast("date").alias("delivery"), "*"), label)


def refresh_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """What each quarterly delivery of case reports and vaccination records changed in the wide table."""
    store = TableStore(spark, new_work_dir(spark, "refresh"))
    cases = with_obs_date(read_table(spark, folder, "case_reports")).where("obs_date IS NOT NULL")
    cases = cases.drop("date").withColumnRenamed("obs_date", "date").select(*CASE_COLUMNS)
    records = read_table(spark, folder, "vaccination_reports").select(*RECORD_COLUMNS)
    countries = dedupe_dimension(read_table(spark, folder, "country_info"), "iso_code", "population")
    store.replace("countries", countries.select("iso_code", "continent", "population"))
    countries = bounded_broadcast(store.read("countries"))
    quarter = lambda at: F.date_trunc("quarter", at).cast("date").cast("string").alias("delivery")
    # Sorted by delivery once, so that each delivery reads its own rows only.
    arrived = {}
    for name, table, at in (("cases", cases, "reported_at"), ("records", records, "updated_at")):
        path = f"{store.root}/_delivered/{name}"
        table.select("*", quarter(at)).hint("rebalance", "delivery").write.partitionBy("delivery").parquet(path)
        arrived[name] = spark.read.schema(table.schema.add("delivery", "string")).parquet(path)
    months: dict[str, set[str]] = {}
    for r in arrived["cases"].transform(touched_months, "delivery").union(arrived["records"].transform(touched_months, "delivery")).collect():
        months.setdefault(r["delivery"], set()).add(r["month"])
    for delivery in sorted(months):
        due = {name: table.where(F.col("delivery") == delivery).drop("delivery") for name, table in arrived.items()}
        apply_delivery(store, delivery, due["cases"], due["records"], countries, sorted(months[delivery]))
    return store.read(CHANGES).select("delivery", *KEYS, "change", *COMPARED)
