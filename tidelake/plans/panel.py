"""Jobs that look closer at the reporting panel: last known vaccination figures, reasons
for anomalies, the number of clusters, and periods of steady case level.

Each is runnable as ``fn(spark, folder)`` over a folder of Parquet tables. Of several
reports on one location and date, the latest counts; see ``merge_case_revisions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.joins import bounded_broadcast
from tidelake.operators.asof import newest_values, with_last_known
from tidelake.operators.cleaning import CASE_MEASURES, merge_case_revisions, with_obs_date
from tidelake.operators.cluster_counts import compare_cluster_counts as rate_cluster_counts
from tidelake.operators.explain import explain_outliers
from tidelake.operators.periods import level_periods
from tidelake.plans import jobs
from tidelake.plans.reports import ANOMALY_TABLE, CURATED_TABLE, CURATION_SEED, _filled_wide, _wide_latest
from tidelake.session import new_work_dir, read_table
from tidelake.tables.store import TableStore

CARRIED = ("total_vaccinations", "people_vaccinated", "people_fully_vaccinated")


def _dated_cases(spark: SparkSession, folder: str, *measures: str) -> DataFrame:
    """Case rows with a valid day as ``date``, reduced to their keys and ``measures``."""
    cases = with_obs_date(read_table(spark, folder, "case_reports")).where("obs_date IS NOT NULL")
    return cases.select("location_key", F.col("obs_date").alias("date"), "reported_at", "iso_code", *measures)


def denormalize_last_known(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table with each location's latest known vaccination figures on every case day.

    Most locations report vaccinations weekly at best, so a join by day loses the days in
    between. Country codes count in upper case and without surrounding spaces.
    """
    code = F.upper(F.trim("iso_code"))
    countries = read_table(spark, folder, "country_info").groupBy(code.alias("iso_code"))
    countries = countries.agg(F.max("continent").alias("continent"), F.max("population").alias("population"))
    countries = bounded_broadcast(countries.where("iso_code IS NOT NULL"))
    cases = _dated_cases(spark, folder, *CASE_MEASURES).withColumn("iso_code", code)
    latest = merge_case_revisions(cases.join(countries, "iso_code", "left_semi")).drop("reported_at")

    records = read_table(spark, folder, "vaccination_reports").dropna(subset=["location_key", "date"])
    records = newest_values(records, ["location_key", "date"], [*CARRIED, "new_vaccinations"], ["updated_at", "record_id"])
    known = with_last_known(latest, records, "location_key", "date", CARRIED, ["new_vaccinations"], {"total_vaccinations": "_figures_date"})
    wide = known.join(countries, "iso_code").select(
        "location_key", "date", "iso_code", "continent", "population", *CASE_MEASURES, "new_vaccinations",
        "people_vaccinated", "people_fully_vaccinated", "total_vaccinations", F.datediff("date", "_figures_date").alias("figures_age_days"),
    )
    store = TableStore(spark, new_work_dir(spark, "last-known"))
    store.replace("wide_last_known", wide)
    return store.read("wide_last_known")


def explain_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Every anomaly of the curated latest reports with the measures that set it apart."""
    cases = merge_case_revisions(_dated_cases(spark, folder, *CASE_MEASURES)).withColumnRenamed("date", "obs_date")
    wide = _wide_latest(cases, read_table(spark, folder, "vaccination_reports"), read_table(spark, folder, "country_info"))
    store = TableStore(spark, new_work_dir(spark, "explain-anomalies"))
    store.replace("wide_latest_reports", wide)
    jobs.curate_table(store, "wide_latest_reports", CURATED_TABLE, ANOMALY_TABLE, seed=CURATION_SEED)
    found = explain_outliers(store.read(ANOMALY_TABLE), store.read(CURATED_TABLE), jobs.CURATION_FEATURES)
    return found.select("location_key", "date", "iso_code", "score", "parts", "main_measure", "main_value", "main_typical")


def compare_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The filled wide table in 2 to 8 clusters, to see whether the curation's two suit the data."""
    return rate_cluster_counts(_filled_wide(spark, folder), jobs.CURATION_FEATURES, seed=CURATION_SEED)


def case_level_periods(spark: SparkSession, folder: str, penalty: float = 10.0) -> DataFrame:
    """Periods of steady daily case level per location: a break is a change of the epidemic, or of reporting.

    A higher ``penalty`` gives fewer periods. Days without a count, or with a negative one, are left out.
    """
    latest = merge_case_revisions(_dated_cases(spark, folder, "new_cases")).where("new_cases >= 0")
    return level_periods(latest, "location_key", "date", "new_cases", penalty).withColumnRenamed("mean_value", "mean_cases")


# ---- reference SQL (DuckDB dialect, raw tables registered as views by name) ----

# Case days with a valid date, the latest publication of each, and what was known of vaccinations then.
LAST_KNOWN_SQL = r"""
WITH countries AS (
  SELECT upper(trim(iso_code)) AS iso_code, max(continent) AS continent, max(population) AS population
  FROM country_info GROUP BY 1
), cases AS (
  SELECT location_key, TRY_CAST(date AS DATE) AS date, upper(trim(iso_code)) AS iso_code, reported_at,
         new_cases, new_deaths, total_cases, total_deaths
  FROM case_reports
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
    AND upper(trim(iso_code)) IN (SELECT iso_code FROM countries)
), latest AS (
  SELECT location_key, date, min(iso_code) AS iso_code, max(new_cases) AS new_cases, max(new_deaths) AS new_deaths,
         max(total_cases) AS total_cases, max(total_deaths) AS total_deaths
  FROM (SELECT *, max(reported_at) OVER (PARTITION BY location_key, date) AS newest FROM cases)
  WHERE reported_at = newest GROUP BY location_key, date
)
SELECT l.location_key, l.date, l.iso_code, c.continent, c.population, l.new_cases, l.new_deaths, l.total_cases, l.total_deaths,
  (SELECT arg_max(v.new_vaccinations, (v.updated_at, v.record_id)) FROM vaccination_reports v
   WHERE v.location_key = l.location_key AND v.date = l.date AND v.new_vaccinations IS NOT NULL) AS new_vaccinations,
  (SELECT arg_max(v.people_vaccinated, (v.date, v.updated_at, v.record_id)) FROM vaccination_reports v
   WHERE v.location_key = l.location_key AND v.date <= l.date AND v.people_vaccinated IS NOT NULL) AS people_vaccinated,
  (SELECT arg_max(v.people_fully_vaccinated, (v.date, v.updated_at, v.record_id)) FROM vaccination_reports v
   WHERE v.location_key = l.location_key AND v.date <= l.date AND v.people_fully_vaccinated IS NOT NULL) AS people_fully_vaccinated,
  (SELECT arg_max(v.total_vaccinations, (v.date, v.updated_at, v.record_id)) FROM vaccination_reports v
   WHERE v.location_key = l.location_key AND v.date <= l.date AND v.total_vaccinations IS NOT NULL) AS total_vaccinations,
  CAST(l.date - (SELECT max(v.date) FROM vaccination_reports v
   WHERE v.location_key = l.location_key AND v.date <= l.date AND v.total_vaccinations IS NOT NULL) AS INTEGER) AS figures_age_days
FROM latest l JOIN countries c USING (iso_code)
"""
