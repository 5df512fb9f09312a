"""Jobs over the reporting panel, each runnable as ``fn(spark, folder)``.

``folder`` holds the raw tables as Parquet (``country_info``, ``location_info``,
``case_reports``, ``vaccination_reports``). Every job reads the whole tables and
returns a DataFrame; jobs that store tables put them under a fresh folder of the
session's shared work folder (``spark.checkpoint.dir``).

The wide table joins countries, case reports and vaccination records per
(iso_code, location_key, date); curation clusters it on eight unscaled measures
and sets the smaller cluster apart as anomalies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.functions.columns import strict_iso_date
from tidelake.functions.joins import bounded_broadcast
from tidelake.functions.partitions import in_bounded_parts
from tidelake.operators.cleaning import (
    LATEST_CASE_COLUMNS as CASE_COLUMNS,
    dedupe_dimension,
    fill_numeric_nulls,
    latest_case_revision,
    latest_per_key,
    latest_vaccination_record,
    revision_tie_break,
    validate_reports,
)
from tidelake.operators.clustering import ANOMALY, CURATED, fit_clusters
from tidelake.operators.denormalize import denormalize
from tidelake.operators.profiling import approx_distinct_keys, approx_quantiles, null_profile, running_checks
from tidelake.plans import jobs
from tidelake.session import new_work_dir, read_table
from tidelake.tables.store import TableStore

COUNTRY_KEYS = ["iso_code"]
REPORT_KEYS = ["iso_code", "location_key", "date"]

# Seed used for the clustering of the panel (any fixed value gives a reproducible split).
CURATION_SEED = 7


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


def wide_reports(spark: SparkSession, folder: str, dates: Callable[[Column], Column] | None = None) -> DataFrame:
    """Countries ⋈ case reports ⋈ vaccination records, exact keys, nothing deduplicated.

    ``dates`` (a predicate on a DATE column) keeps only report dates it accepts; it is
    applied to both fact tables before the join, where the vaccination side's filter
    reaches the Parquet scan.
    """
    cases = read_table(spark, folder, "case_reports")
    vaccinations = read_table(spark, folder, "vaccination_reports")
    if dates is not None:
        cases = cases.where(dates(strict_iso_date(F.col("date"))))
        vaccinations = vaccinations.where(dates(F.col("date")))
    return denormalize(read_table(spark, folder, "country_info"), cases, vaccinations, COUNTRY_KEYS, REPORT_KEYS)


def _stored_wide(spark: SparkSession, folder: str, store: TableStore, name: str = "wide_reports") -> DataFrame:
    store.replace(name, wide_reports(spark, folder))
    return store.read(name)


def denormalize_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table, written as a new table version and read back."""
    return _stored_wide(spark, folder, _store(spark, "denormalize"))


def fill_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table with null and NaN set to 0 in every top-level numeric column."""
    filled = fill_numeric_nulls(wide_reports(spark, folder))
    return filled.select(
        "iso_code",
        "location_key",
        "date",
        "population",
        "median_age",
        "health",
        "new_cases",
        "reproduction_rate",
        "notes",
        "total_boosters",
        "source_url",
    )


def null_profile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every column of the wide table before any filling."""
    return null_profile(wide_reports(spark, folder))


def validate_case_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every case report once with obs_date and reject_reason; valid rows and the quarantine
    are stored as two tables from one write."""
    store = _store(spark, "validate")
    checked = validate_reports(read_table(spark, folder, "case_reports"), read_table(spark, folder, "location_info"))
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    versions = store.replace_split(
        checked.withColumn("_outcome", outcome), "_outcome", {"valid": "case_reports_valid", "rejected": "case_reports_quarantine"}
    )
    both = store.read("case_reports_valid", versions["case_reports_valid"]).unionByName(
        store.read("case_reports_quarantine", versions["case_reports_quarantine"])
    )
    return both.select("iso_code", "location_key", "date", "obs_date", "new_cases", "reported_at", "reject_reason")


def latest_case_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently published case report per location and date."""
    return latest_case_revision(read_table(spark, folder, "case_reports"))


def latest_vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    """The last updated vaccination record per location and date."""
    return latest_vaccination_record(read_table(spark, folder, "vaccination_reports"), drop=["source_url"])


def wide_latest_full(spark: SparkSession, folder: str) -> DataFrame:
    """Latest case revision ⋈ latest vaccination record per (location_key, date), with the
    attributes of the case row's country (country lines reduced to one per exact code).

    Every case and vaccination measure is kept; the vaccination record's own iso_code
    gives way to the case row's.
    """
    cases = latest_case_revision(read_table(spark, folder, "case_reports"))
    return _wide_latest(cases, read_table(spark, folder, "vaccination_reports"), read_table(spark, folder, "country_info"))


def _wide_latest(latest_cases: DataFrame, vaccinations: DataFrame, countries: DataFrame) -> DataFrame:
    cases = latest_cases.withColumnRenamed("obs_date", "date")
    vacc = latest_vaccination_record(vaccinations, drop=["source_url"]).drop("iso_code")
    countries = dedupe_dimension(countries, "iso_code", "population")
    facts = cases.join(vacc, ["location_key", "date"], "inner")
    dims = bounded_broadcast(countries.select("iso_code", "continent", "population"))
    joined = facts.join(dims, "iso_code", "inner")
    first = ["location_key", "date", "iso_code", "continent", "population"]
    return joined.select(*first, *[c for c in joined.columns if c not in first])


def wide_latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated wide table: one row per (location_key, date)."""
    return wide_latest_full(spark, folder).select(
        "location_key",
        "date",
        "iso_code",
        "continent",
        "population",
        "new_cases",
        "total_cases",
        "total_deaths",
        "record_id",
        "total_vaccinations",
        "people_fully_vaccinated",
    )


# ---- curation ---------------------------------------------------------------

CURATED_TABLE = "curated_reports"
ANOMALY_TABLE = "anomaly_reports"


def curate_reports(spark: SparkSession, folder: str, k: int = 2, seed: int = CURATION_SEED) -> DataFrame:
    """The wide table stored, filled, clustered into ``k`` groups and stored as curated
    (largest cluster) and anomaly tables; returns both read back with a ``split`` column."""
    store = _store(spark, "curate")
    store.replace("wide_reports", wide_reports(spark, folder))
    result = jobs.curate_table(store, "wide_reports", CURATED_TABLE, ANOMALY_TABLE, k=k, seed=seed)
    return jobs.filled_with_split(store, CURATED_TABLE, ANOMALY_TABLE, result.versions)


def curate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Two-cluster curation of the wide table: every filled row once with its split."""
    return curate_reports(spark, folder).select(
        "iso_code",
        "location_key",
        "date",
        "population",
        "new_cases",
        "new_deaths",
        "total_cases",
        "total_deaths",
        "new_vaccinations",
        "people_vaccinated",
        "people_fully_vaccinated",
        "total_vaccinations",
        "record_id",
        "split",
    )


def curate_anomalies_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Curation with ``k`` clusters: rank 0 (largest) is curated, every other rank an anomaly."""
    store = _store(spark, "curate-k")
    store.replace("wide_reports", wide_reports(spark, folder))
    wide = store.read("wide_reports")
    scored, _ = jobs.score(wide, jobs.CURATION_FEATURES, k, CURATION_SEED, 200, None)
    store.replace_split(scored, "split", {CURATED: CURATED_TABLE, ANOMALY: ANOMALY_TABLE})
    both = jobs.filled_with_split(
        store, CURATED_TABLE, ANOMALY_TABLE, {CURATED_TABLE: 0, ANOMALY_TABLE: 0}
    )
    return both.select(
        "location_key", "date", "record_id", "total_cases", "total_vaccinations", "cluster_rank", "split"
    )


def curate_latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Curation over the deduplicated wide table (one row per location and date)."""
    store = _store(spark, "curate-latest")
    store.replace("wide_latest_reports", wide_latest_full(spark, folder))
    result = jobs.curate_table(store, "wide_latest_reports", CURATED_TABLE, ANOMALY_TABLE, seed=CURATION_SEED)
    both = jobs.filled_with_split(store, CURATED_TABLE, ANOMALY_TABLE, result.versions)
    return both.select("location_key", "date", "iso_code", "total_cases", "total_vaccinations", "split")


def split_moves(before: DataFrame, now: DataFrame) -> DataFrame:
    """Per country of ``now``, the rows that both splits hold and those that changed sides.

    Both tables have location_key, date, iso_code and split, one row per location and date.
    """
    earlier = before.select("location_key", "date", F.col("split").alias("_before"))
    changed = F.col("split") != F.col("_before")
    return now.join(earlier, ["location_key", "date"]).groupBy("iso_code").agg(
        F.count("*").alias("n_compared"),
        F.count_if(changed & (F.col("split") == ANOMALY)).alias("n_to_anomaly"),
        F.count_if(changed & (F.col("split") == CURATED)).alias("n_to_curated"),
    )


def curation_drift_report(
    spark: SparkSession, folder: str, cutoffs: Sequence[str | None] = ("2021-07-01", "2022-01-01", None)
) -> DataFrame:
    """How many rows of each country changed sides from one curation to the next.

    The panel is curated as it was known before each of ``cutoffs`` (None: all of it),
    each time as a new version of the curated and the anomaly table. Of the reports
    published for a location and date at the same time, the smallest iso_code counts.
    """
    store = _store(spark, "curation-drift")
    countries = read_table(spark, folder, "country_info")
    report = before = None
    for cutoff in cutoffs:
        cases, vaccinations = read_table(spark, folder, "case_reports"), read_table(spark, folder, "vaccination_reports")
        if cutoff:
            cases, vaccinations = cases.where(F.col("reported_at") < cutoff), vaccinations.where(F.col("updated_at") < cutoff)
        dated = cases.withColumn("obs_date", strict_iso_date(F.col("date"))).where("obs_date IS NOT NULL").select(*CASE_COLUMNS)
        ties = [F.desc("reported_at"), F.asc_nulls_last("iso_code"), *map(F.desc, revision_tie_break(CASE_COLUMNS))]
        newest = F.row_number().over(Window.partitionBy("location_key", "obs_date").orderBy(*ties))
        latest = dated.withColumn("_place", newest).where("_place = 1").drop("_place")
        store.replace("wide_latest_reports", _wide_latest(latest, vaccinations, countries))
        result = jobs.curate_table(store, "wide_latest_reports", CURATED_TABLE, ANOMALY_TABLE, seed=CURATION_SEED)
        now = jobs.filled_with_split(store, CURATED_TABLE, ANOMALY_TABLE, result.versions)
        if before is not None:
            version = F.lit(result.versions[CURATED_TABLE]).cast("int").alias("version")
            moves = split_moves(before, now).select(version, "*")
            report = moves if report is None else report.unionByName(moves)
        before = now
    return report


def _filled_wide(spark: SparkSession, folder: str, dates: Callable[[Column], Column] | None = None) -> DataFrame:
    """The filled wide table as a plan; clustering caches only its feature columns."""
    return fill_numeric_nulls(wide_reports(spark, folder, dates))


def kmeans_centres(spark: SparkSession, folder: str) -> DataFrame:
    """The two ranked k-means centres of the filled wide table with their sizes."""
    filled = _filled_wide(spark, folder)
    clusters = fit_clusters(
        filled, jobs.CURATION_FEATURES, k=2, seed=CURATION_SEED, tie_features=jobs.CURATION_TIE_FEATURES
    )
    return clusters.to_df(spark)


def score_with_fitted_centres(spark: SparkSession, folder: str, cutoff: str = "2022-01-01") -> DataFrame:
    """Centres fitted on rows before ``cutoff``; rows from ``cutoff`` on get the nearest centre's rank."""
    edge = F.lit(cutoff).cast("date")
    older = _filled_wide(spark, folder, lambda d: d < edge)
    newer = _filled_wide(spark, folder, lambda d: d >= edge)
    clusters = fit_clusters(
        older, jobs.CURATION_FEATURES, k=2, seed=CURATION_SEED, tie_features=jobs.CURATION_TIE_FEATURES
    )
    return clusters.assign(newer).select("location_key", "date", "record_id", "total_cases", "cluster_rank")


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of each curation feature of the filled wide table."""
    filled = _filled_wide(spark, folder)
    return approx_quantiles(filled, jobs.CURATION_FEATURES, [0.25, 0.5, 0.75, 0.99])


def approx_distinct_report_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per country code as written: rows and estimated distinct (location_key, date) pairs."""
    cases = read_table(spark, folder, "case_reports")
    return approx_distinct_keys(cases, "iso_code", ["location_key", "date"])


def curate_seed_stability(
    spark: SparkSession, folder: str, seeds=(1, 7, 42), partition_counts=(4, 16)
) -> DataFrame:
    """One row per (seed, partition count): split sizes and how many rows changed split
    against the first setting. A stable curation shows zero changes everywhere.

    A few settings are fitted at a time, as one with few partitions leaves cores idle.
    All splits are compared in one scan. An empty table gives zeros."""
    store = _store(spark, "stability")
    store.replace("wide_reports", wide_reports(spark, folder))
    filled = fill_numeric_nulls(store.read("wide_reports"))
    settings = [(seed, parts) for seed in seeds for parts in partition_counts]

    def in_curated(setting: tuple[int, int]) -> Column:
        seed, parts = setting
        clusters = fit_clusters(
            filled.repartition(parts), jobs.CURATION_FEATURES, k=2, seed=seed, tie_features=jobs.CURATION_TIE_FEATURES
        )
        return clusters.rank_column() == 0

    with ThreadPoolExecutor(len(seeds)) as pool:
        curated = list(pool.map(in_curated, settings))
    splits = filled.select(*[c.alias(f"s{i}") for i, c in enumerate(curated)])
    counts = [
        F.struct(
            F.lit(seed).alias("seed"),
            F.lit(parts).alias("partitions"),
            F.count_if(f"s{i}").alias("n_curated"),
            F.count_if(~F.col(f"s{i}")).alias("n_anomaly"),
            F.count_if(F.col(f"s{i}") != F.col("s0")).alias("n_changed"),
        )
        for i, (seed, parts) in enumerate(settings)
    ]
    return splits.agg(F.array(*counts).alias("settings")).select(F.inline("settings"))


def anomaly_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country of the curated wide table: rows, rows set apart as anomalies and their
    share, to review where the clustering concentrates its anomalies."""
    both = curate_reports(spark, folder)
    return both.groupBy("iso_code", "continent").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("split") == ANOMALY).alias("n_anomaly"),
        (F.count_if(F.col("split") == ANOMALY) / F.count(F.lit(1))).alias("anomaly_share"),
    )


def cumulative_consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Locations whose running totals disagree with their daily counts or drop over time.

    Cases: of the first publications, the increase of total_cases from one day to the
    next should equal new_cases; days on which either total or the count is missing
    prove nothing. Vaccinations: the last record per (location, date). No counter
    should fall below an earlier value. One row per (source, location_key, measure)
    with at least one problem.
    """
    cases = read_table(spark, folder, "case_reports")
    dated = cases.withColumn("obs_date", strict_iso_date(F.col("date"))).where(F.col("obs_date").isNotNull())
    # First publication per (location, date); tied timestamps ordered as for revisions.
    earliest_first = -F.unix_micros(F.col("reported_at").cast("timestamp"))
    first = latest_per_key(
        dated.select("location_key", "obs_date", "reported_at", "iso_code", "new_cases", "new_deaths", "total_cases", "total_deaths"),
        ["location_key", "obs_date"],
        [earliest_first, *revision_tie_break(CASE_COLUMNS)],
    ).select("location_key", "obs_date", "iso_code", "new_cases", "total_cases")
    # A location has at most one row per day.
    first = in_bounded_parts(first, cases.count(), "location_key")
    days = Window.partitionBy("location_key").orderBy("obs_date")
    day_before = F.lag("obs_date").over(days) == F.date_sub("obs_date", 1)
    increase = F.when(day_before, F.col("total_cases") - F.lag("total_cases").over(days))
    highest = F.max("total_cases").over(days.rowsBetween(Window.unboundedPreceding, -1))
    case_flags = first.select(
        F.lit("case_reports").alias("source"),
        "location_key",
        "iso_code",
        F.lit("total_cases").alias("measure"),
        "obs_date",
        F.coalesce(increase != F.col("new_cases"), F.lit(False)).alias("mismatch"),
        F.coalesce(F.col("total_cases") < highest, F.lit(False)).alias("drop"),
    )

    records = read_table(spark, folder, "vaccination_reports")
    vacc = latest_vaccination_record(records, drop=["new_vaccinations", "vaccines", "source_url"])
    vacc = in_bounded_parts(vacc.withColumn("_month", F.date_trunc("month", F.col("date"))), records.count(), "location_key", "_month")
    counters = ["total_vaccinations", "people_vaccinated", "people_fully_vaccinated", "total_boosters"]
    vchecked = running_checks(vacc, "location_key", "date", counters, None, "_month")
    per_counter = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("measure"),
                    (F.col(c) < F.col(f"previous_max_{c}")).alias("drop"),
                    F.col(c).isNotNull().alias("present"),
                )
                for c in counters
            ]
        )
    )
    vacc_flags = (
        vchecked.select("location_key", "iso_code", F.col("date").alias("obs_date"), per_counter.alias("m"))
        .where("m.present")
        .select(
            F.lit("vaccination_reports").alias("source"),
            "location_key",
            "iso_code",
            F.col("m.measure").alias("measure"),
            "obs_date",
            F.lit(False).alias("mismatch"),
            F.coalesce(F.col("m.drop"), F.lit(False)).alias("drop"),
        )
    )

    flags = case_flags.unionByName(vacc_flags)
    report = flags.groupBy("source", "location_key", "measure").agg(
        F.min(F.upper(F.trim("iso_code"))).alias("iso_code"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("mismatch")).alias("n_mismatch"),
        F.count_if(F.col("drop")).alias("n_drops"),
        F.min(F.when(F.col("mismatch") | F.col("drop"), F.col("obs_date"))).alias("first_problem_date"),
    )
    return report.where((F.col("n_mismatch") > 0) | (F.col("n_drops") > 0))


# ---- reference SQL (DuckDB dialect, raw tables registered as views by name) ----

# A case date as DATE when it is exactly a valid yyyy-MM-dd day, else NULL.
_OBS_DATE = (
    "CASE WHEN regexp_full_match(r.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) END"
)

WIDE_COLUMNS = (
    "iso_code", "location_key", "date", "continent", "location", "population", "population_density",
    "median_age", "aged_65_older", "gdp_per_capita", "hospital_beds_per_thousand", "life_expectancy",
    "human_development_index", "health", "tags", "new_cases", "new_deaths", "total_cases", "total_deaths",
    "reproduction_rate", "source", "reported_at", "notes", "record_id", "total_vaccinations",
    "people_vaccinated", "people_fully_vaccinated", "total_boosters", "new_vaccinations", "vaccines",
    "source_url", "updated_at",
)

# The wide table: countries, case reports and vaccination records on exact keys.
WIDE_REPORTS_SQL = f"""
SELECT c.iso_code, r.location_key, v.date, c.continent, c.location, c.population, c.population_density,
       c.median_age, c.aged_65_older, c.gdp_per_capita, c.hospital_beds_per_thousand, c.life_expectancy,
       c.human_development_index, c.health, c.tags, r.new_cases, r.new_deaths, r.total_cases, r.total_deaths,
       r.reproduction_rate, r.source, r.reported_at, r.notes, v.record_id, v.total_vaccinations,
       v.people_vaccinated, v.people_fully_vaccinated, v.total_boosters, v.new_vaccinations, v.vaccines,
       v.source_url, v.updated_at
FROM country_info c
JOIN case_reports r ON c.iso_code = r.iso_code
JOIN vaccination_reports v
  ON r.iso_code = v.iso_code AND r.location_key = v.location_key AND v.date = {_OBS_DATE}
"""

_DOUBLE_COLUMNS = {
    "population_density", "median_age", "aged_65_older", "gdp_per_capita", "hospital_beds_per_thousand",
    "life_expectancy", "human_development_index", "reproduction_rate",
}


def _zero(col: str) -> str:
    if col in _DOUBLE_COLUMNS:
        return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END AS {col}"
    return f"coalesce({col}, 0) AS {col}"


def _missing(col: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if col in _DOUBLE_COLUMNS else f"{col} IS NULL"


# The wide table with numeric nulls and NaN set to 0 (listed columns).
FILLED_REPORTS_SQL = f"""
SELECT iso_code, location_key, date, {_zero('population')}, {_zero('median_age')}, health, {_zero('new_cases')},
       {_zero('reproduction_rate')}, notes, {_zero('total_boosters')}, source_url
FROM ({WIDE_REPORTS_SQL}) w
"""

# Null count of every wide-table column (NaN counts as null in DOUBLE columns).
NULL_PROFILE_SQL = f"WITH w AS ({WIDE_REPORTS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {_missing(c)}) AS n_null FROM w"
    for c in WIDE_COLUMNS
)

# Every case report with its parsed date and reason for rejection (NULL when valid).
VALIDATED_REPORTS_SQL = f"""
SELECT r.iso_code, r.location_key, r.date, {_OBS_DATE} AS obs_date, r.new_cases, r.reported_at,
       CASE WHEN {_OBS_DATE} IS NULL THEN 'bad_date'
            WHEN NOT EXISTS (SELECT 1 FROM location_info l WHERE l.location_key = r.location_key)
            THEN 'unknown_location' END AS reject_reason
FROM case_reports r
"""

# The last updated vaccination record per location and date (ties: greatest record_id).
LATEST_VACCINATIONS_SQL = """
SELECT location_key, date, record_id, iso_code, total_vaccinations, people_vaccinated,
       people_fully_vaccinated, total_boosters, new_vaccinations, vaccines, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY location_key, date ORDER BY updated_at DESC, record_id DESC) AS rn
      FROM vaccination_reports) t
WHERE rn = 1
"""

# Latest publication first; ties: more measures filled, larger values, then iso_code.
_REVISION_ORDER = (
    "r.reported_at DESC, (CAST(r.new_cases IS NOT NULL AS INTEGER) + CAST(r.new_deaths IS NOT NULL AS INTEGER)"
    " + CAST(r.total_cases IS NOT NULL AS INTEGER) + CAST(r.total_deaths IS NOT NULL AS INTEGER)) DESC,"
    " r.total_cases DESC NULLS LAST, r.new_cases DESC NULLS LAST, r.total_deaths DESC NULLS LAST,"
    " r.new_deaths DESC NULLS LAST, r.iso_code DESC NULLS LAST"
)

# The latest publication per location and valid report date.
LATEST_CASE_REVISION_SQL = f"""
SELECT location_key, obs_date, reported_at, iso_code, new_cases, new_deaths, total_cases, total_deaths
FROM (
  SELECT r.*, {_OBS_DATE} AS obs_date,
         row_number() OVER (PARTITION BY r.location_key, {_OBS_DATE} ORDER BY {_REVISION_ORDER}) AS rn
  FROM case_reports r) t
WHERE rn = 1 AND obs_date IS NOT NULL
"""

_COUNTRY_NULLS = " + ".join(
    f"CAST({_missing(c)} AS INTEGER)"
    for c in (
        "iso_code", "continent", "location", "population", "population_density", "median_age", "aged_65_older",
        "gdp_per_capita", "hospital_beds_per_thousand", "life_expectancy", "human_development_index", "health", "tags",
    )
)

# Latest case revision ⋈ latest vaccination record, with the attributes of one country line per code.
WIDE_LATEST_REPORTS_SQL = f"""
WITH cases AS (
  SELECT * FROM (
    SELECT r.*, {_OBS_DATE} AS obs_date,
           row_number() OVER (PARTITION BY r.location_key, {_OBS_DATE} ORDER BY {_REVISION_ORDER}) AS rn
    FROM case_reports r) t
  WHERE rn = 1 AND obs_date IS NOT NULL
), vacc AS ({LATEST_VACCINATIONS_SQL}),
countries AS (
  SELECT * FROM (
    SELECT iso_code, continent, population,
           row_number() OVER (PARTITION BY iso_code ORDER BY {_COUNTRY_NULLS} ASC, population DESC NULLS LAST) AS rn
    FROM country_info) t
  WHERE rn = 1
)
SELECT c.location_key, c.obs_date AS date, c.iso_code, k.continent, k.population, c.new_cases, c.total_cases,
       c.total_deaths, v.record_id, v.total_vaccinations, v.people_fully_vaccinated
FROM cases c
JOIN vacc v ON c.location_key = v.location_key AND c.obs_date = v.date
JOIN countries k ON c.iso_code = k.iso_code
"""

_FIRST_ORDER = _REVISION_ORDER.replace("r.reported_at DESC", "r.reported_at ASC", 1)

# Locations whose running totals disagree with their daily counts or drop over time.
CONSISTENCY_REPORT_SQL = f"""
WITH first_pub AS (
  SELECT * FROM (
    SELECT r.location_key, {_OBS_DATE} AS obs_date, r.iso_code, r.new_cases, r.total_cases,
           row_number() OVER (PARTITION BY r.location_key, {_OBS_DATE} ORDER BY {_FIRST_ORDER}) AS rn
    FROM case_reports r) t
  WHERE rn = 1 AND obs_date IS NOT NULL
), case_flags AS (
  SELECT 'case_reports' AS source, location_key, iso_code, 'total_cases' AS measure, obs_date,
         coalesce(lag(obs_date) OVER w + 1 = obs_date AND total_cases - lag(total_cases) OVER w <> new_cases, false) AS mismatch,
         coalesce(total_cases < max(total_cases) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS dropped
  FROM first_pub
  WINDOW w AS (PARTITION BY location_key ORDER BY obs_date)
), vacc AS ({LATEST_VACCINATIONS_SQL}),
vacc_long AS (
  SELECT location_key, iso_code, date, 'total_vaccinations' AS measure, total_vaccinations AS v FROM vacc
  UNION ALL SELECT location_key, iso_code, date, 'people_vaccinated', people_vaccinated FROM vacc
  UNION ALL SELECT location_key, iso_code, date, 'people_fully_vaccinated', people_fully_vaccinated FROM vacc
  UNION ALL SELECT location_key, iso_code, date, 'total_boosters', total_boosters FROM vacc
), vacc_flags AS (
  SELECT 'vaccination_reports' AS source, location_key, iso_code, measure, date AS obs_date, false AS mismatch,
         coalesce(v < max(v) OVER (PARTITION BY location_key, measure ORDER BY date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS dropped
  FROM vacc_long WHERE v IS NOT NULL
), flags AS (SELECT * FROM case_flags UNION ALL SELECT * FROM vacc_flags)
SELECT source, location_key, measure, min(upper(trim(iso_code))) AS iso_code, count(*) AS n_days, count(*) FILTER (WHERE mismatch) AS n_mismatch,
       count(*) FILTER (WHERE dropped) AS n_drops, min(obs_date) FILTER (WHERE mismatch OR dropped) AS first_problem_date
FROM flags
GROUP BY source, location_key, measure
HAVING count(*) FILTER (WHERE mismatch) > 0 OR count(*) FILTER (WHERE dropped) > 0
"""
