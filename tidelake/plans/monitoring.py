"""Jobs that watch the reporting panel: completeness, country totals and rows lost in joins.

As in the other report jobs, ``folder`` holds the raw tables as Parquet, and every job reads
them whole. A country is its code in upper case without surrounding spaces. Each job is
followed by its reference SQL (DuckDB dialect, raw tables registered as views by name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.functions.columns import strict_iso_date
from tidelake.functions.joins import bounded_broadcast
from tidelake.functions.partitions import in_bounded_parts
from tidelake.session import new_work_dir, read_table
from tidelake.tables.store import TableStore

_DAY_SQL = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({0}, '%Y-%m-%d') AS DATE) END"
)


def _plain(name: str) -> Column:
    return F.upper(F.trim(F.col(name)))


def _dated_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Case reports with a valid date, all those of one location and day in one partition.

    The steps per publication and per day that follow then need no further shuffle.
    """
    reports = read_table(spark, folder, "case_reports")
    cases = reports.withColumn("obs_date", strict_iso_date(F.col("date")))
    measures = ["reported_at", "new_cases", "new_deaths"]
    dated = cases.where("obs_date IS NOT NULL").select(_plain("iso_code").alias("iso_code"), "location_key", "obs_date", *measures)
    return in_bounded_parts(dated, reports.count(), "iso_code", "location_key", "obs_date")


def reporting_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and month, how many cases became known how many weeks later.

    The first publication for a location and day adds its count, each later one what it
    changes. Repeated rows are one publication. A publication without a time counts as
    the first and has no delay.
    """
    place = ["iso_code", "location_key", "obs_date"]
    counted = _dated_cases(spark, folder).where("new_cases IS NOT NULL")
    published = counted.groupBy(*place, "reported_at").agg(F.max("new_cases").alias("known"))
    before = F.lag("known", 1, 0).over(Window.partitionBy(*place).orderBy("reported_at"))
    delay = F.floor(F.datediff(F.to_date("reported_at"), "obs_date") / 7).cast("int")
    changes = published.select(
        "iso_code",
        F.trunc("obs_date", "month").alias("obs_month"),
        delay.alias("delay_weeks"),
        (F.col("known") - before).alias("change"),
    )
    return changes.groupBy("iso_code", "obs_month", "delay_weeks").agg(
        F.count("*").alias("n_publications"), F.sum("change").alias("case_change")
    )


REPORTING_TRIANGLE_SQL = f"""
WITH published AS (
  SELECT upper(trim(iso_code)) AS iso_code, location_key, {_DAY_SQL.format("date")} AS day, reported_at, max(new_cases) AS known
  FROM case_reports WHERE new_cases IS NOT NULL AND {_DAY_SQL.format("date")} IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT *, known - lag(known, 1, 0) OVER (PARTITION BY iso_code, location_key, day ORDER BY reported_at NULLS FIRST) AS change
  FROM published
)
SELECT iso_code, CAST(date_trunc('month', day) AS DATE) AS obs_month,
       CAST(floor((CAST(reported_at AS DATE) - day) / 7.0) AS INT) AS delay_weeks,
       count(*) AS n_publications, CAST(sum(change) AS BIGINT) AS case_change
FROM changes GROUP BY ALL
"""


def country_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, deaths and people vaccinated per country and day with a case report.

    Only the latest publication of a location and day counts; tied ones give each measure
    its greatest value. A location keeps its last vaccination figure until the next one,
    so weekly reports count on every day. For that, each figure enters as its change
    against the one before, and the changes are summed over the country's days.
    """
    place = ["iso_code", "location_key", "obs_date"]
    measures = ["new_cases", "new_deaths"]
    published = _dated_cases(spark, folder).groupBy(*place, "reported_at").agg(*[F.max(m).alias(m) for m in measures])
    when = F.coalesce(F.unix_micros(F.col("reported_at").cast("timestamp")), F.lit(-(2**63)))
    latest = published.groupBy(*place).agg(*[F.coalesce(F.max_by(m, when), F.lit(0)).alias(m) for m in measures])
    reported = latest.groupBy("iso_code", F.col("obs_date").alias("date")).agg(
        F.count("*").alias("n_locations"), *[F.sum(m).alias(m) for m in measures]
    )

    records = read_table(spark, folder, "vaccination_reports").where("people_vaccinated IS NOT NULL AND date IS NOT NULL")
    records = in_bounded_parts(records.withColumn("iso_code", _plain("iso_code")), records.count(), "iso_code", "location_key")
    newest = F.max(F.struct("updated_at", "record_id", "people_vaccinated"))["people_vaccinated"]
    figures = records.groupBy("iso_code", "location_key", "date").agg(newest.alias("figure"))
    before = F.lag("figure", 1, 0).over(Window.partitionBy("iso_code", "location_key").orderBy("date"))
    vaccinated = figures.select("iso_code", "date", (F.col("figure") - before).alias("change")).groupBy("iso_code", "date").agg(F.sum("change").alias("change"))

    # From here on, at most one row per country and day.
    both = reported.unionByName(vaccinated, allowMissingColumns=True).groupBy("iso_code", "date")
    days = both.agg(*[F.max(c).alias(c) for c in ("n_locations", *measures, "change")])
    country = Window.partitionBy("iso_code").orderBy(F.unix_date("date"))
    so_far = F.coalesce(F.sum("change").over(country.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    week = F.sum("new_cases").over(country.rangeBetween(-6, 0))
    days = days.withColumn("people_vaccinated", so_far).withColumn("week", week).where("n_locations IS NOT NULL")
    people = read_table(spark, folder, "country_info").groupBy(_plain("iso_code").alias("iso_code")).agg(F.max("population").alias("people"))
    share = F.when(F.col("people") != 0, F.col("week") * 100000.0 / F.col("people"))
    return days.join(bounded_broadcast(people), "iso_code", "left").select(
        "iso_code", "date", "n_locations", *measures, share.alias("cases_7d_per_100k"), "people_vaccinated"
    )


COUNTRY_DAILY_SUMMARY_SQL = f"""
WITH dated AS (
  SELECT upper(trim(iso_code)) AS iso_code, location_key, {_DAY_SQL.format("date")} AS day, reported_at, new_cases, new_deaths
  FROM case_reports
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY iso_code, location_key, day ORDER BY reported_at DESC NULLS LAST) AS place
  FROM dated WHERE day IS NOT NULL
), latest AS (
  SELECT iso_code, location_key, day, coalesce(max(new_cases), 0) AS new_cases, coalesce(max(new_deaths), 0) AS new_deaths
  FROM ranked WHERE place = 1 GROUP BY ALL
), days AS (
  SELECT iso_code, day, count(*) AS n_locations, CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
  FROM latest GROUP BY ALL
), records AS (
  SELECT upper(trim(iso_code)) AS iso_code, location_key, date, people_vaccinated AS figure FROM vaccination_reports
  WHERE people_vaccinated IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(iso_code)), location_key, date
    ORDER BY updated_at DESC NULLS LAST, record_id DESC NULLS LAST, people_vaccinated DESC) = 1
), valid AS (
  SELECT *, lead(date) OVER (PARTITION BY iso_code, location_key ORDER BY date) AS until FROM records
), vaccinated AS (
  SELECT d.iso_code, d.day, sum(v.figure) AS people FROM days d JOIN valid v
  ON d.iso_code IS NOT DISTINCT FROM v.iso_code AND v.date <= d.day AND (v.until IS NULL OR v.until > d.day) GROUP BY ALL
), countries AS (SELECT upper(trim(iso_code)) AS iso_code, max(population) AS people FROM country_info GROUP BY ALL)
SELECT d.iso_code, d.day AS date, d.n_locations, d.new_cases, d.new_deaths,
       CASE WHEN c.people <> 0 THEN sum(d.new_cases) OVER (PARTITION BY d.iso_code ORDER BY d.day
         RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) * 100000.0 / c.people END AS cases_7d_per_100k,
       CAST(coalesce(v.people, 0) AS BIGINT) AS people_vaccinated
FROM days d LEFT JOIN vaccinated v ON d.iso_code IS NOT DISTINCT FROM v.iso_code AND d.day = v.day
LEFT JOIN countries c ON d.iso_code = c.iso_code
"""

_SOURCES = ("country_info", "case_reports", "vaccination_reports")


def _with_match(
    store: TableStore, tables: dict[str, DataFrame], keyed: dict[str, DataFrame], keys: list[str], name: str
) -> dict[str, DataFrame]:
    """``tables`` with a column ``name``: whether the row is part of the three-way join of
    ``keyed`` on ``keys`` (country, location, day; the country table has the first alone).

    The keys that join are stored, as every table is compared with them in a job of its own.
    """
    countries = keyed["country_info"].select(keys[0]).distinct()
    facts = [keyed[source].select(*keys) for source in _SOURCES[1:]]
    common = facts[0].join(bounded_broadcast(countries), keys[0], "left_semi").join(facts[1], keys, "left_semi").distinct()
    stored = f"keys_{name.lstrip('_')}"
    store.replace(stored, common)
    common = store.read(stored)
    flag = F.lit(True).alias(name)
    found = {source: common.select(*keys, flag) for source in _SOURCES[1:]}
    found["country_info"] = common.select(keys[0]).distinct().select(keys[0], flag)
    return {
        source: table.join(found[source], keys[:1] if source == "country_info" else keys, "left").withColumn(name, F.coalesce(name, F.lit(False)))
        for source, table in tables.items()
    }


def denormalization_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each source by what became of them in the wide table's inner joins.

    Rows that did not join are stored with their ``outcome`` in ``<source>_unmatched``;
    ``repairable`` marks those that would join if case and surrounding spaces of the keys
    were ignored everywhere.
    """
    store = TableStore(spark, new_work_dir(spark, "unmatched"))
    raw = {source: read_table(spark, folder, source) for source in _SOURCES}
    exact, loose = ["_country", "_location", "_day"], ["_plain_country", "_plain_location", "_plain_day"]
    keyed = {}
    for source, table in raw.items():
        keyed[source] = table.withColumns({exact[0]: F.col("iso_code"), loose[0]: _plain("iso_code")})
        if source != "country_info":
            text = F.col("date").cast("string")
            places = {exact[1]: F.col("location_key"), loose[1]: _plain("location_key")}
            keyed[source] = keyed[source].withColumns(places | {exact[2]: strict_iso_date(text), loose[2]: strict_iso_date(F.trim(text))})
    checked = _with_match(store, _with_match(store, keyed, keyed, exact, "_joined"), keyed, loose, "repairable")
    known = bounded_broadcast(raw["country_info"].select(F.col("iso_code").alias("_country"), F.lit(True).alias("_known")).distinct())

    report = None
    for source, table in checked.items():
        lost = table.where("NOT _joined").join(known, "_country", "left")
        outcome = F.when(F.col("_known").isNull() & F.lit(source != "country_info"), "unknown_country").otherwise("no_match")
        if source == "case_reports":
            outcome = F.when(F.col("_day").isNull(), "bad_date").otherwise(outcome)
        store.replace(f"{source}_unmatched", lost.select(*raw[source].columns, outcome.alias("outcome"), "repairable"))
        unmatched = store.read(f"{source}_unmatched")
        by_outcome = unmatched.groupBy("outcome").agg(F.count("*").alias("n_rows"), F.count_if("repairable").alias("n_repairable"))
        sizes = raw[source].select(F.lit(1).alias("n")).unionAll(unmatched.select(F.lit(-1)))
        joined = sizes.agg(F.sum("n").alias("n_rows")).where("n_rows > 0").select(F.lit("joined").alias("outcome"), "n_rows", F.lit(0).cast("long").alias("n_repairable"))
        part = by_outcome.unionByName(joined).select(F.lit(source).alias("source"), "outcome", "n_rows", "n_repairable")
        report = part if report is None else report.unionByName(part)
    return report


DENORMALIZATION_LOSS_SQL = f"""
WITH c AS (SELECT iso_code AS i, upper(trim(iso_code)) AS pi FROM country_info),
r AS (SELECT iso_code AS i, location_key AS l, {_DAY_SQL.format("date")} AS d,
  upper(trim(iso_code)) AS pi, upper(trim(location_key)) AS pl, {_DAY_SQL.format("trim(date)")} AS pd FROM case_reports),
v AS (SELECT iso_code AS i, location_key AS l, date AS d, upper(trim(iso_code)) AS pi, upper(trim(location_key)) AS pl, date AS pd
  FROM vaccination_reports),
hit AS (SELECT DISTINCT r.i, r.l, r.d FROM r JOIN v USING (i, l, d) JOIN c USING (i)),
near AS (SELECT DISTINCT r.pi, r.pl, r.pd FROM r JOIN v USING (pi, pl, pd) JOIN c USING (pi)),
outcomes AS (
  SELECT 'country_info' AS source, CASE WHEN i IN (SELECT i FROM hit) THEN 'joined' ELSE 'no_match' END AS outcome,
    pi IN (SELECT pi FROM near) AS repairable FROM c
  UNION ALL
  SELECT 'case_reports', CASE WHEN hit.i IS NOT NULL THEN 'joined' WHEN r.d IS NULL THEN 'bad_date'
    WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.i = r.i) THEN 'unknown_country' ELSE 'no_match' END, near.pi IS NOT NULL
  FROM r LEFT JOIN hit ON r.i = hit.i AND r.l = hit.l AND r.d = hit.d
  LEFT JOIN near ON r.pi = near.pi AND r.pl = near.pl AND r.pd = near.pd
  UNION ALL
  SELECT 'vaccination_reports', CASE WHEN hit.i IS NOT NULL THEN 'joined'
    WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.i = v.i) THEN 'unknown_country' ELSE 'no_match' END, near.pi IS NOT NULL
  FROM v LEFT JOIN hit ON v.i = hit.i AND v.l = hit.l AND v.d = hit.d
  LEFT JOIN near ON v.pi = near.pi AND v.pl = near.pl AND v.pd = near.pd
)
SELECT source, outcome, count(*) AS n_rows, count(*) FILTER (WHERE repairable AND outcome <> 'joined') AS n_repairable
FROM outcomes GROUP BY ALL
"""
