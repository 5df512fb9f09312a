"""Tasks get a bounded number of rows, however many a table has."""

import datetime

import pytest

from tidelake.functions import partitions
from tidelake.plans import monitoring, reports

T = datetime.datetime


@pytest.fixture
def folder(spark, work):
    # A hundred case reports and vaccination records made up for the test.
    days = [T(2021, 1, 1) + datetime.timedelta(days=i) for i in range(100)]
    cases = [("AAA", "A1", str(d.date()), 1, 0, i, 0, d) for i, d in enumerate(days)]
    records = [(i, "AAA", "A1", d.date(), i, i, i, i, i, "x", "y", d) for i, d in enumerate(days)]
    tables = {
        "country_info": spark.createDataFrame([("AAA", 10)], "iso_code STRING, population LONG"),
        "case_reports": spark.createDataFrame(
            cases,
            "iso_code STRING, location_key STRING, date STRING, new_cases LONG, new_deaths LONG, total_cases LONG, "
            "total_deaths LONG, reported_at TIMESTAMP_NTZ",
        ),
        "vaccination_reports": spark.createDataFrame(
            records,
            "record_id LONG, iso_code STRING, location_key STRING, date DATE, total_vaccinations LONG, people_vaccinated LONG, "
            "people_fully_vaccinated LONG, total_boosters LONG, new_vaccinations LONG, vaccines STRING, source_url STRING, "
            "updated_at TIMESTAMP_NTZ",
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{work}/{name}.parquet")
    return work


@pytest.mark.parametrize(
    "job",
    [
        monitoring.country_daily_summary,
        monitoring.reporting_triangle,
        reports.cumulative_consistency_report,
    ],
)
def test_tasks_grow_in_number_not_in_size(spark, folder, monkeypatch, job):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 9)
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert ", 12), REPARTITION_BY_NUM" in plan
