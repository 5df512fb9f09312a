from datetime import datetime

from tidelake.plans.reports import cumulative_consistency_report


def test_only_real_problems_are_reported(spark, work):
    def case(key, day, new, total, code="AAA"):
        return (code, key, f"2021-01-{day:02d}", new, 0, total, 0, 1.0, "feed", datetime(2021, 2, 1), None)

    cases = [
        *[case("missing-day", d, 1, t) for d, t in ((1, 1), (2, 2), (4, 4), (5, 5))],
        *[case("missing-count", d, n, t) for d, n, t in ((1, 1, 1), (2, None, 5), (3, 1, 6))],
        *[case("mismatch", d, 1, t, c) for d, t, c in ((1, 1, "AAA"), (2, 3, " aaa "), (3, 4, "AAA"))],
        *[case("drop", d, n, t) for d, n, t in ((1, 5, 5), (2, -2, 3), (3, 4, 7))],
    ]
    schema = (
        "iso_code string, location_key string, date string, new_cases long, new_deaths long, total_cases long, total_deaths long, "
        "reproduction_rate double, source string, reported_at timestamp_ntz, notes string"
    )
    spark.createDataFrame(cases, schema).write.parquet(f"{work}/case_reports.parquet")
    records = (
        "record_id long, iso_code string, location_key string, date date, total_vaccinations long, people_vaccinated long, "
        "people_fully_vaccinated long, total_boosters long, new_vaccinations long, vaccines string, source_url string, updated_at timestamp_ntz"
    )
    spark.createDataFrame([], records).write.parquet(f"{work}/vaccination_reports.parquet")
    found = cumulative_consistency_report(spark, work).collect()
    assert sorted((r["location_key"], r["iso_code"], r["n_mismatch"], r["n_drops"]) for r in found) == [("drop", "AAA", 0, 1), ("mismatch", "AAA", 1, 0)]
