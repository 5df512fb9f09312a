"""Last known figures, reasons for anomalies, cluster counts and level periods."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelake.operators.cluster_counts import compare_cluster_counts
from tidelake.operators.medians import exact_medians
from tidelake.operators.periods import period_ends
from tidelake.plans import jobs, panel
from tidelake.plans.monitoring import denormalization_loss_report
from tidelake.tables.store import TableStore
from tests.helpers import duck, duck_rows, rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_last_known_figures_equal_a_lookup_per_day(spark, folder):
    found = panel.denormalize_last_known(spark, folder)
    columns, expected = duck_rows(duck(folder), panel.LAST_KNOWN_SQL)
    assert found.columns == columns
    assert rows(found) == expected


def test_reasons_add_up_and_name_the_greatest(spark, folder):
    found = panel.explain_anomalies(spark, folder).collect()
    assert found
    for r in found:
        assert r["score"] == pytest.approx(sum(r["parts"]))
        assert r["main_measure"] == jobs.CURATION_FEATURES[int(np.argmax(r["parts"]))]


def test_planted_outliers_name_their_measure(spark):
    from tidelake.operators.explain import explain_outliers

    usual = spark.createDataFrame([(i, i % 7, 5) for i in range(101)], "a long, b long, c long")
    odd = spark.createDataFrame([(50, 90, 5), (5000, 3, 5), (50, 3, 9)], "a long, b long, c long")
    found = [(r["main_measure"], r["main_value"], r["main_typical"]) for r in explain_outliers(odd, usual, ["a", "b", "c"]).collect()]
    assert sorted(found) == [("a", 5000, 50.0), ("b", 90, 3.0), ("c", 9, 5.0)]


def test_medians_of_wide_ranges(spark):
    random = np.random.default_rng(2)
    values = [random.integers(-(2**60), 2**60, 500), random.integers(0, 3, 500), np.full(500, 7)]
    table = spark.createDataFrame([tuple(map(int, row)) for row in zip(*values)], "a long, b long, c long")
    for n in (500, 499):
        some = table.orderBy("a").limit(n)
        expected = [float(np.median(np.array(c, dtype=object))) for c in zip(*some.collect())]
        assert exact_medians(some, ["a", "b", "c"]) == expected
    assert exact_medians(table.limit(0), ["a"]) == [None]


def test_silhouettes_equal_the_pairwise_ones(spark):
    random = np.random.default_rng(4)
    points = np.vstack([random.integers(-9, 9, (30, 2)) + centre for centre in ([0, 0], [10**8, 0], [0, 60])]).tolist()
    points += [points[0]] * 5
    found = compare_cluster_counts(spark.createDataFrame(points, "a long, b long"), ["a", "b"], range(2, 5)).collect()
    x = np.array(points, dtype=float)
    away = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    means = {}
    for k, group in itertools.groupby(sorted(found), key=lambda r: r["k"]):
        group = list(group)
        owner = ((x[:, None] - np.array([r["centre"] for r in group])[None]) ** 2).sum(axis=2).argmin(axis=1)
        scores = np.zeros(len(x))
        for i, own in enumerate(owner):
            same = (owner == own) & (np.arange(len(x)) != i)
            if same.any():
                a, b = away[i, same].mean(), min(away[i, owner == c].mean() for c in range(k) if c != own)
                scores[i] = (b - a) / max(a, b) if max(a, b) else 0
        for c, r in enumerate(group):
            assert (r["cluster_rank"], r["n_rows"]) == (c, (owner == c).sum())
            assert r["silhouette"] == pytest.approx(scores[owner == c].mean(), abs=1e-6)
        means[k] = scores.mean()
    assert {r["k"] for r in found if r["chosen"]} == {max(means, key=means.get)}
    few = compare_cluster_counts(spark.createDataFrame([(1, 1), (1, 1), (5, 1)], "a long, b long"), ["a", "b"])
    assert [(r["k"], r["n_rows"]) for r in few.collect()] == [(2, 2), (2, 1)]
    assert compare_cluster_counts(few.where("k = 0").select("n_rows"), ["n_rows"]).count() == 0


def _cheapest(values, penalty):
    """All divisions of a short series; of equal ones, the one whose first differing period ends earlier."""
    n, best = len(values), None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), r) for r in range(n)):
        ends = [*cuts, n]
        parts = [values[a:b] for a, b in zip([0, *cuts], ends)]
        cost = round(sum(penalty + ((p - p.mean()) ** 2).sum() for p in parts), 9)
        best = min(best or (cost, ends), (cost, ends))
    return best[1]


def test_periods_equal_an_exhaustive_search():
    random = np.random.default_rng(5)
    for _ in range(60):
        values = random.integers(0, 4, random.integers(1, 9)).astype(float)
        assert period_ends(values, 0.5) == _cheapest(values, 0.5)


def test_periods_cover_every_remaining_day(spark, folder):
    found = panel.case_level_periods(spark, folder)
    con = duck(folder)
    _, days = duck_rows(con, """
        SELECT location_key, count(*) FROM (
          SELECT location_key, date, max(new_cases) AS n FROM (
            SELECT *, max(reported_at) OVER (PARTITION BY location_key, date) AS newest FROM case_reports
            WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
          ) WHERE reported_at = newest GROUP BY 1, 2
        ) WHERE n >= 0 GROUP BY 1""")
    assert rows(found.groupBy("location_key").agg({"n_days": "sum"})) == days
    assert found.groupBy("location_key").count().where("count > 1").count() > 0


def test_keys_that_join_are_found_once_for_all_sources(spark, work, monkeypatch):
    country = spark.createDataFrame([("AAA", 1)], "iso_code STRING, population LONG")
    cases = spark.createDataFrame([("AAA", "a", "2021-01-01"), ("aaa ", "a", "2021-01-01"), ("AAA", "b", "n/a")], "iso_code STRING, location_key STRING, date STRING")
    records = spark.createDataFrame([("AAA", "a", "2021-01-01"), ("AAA", "b", "2021-01-01")], cases.schema).withColumn("date", F.to_date("date"))
    for name, table in (("country_info", country), ("case_reports", cases), ("vaccination_reports", records)):
        table.write.parquet(f"{work}/{name}.parquet")
    stored, original = [], TableStore.replace
    monkeypatch.setattr(TableStore, "replace", lambda self, name, *args: stored.append(name) or original(self, name, *args))
    report = {(r["source"], r["outcome"]): (r["n_rows"], r["n_repairable"]) for r in denormalization_loss_report(spark, work).collect()}
    assert report == {
        ("country_info", "joined"): (1, 0),
        ("case_reports", "joined"): (1, 0),
        ("case_reports", "unknown_country"): (1, 1),
        ("case_reports", "bad_date"): (1, 0),
        ("vaccination_reports", "joined"): (1, 0),
        ("vaccination_reports", "no_match"): (1, 0),
    }
    assert stored[:2] == ["keys_joined", "keys_repairable"]


def test_many_different_rows_are_not_all_compared(spark, monkeypatch):
    points = spark.range(60_000).select(F.col("id").alias("a"))
    compared, original = [], type(points).distinct
    monkeypatch.setattr(type(points), "distinct", lambda self: compared.append(self.count()) or original(self))
    found = compare_cluster_counts(points, ["a"], [2]).collect()
    assert sum(r["n_rows"] for r in found) == 60_000
    assert compared == [40_000]
