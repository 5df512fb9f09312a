"""K-means curation: planted anomalies, fixed-point property, ranking, edge cases."""

import random
import threading

import numpy as np
import pytest

from tidelake.operators import clustering
from tidelake.operators.clustering import fit_clusters, split_by_rank
from tidelake.plans import jobs, reports


def _planted(spark, n=400, seed=3):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        far = i % 10 == 3
        data.append((i, rnd.gauss(50, 5), rnd.gauss(10, 2) + (1e6 if far else 0.0), float(rnd.randint(0, 3))))
    return spark.createDataFrame(data, "id INT, a DOUBLE, b DOUBLE, c DOUBLE")


@pytest.mark.parametrize("seed,parts", [(1, 1), (7, 4), (42, 9)])
def test_planted_anomalies_are_recovered_for_any_seed_and_partitioning(spark, seed, parts):
    df = _planted(spark).repartition(parts)
    clusters = fit_clusters(df, ["a", "b", "c"], k=2, seed=seed)
    scored = split_by_rank(clusters.assign(df))
    anomalies = {r["id"] for r in scored.where("split = 'anomaly'").collect()}
    assert anomalies == {i for i in range(400) if i % 10 == 3}
    assert clusters.sizes == (360, 40)


def test_every_row_is_nearest_its_own_group_mean(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame([(rnd.random() * 100, rnd.random() * 100) for _ in range(300)], "x DOUBLE, y DOUBLE")
    clusters = fit_clusters(df, ["x", "y"], k=3, seed=2)
    pts = np.array([(r["x"], r["y"], r["cluster_rank"]) for r in clusters.assign(df).collect()])
    labels = pts[:, 2].astype(int)
    means = np.array([pts[labels == k, :2].mean(axis=0) for k in range(clusters.k)])
    d = ((pts[:, None, :2] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)
    assert np.allclose(means, np.array(clusters.centres), rtol=1e-6)
    assert list(clusters.sizes) == sorted(clusters.sizes, reverse=True)
    assert sum(clusters.sizes) == 300


def test_late_steps_read_only_rows_near_a_border(spark, monkeypatch):
    rnd = np.random.default_rng(4)
    points = rnd.random((20_000, 2))  # without groups of their own, so that centres take many steps
    df = spark.createDataFrame(points.tolist(), "x DOUBLE, y DOUBLE")
    read, group_sums = [], clustering._group_sums

    def counted(*args):
        found = group_sums(*args)
        read.append(sum(n for n, *_ in found.values()))
        return found

    monkeypatch.setattr(clustering, "_FULL_STEPS", 5)
    monkeypatch.setattr(clustering, "_group_sums", counted)
    clusters = fit_clusters(df, ["x", "y"], k=3, seed=2)
    assert len(read) > 12 and sum(read) < 0.5 * len(read) * len(points)

    # Plain steps over all rows from the centres found change nothing.
    centres = np.array(clusters.centres)
    nearest = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert np.bincount(nearest).tolist() == list(clusters.sizes)
    assert np.allclose([points[nearest == c].mean(axis=0) for c in range(3)], centres, rtol=1e-9)


def test_identical_rows_give_one_cluster(spark):
    df = spark.createDataFrame([(1.0, 2.0)] * 20, "x DOUBLE, y DOUBLE")
    clusters = fit_clusters(df, ["x", "y"], k=2, seed=1)
    assert clusters.sizes == (20,)
    assert {r["split"] for r in split_by_rank(clusters.assign(df)).collect()} == {"curated"}


def test_empty_input_gives_no_clusters(spark):
    df = spark.createDataFrame([], "x DOUBLE, y DOUBLE")
    clusters = fit_clusters(df, ["x", "y"], k=2, seed=1)
    assert clusters.k == 0 and clusters.assign(df).count() == 0


def test_null_features_are_rejected(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 3.0)], "x DOUBLE, y DOUBLE")
    with pytest.raises(Exception):
        fit_clusters(df, ["x", "y"], k=2, seed=1)


def test_assemble_and_split_helpers(spark):
    from tidelake.operators.clustering import assemble_features, split_anomalies

    df = _planted(spark)
    vec = assemble_features(df, ["a", "b"])
    assert vec.first()["features"].size == 2
    clusters = fit_clusters(df, ["a", "b", "c"], k=2, seed=1)
    curated, anomalies = split_anomalies(clusters.assign(df))
    assert curated.count() == 360 and anomalies.count() == 40
    assert curated.columns == df.columns


def test_string_features_are_rejected(spark):
    df = spark.createDataFrame([("1.0", 2.0), ("3.0", 4.0)], "x STRING, y DOUBLE")
    with pytest.raises(TypeError, match="x"):
        fit_clusters(df, ["x", "y"], k=2, seed=1)


def test_settings_of_the_stability_check_are_fitted_side_by_side(spark, monkeypatch):
    rows = [tuple(i % 7 + (1e6 if i % 10 == 3 else 0.0) for _ in jobs.CURATION_FEATURES) for i in range(100)]
    wide = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in jobs.CURATION_FEATURES))
    met = threading.Barrier(3, timeout=60)

    def fit(*args, **options):
        met.wait()  # fails unless three fits are under way
        return fit_clusters(*args, **options)

    monkeypatch.setattr(reports, "wide_reports", lambda spark, folder: wide)
    monkeypatch.setattr(reports, "fit_clusters", fit)
    found = [tuple(r) for r in reports.curate_seed_stability(spark, "").collect()]
    assert found == [(seed, parts, 90, 10, 0) for seed in (1, 7, 42) for parts in (4, 16)]
