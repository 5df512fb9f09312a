"""Clusterings with different numbers of clusters, rated by their silhouettes.

A fine clustering sums all rows up as a few hundred weighted points. Good starting centres
for every number of clusters come from these points; then each pass over the rows moves the
centres of all clusterings at once. Silhouettes need no pairs of rows: the mean squared
distance from x to the rows of a cluster is |x - mean|**2 plus the cluster's variance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINTS = 400  # rows are summed up as so many points at most
STARTS = 30
RESULT = "k int, cluster_rank int, n_rows long, centre array<double>, silhouette double, chosen boolean"


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, [row, centre], by differences, so that large values keep their precision."""
    return np.stack([((rows - centre) ** 2).sum(axis=1) for centre in centres], axis=1)


def _weighted_points(rows: DataFrame, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and sizes of at most ``POINTS`` groups of near rows; the distinct rows, if there are fewer."""
    columns = rows.columns
    # Some rows mostly show that there are too many different ones; only otherwise all are compared.
    few = lambda some: some.distinct().limit(POINTS + 1).count() <= POINTS
    if few(rows.limit(100 * POINTS)) and few(rows):
        groups = rows.groupBy(*columns).agg(F.count("*").alias("n")).toPandas()
    else:
        vectors = VectorAssembler(inputCols=columns, outputCol="_vector").transform(rows)
        model = KMeans(k=POINTS, maxIter=5, initSteps=1, seed=seed, featuresCol="_vector", predictionCol="_group").fit(vectors)
        means = [F.avg(c).alias(c) for c in columns]
        groups = model.transform(vectors).groupBy("_group").agg(*means, F.count("*").alias("n")).toPandas()
    groups = groups.sort_values(columns)
    return groups[columns].to_numpy(dtype=np.float64), groups["n"].to_numpy(dtype=np.float64)


def starting_centres(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of ``STARTS`` clusterings of weighted points, each begun at spread-out points."""
    random, best = np.random.default_rng(seed), (np.inf, points[:k])
    for _ in range(STARTS):
        centres = points[random.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < k:
            cost = weights * _distances(points, centres).min(axis=1)
            centres = np.vstack([centres, points[random.choice(len(points), p=cost / cost.sum())]])
        total = np.inf
        while True:
            distances = _distances(points, centres)
            owner, cost = distances.argmin(axis=1), float(weights @ distances.min(axis=1))
            if cost >= total * (1 - 1e-9):
                break
            total = cost
            for c in set(owner):
                centres[c] = np.average(points[owner == c], axis=0, weights=weights[owner == c])
        if total < best[0]:
            best = total, centres.copy()
    return best[1]


def _sums(rows: DataFrame, centres: dict[int, np.ndarray], measure) -> dict[int, np.ndarray]:
    """Per k, the sums of ``measure(rows, distances, owner, k)`` over the rows of each cluster, after their count."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch.to_numpy(dtype=np.float64)
            for k, at in centres.items():
                distances = _distances(values, at)
                owner = distances.argmin(axis=1)
                measured = np.column_stack([np.ones(len(values)), measure(values, distances, owner, k)])
                for c in np.unique(owner):
                    yield pd.DataFrame({"k": [k], "c": [c], "sums": [measured[owner == c].sum(axis=0)]})

    parts = rows.mapInPandas(add, "k int, c int, sums array<double>").select("k", "c", F.posexplode("sums").alias("i", "value"))
    found = parts.groupBy("k", "c", "i").agg(F.sum("value").alias("value")).toPandas()
    out = {k: np.zeros((len(at), int(found["i"].max()) + 1)) for k, at in centres.items()}
    for row in found.itertuples():
        out[row.k][row.c, row.i] = row.value
    return out


def compare_cluster_counts(df: DataFrame, features: Sequence[str], counts: Sequence[int] = range(2, 9), seed: int = 1, max_iter: int = 200) -> DataFrame:
    """Clusters ``df`` on ``features`` (unscaled, without nulls) once for every number in ``counts``.

    One row per k and cluster: cluster_rank (0 is the largest, ties by ascending centre),
    n_rows, centre, silhouette (the mean over its rows, by squared distances) and chosen, true
    for the k with the greatest mean over all rows (ties to the smaller). A row belongs to its
    nearest centre. A k above the number of different rows is left out.
    """
    names = [f"x{i}" for i in range(len(features))]
    rows = df.select(*[F.col(f"`{f}`").cast("double").alias(n) for f, n in zip(features, names, strict=True)])
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        points, weights = _weighted_points(rows, seed)
        centres = {k: starting_centres(points, weights, k, seed) for k in counts if k <= len(points)}
        if not centres:
            return df.sparkSession.createDataFrame([], RESULT)
        moving, costs = dict(centres), dict.fromkeys(centres, np.inf)
        for _ in range(max_iter):
            sums = _sums(rows, moving, lambda x, distances, owner, k: np.column_stack([distances.min(axis=1), x]))
            for k, found in sums.items():
                cost = found[:, 1].sum()
                if cost >= costs[k] * (1 - 1e-4) or not found[:, 0].all():
                    del moving[k]
                    continue
                costs[k], centres[k] = cost, moving[k]
                moving[k] = found[:, 2:] / found[:, :1]
            if not moving:
                break
        sums = _sums(rows, centres, lambda x, distances, owner, k: np.column_stack([distances.min(axis=1), x - centres[k][owner]]))
        sizes = {k: found[:, 0] for k, found in sums.items()}
        shifts = {k: found[:, 2:] / np.maximum(found[:, :1], 1) for k, found in sums.items()}
        means = {k: centres[k] + shifts[k] for k in centres}
        spreads = {k: sums[k][:, 1] / np.maximum(sizes[k], 1) - (shifts[k] ** 2).sum(axis=1) for k in centres}

        def silhouettes(x: np.ndarray, distances: np.ndarray, owner: np.ndarray, k: int) -> np.ndarray:
            away = _distances(x, means[k]) + np.maximum(spreads[k], 0)
            every, n = np.arange(len(x)), sizes[k][owner]
            own = away[every, owner] * n / np.maximum(n - 1, 1)
            away[every, owner] = np.inf
            other = away.min(axis=1)
            most = np.maximum(own, other)
            return np.where((n > 1) & (most > 0), (other - own) / np.where(most > 0, most, 1), 0)

        rated = {k: found[:, 1] for k, found in _sums(rows, centres, silhouettes).items()}
    finally:
        rows.unpersist()
    chosen = max(rated, key=lambda k: (rated[k].sum(), -k))
    out = []
    for k, found in rated.items():
        ranked = sorted(range(k), key=lambda c: (-sizes[k][c], centres[k][c].tolist()))
        out += [(k, rank, int(sizes[k][c]), centres[k][c].tolist(), float(found[c] / max(sizes[k][c], 1)), k == chosen) for rank, c in enumerate(ranked)]
    return df.sparkSession.createDataFrame(out, RESULT)
