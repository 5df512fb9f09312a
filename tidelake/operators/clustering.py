"""K-means clustering of table rows and the curated/anomaly split built on it.

Fitting uses MLlib's ``KMeans`` (k-means|| initialisation, Lloyd iterations) on
the feature columns, unscaled, as the pipeline has always done. Its block solver keeps
many rows as one matrix, which makes an iteration cheaper in time and memory. Two things
are added around it:

* **Exact fixed point.** MLlib makes the first Lloyd steps, in which centres move far.
  More steps follow until every row's group mean is also its nearest centre, so the
  split is a true k-means solution whatever the feature scale. The more rows, the more
  such steps it takes, but few rows can still change groups in them: only those near a
  border are read again, and the sums of all others are kept.
* **Stable numbering.** MLlib's cluster ids depend on the seed and partitioning.
  Clusters are ranked by descending size (ties by centre coordinates in a chosen
  feature order); rank 0 is the curated group, every other rank is an anomaly, so
  no row is lost for any k.

Assigning a row is a built-in expression (squared distances to k literal centres,
``array_min``), so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, NumericType, StructField, StructType

CURATED = "curated"
ANOMALY = "anomaly"

# Lloyd refinement stops when no centre coordinate moves more than this (relative).
_FIXED_POINT_RTOL = 1e-9

# Lloyd steps over all rows, before rows far from every border are left aside.
_FULL_STEPS = 20

# How far centres may move, in lengths of their last step, until all rows are read again.
_REACH = 4


@dataclass(frozen=True)
class Clusters:
    """A ranked clustering: rank 0 is the largest cluster."""

    features: tuple[str, ...]
    centres: tuple[tuple[float, ...], ...]
    sizes: tuple[int, ...]
    assign_centres: tuple[tuple[float, ...], ...]

    @property
    def k(self) -> int:
        return len(self.centres)

    def rank_column(self) -> Column:
        """INT rank of the nearest centre (Euclidean, unscaled); ties go to the lower rank."""
        return nearest_centre(self.features, self.assign_centres)

    def assign(self, df: DataFrame, out_col: str = "cluster_rank") -> DataFrame:
        return df.withColumn(out_col, self.rank_column())

    def to_df(self, spark: SparkSession) -> DataFrame:
        """rank, n_rows and centre (feature order) per cluster."""
        schema = StructType(
            [
                StructField("rank", IntegerType(), False),
                StructField("n_rows", LongType(), False),
                StructField("centre", ArrayType(DoubleType(), False), False),
            ]
        )
        rows = [(i, int(n), [float(x) for x in c]) for i, (n, c) in enumerate(zip(self.sizes, self.centres))]
        return spark.createDataFrame(rows, schema)


def assemble_features(df: DataFrame, columns: Sequence[str], out_col: str = "features") -> DataFrame:
    """``df`` plus a vector column of ``columns`` in order, unscaled; a null is an error."""
    return VectorAssembler(inputCols=list(columns), outputCol=out_col, handleInvalid="error").transform(df)


def _squared_distances(features: Sequence[str | Column], centres: Sequence[Sequence[float]]) -> list[Column]:
    x = [(F.col(f"`{f}`") if isinstance(f, str) else f).cast("double") for f in features]
    return [
        sum(((xj - F.lit(float(cj))) * (xj - F.lit(float(cj))) for xj, cj in zip(x, c)), F.lit(0.0)) for c in centres
    ]


def nearest_centre(features: Sequence[str | Column], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest of ``centres`` as an expression; null when there are none."""
    if not centres:
        return F.lit(None).cast("int")
    dists = _squared_distances(features, centres)
    if len(dists) == 1:
        return F.lit(0).cast("int")
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def _near_border(coords: Sequence[Column], centres, reach: float) -> Column:
    """Whether a row may get another nearest centre while no centre moves farther than ``reach``."""
    dists = F.sort_array(F.array(*[F.sqrt(d) for d in _squared_distances(coords, centres)]))
    return F.coalesce(F.get(dists, F.lit(1)) - F.get(dists, F.lit(0)) <= 2 * reach, F.lit(False))


def _group_sums(xs: DataFrame, coords: Sequence[Column], centres) -> dict[int, list[float]]:
    """Number of rows and sum of each feature per nearest centre (one aggregation)."""
    sums = [F.sum(c).alias(f"_s{i}") for i, c in enumerate(coords)]
    rows = xs.groupBy(nearest_centre(coords, centres).alias("_c")).agg(F.count(F.lit(1)).alias("_n"), *sums).collect()
    return {r["_c"]: list(r[1:]) for r in rows}


def _group_stats(centres, *parts: dict[int, list[float]]):
    """Centres that attract rows, with their group sizes and feature means over all ``parts``."""
    total = {c: [sum(v) for v in zip(*[p[c] for p in parts if c in p])] for c in sorted(set().union(*parts))}
    means = [tuple(float(v) / n for v in sums) for n, *sums in total.values()]
    return [centres[c] for c in total], [int(n) for n, *_ in total.values()], means


def _farthest(a, b) -> float:
    return max(math.dist(x, y) for x, y in zip(a, b))


def _fixed_point(xs: DataFrame, coords: Sequence[Column], centres, steps: int):
    """Lloyd steps from ``centres`` until they stay, at most ``steps``: as ``_group_stats``.

    A row whose second nearest centre is farther than its nearest one by over twice the way
    that the centres have moved keeps its group. So the sums of such rows are taken once for
    many steps, and only the other rows are read in each.
    """
    kept, sizes, means = _group_stats(centres, _group_sums(xs, coords, centres))
    while steps > 0 and not _close(means, kept):
        start, reach = means, _REACH * _farthest(means, kept)
        near = _near_border(coords, start, reach)
        settled = _group_sums(xs.where(~near), coords, start)
        border = xs.where(near).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            while steps > 0:
                kept, sizes, means = _group_stats(means, settled, _group_sums(border, coords, means))
                steps -= 1
                if _close(means, kept) or len(means) < len(start) or _farthest(means, start) > reach:
                    break
        finally:
            border.unpersist()
    return kept, sizes, means


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    return all(abs(x - y) <= _FIXED_POINT_RTOL * max(1.0, abs(y)) for ca, cb in zip(a, b) for x, y in zip(ca, cb))


def fit_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int = 2,
    seed: int = 1,
    max_iter: int = 200,
    tol: float = 1e-4,
    tie_features: Sequence[str] | None = None,
) -> Clusters:
    """Fits k-means on ``features`` (unscaled, must be non-null numbers) and ranks the clusters.

    Ranking: descending size, then ascending centre coordinates in ``tie_features``
    order (default: the feature order). Empty input gives no clusters; identical
    rows give one.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    features = list(features)
    not_numeric = [f for f in features if not isinstance(df.schema[f].dataType, NumericType)]
    if not_numeric:
        raise TypeError(f"k-means features must be numeric columns: {not_numeric}")
    names = [f"_x{i}" for i in range(len(features))]
    feats = df.select(*[F.col(f"`{f}`").cast("double").alias(n) for f, n in zip(features, names)])
    # One cached copy of the features. MLlib reads them as vectors, which it keeps in blocks
    # of its own; the exact steps after it read the plain columns.
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    coords = [F.col(n) for n in names]
    try:
        vec = assemble_features(feats, names, "_tidelake_vec").select("_tidelake_vec")
        if vec.isEmpty():
            return Clusters(tuple(features), (), (), ())
        kmeans = KMeans(
            k=k,
            maxIter=min(max_iter, _FULL_STEPS),
            seed=seed,
            tol=tol,
            featuresCol="_tidelake_vec",
            predictionCol="_tidelake_cluster",
            solver="block",
        )
        try:
            model = kmeans.fit(vec)
        except Py4JJavaError:
            # The block solver fails when it starts from fewer than k different centres.
            model = kmeans.setSolver("row").fit(vec)
        centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
        iterations = model.summary.numIter if model.hasSummary else 0
        kept, sizes, means = _fixed_point(feats, coords, centres, max(1, max_iter - iterations))
    finally:
        feats.unpersist()

    order_features = list(tie_features) if tie_features else features
    idx = [features.index(f) for f in order_features]
    paired = sorted(zip(sizes, means, kept), key=lambda t: (-t[0], *[t[1][i] for i in idx]))
    return Clusters(
        features=tuple(features),
        centres=tuple(m for _, m, _ in paired),
        sizes=tuple(n for n, _, _ in paired),
        assign_centres=tuple(c for _, _, c in paired),
    )


def split_by_rank(scored: DataFrame, rank_col: str = "cluster_rank", out_col: str = "split") -> DataFrame:
    """Adds ``split``: curated for rank 0, anomaly for every other rank."""
    return scored.withColumn(
        out_col, F.when(F.col(rank_col) == 0, F.lit(CURATED)).otherwise(F.lit(ANOMALY))
    )


def split_anomalies(scored: DataFrame, rank_col: str = "cluster_rank") -> tuple[DataFrame, DataFrame]:
    """(curated, anomalies): rank 0 rows and all other rows, both without ``rank_col``.

    For writing both at once prefer :meth:`TableStore.replace_split`, which scans once.
    """
    rank = F.col(rank_col)
    return scored.where(rank == 0).drop(rank_col), scored.where(rank != 0).drop(rank_col)
