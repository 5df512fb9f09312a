"""Exact search for the largest inner products by ball trees.

Candidates are dealt into shards. Each shard builds a ball tree; a query visits its
nodes by the upper bound ``q.centre + |q| * radius`` and stops at the first bound
below its k-th best score. The first shard runs alone, and the k-th scores found
there go along with the queries to all other shards, which prune with them from
the start.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
QUERY_BLOCK_ROWS = 4_096
LEAF_ROWS = 128
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Balls around halves of the rows, split along the widest dimension."""

    def __init__(self, rows: np.ndarray):
        self.order = np.arange(len(rows))
        self.nodes: list[tuple[np.ndarray, float, int, int, int]] = []  # centre, radius, start, end, left child
        self._add(rows, 0, len(rows))
        at = 0
        while at < len(self.nodes):
            centre, radius, start, end, _ = self.nodes[at]
            if end - start > LEAF_ROWS:
                own = self.order[start:end]
                widest = np.argmax(np.ptp(rows[own], axis=0))
                half = (end - start) // 2
                self.order[start:end] = own[np.argpartition(rows[own, widest], half)]
                self.nodes[at] = (centre, radius, start, end, len(self.nodes))
                self._add(rows, start, start + half)
                self._add(rows, start + half, end)
            at += 1

    def _add(self, rows: np.ndarray, start: int, end: int) -> None:
        own = rows[self.order[start:end]].astype(np.float64)
        centre = own.mean(axis=0)
        self.nodes.append((centre, float(np.sqrt(((own - centre) ** 2).sum(axis=1).max())), start, end, -1))


def _search(tree: BallTree, rows: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, floor: int) -> list[tuple[int, int]]:
    """(score, id) of up to ``k`` rows that score at least ``floor``; ties go to smaller ids."""
    length = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
    bound = lambda node: (tree.nodes[node][0] @ query + length * tree.nodes[node][1]) * 1.0
    best: list[tuple[int, int]] = []  # a heap with the worst result first, as (score, -id)
    todo = [(-bound(0), 0)]
    while todo:
        most, node = heapq.heappop(todo)
        least = max(floor, best[0][0]) if len(best) == k else floor
        if -most + 1e-9 * (abs(most) + 1) < least:
            break
        _, _, start, end, left = tree.nodes[node]
        if left >= 0:
            for child in (left, left + 1):
                heapq.heappush(todo, (-bound(child), child))
            continue
        at = tree.order[start:end]
        scores = rows[at] @ query
        good = np.flatnonzero((scores >= least) & (ids[at] != own))
        for i in good[np.lexsort((ids[at[good]], -scores[good]))][:k]:
            item = (int(scores[i]), -int(ids[at[i]]))
            if len(best) < k:
                heapq.heappush(best, item)
            elif item > best[0]:
                heapq.heapreplace(best, item)
    return [(score, -negative) for score, negative in best]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query, without its own id.

    Both tables hold ``vec_id`` and ``vector`` (an array of whole numbers whose products
    sum to less than 2**63; a shorter vector counts as filled up with zeros). Returns query_id,
    rank from 1, vec_id and score; ties go to the smaller vec_id; a query has fewer rows
    if there are fewer candidates. Rows with a null id or vector take no part, and rows
    with the same id and vector count once.
    """
    queries, candidates = (t.select("vec_id", "vector").dropna().distinct() for t in (queries, candidates))
    shards = candidates.count() // SHARD_ROWS + 1
    blocks = queries.count() // QUERY_BLOCK_ROWS + 1
    deal = lambda parts, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(parts)).cast("int")
    every = lambda first, last: F.explode(F.sequence(F.lit(first), F.lit(last)))
    asked = queries.withColumn("block", deal(blocks, 1))
    held = candidates.withColumn("shard", deal(shards, 2))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            width = max(max(map(len, left["vector"])), max(map(len, right["vector"])), 1)
            rows, ids = _matrix(right["vector"], width), right["vec_id"].to_numpy()
            tree = BallTree(rows)
            for own, query, floor in zip(left["vec_id"], _matrix(left["vector"], width), left["floor"], strict=True):
                found += [(own, vec_id, score) for score, vec_id in _search(tree, rows, ids, query, own, k, floor)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    def results(asked: DataFrame, first: int, last: int) -> DataFrame:
        left = asked.toDF(*asked.columns).withColumn("shard", every(first, last))  # columns apart from the candidates'
        right = held.where(F.col("shard").between(first, last)).withColumn("block", every(0, blocks - 1))
        return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, FOUND)

    lowest = F.lit(-(2**63)).cast("long")
    found = results(asked.withColumn("floor", lowest), 0, 0)
    if shards > 1:
        found = found.checkpoint()
        floors = found.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") >= k)
        known = asked.join(floors, F.col("vec_id") == F.col("query_id"), "left").withColumn("floor", F.coalesce("floor", lowest))
        found = found.unionByName(results(known.select("vec_id", "vector", "block", "floor"), 1, shards - 1))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
