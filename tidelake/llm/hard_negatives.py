"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Every vector gets one more component, so that all have the same length; the nearest vector
to an anchor is then the one with the largest inner product (Bachrach et al., "Speeding up
the Xbox recommender system using a Euclidean transformation for inner-product spaces",
2014). Each shard of candidates holds a cover tree over these vectors. The covering radius of
a node bounds the scores below it from both sides; the search takes nodes by their upper
bound and skips those whose scores all lie outside what an anchor still looks for.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.storage import stored
from tidelake.llm.topk import _matrix

SHARD_ROWS = 4_096
ANCHOR_BLOCK_ROWS = 4_096
LEAF_ROWS = 64
SHRINK = 1.5  # covering radius of a level to that of the next
LOWEST = -(2**63)


@dataclass
class Node:
    """A ball of vectors: its centre, the radius that covers ``rows``, and smaller balls over the same rows."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node]
    centres: np.ndarray | None = None  # of the children, with their radii
    radii: np.ndarray | None = None


class CoverTree:
    """Balls that shrink from level to level, over vectors of whole numbers."""

    def __init__(self, vectors: np.ndarray):
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.longest = float(squares.max(initial=0))
        self.points = np.column_stack([vectors, np.sqrt(self.longest - squares)])
        distance = self._distances(np.arange(len(vectors)), 0) if len(vectors) else np.zeros(0)
        self.root = Node(self.points[:1].sum(axis=0), float(distance.max(initial=0)), np.arange(len(vectors)), [])
        level, todo = self.root.radius, [self.root]
        while todo:
            level /= SHRINK
            todo = [child for node in todo for child in self._divide(node, level)]

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[centre]) ** 2).sum(axis=1))

    def _divide(self, node: Node, radius: float) -> list[Node]:
        """Children within ``radius`` of centres that lie further apart than it.

        A node stays a leaf if it has few rows, or if they lie so far from each other that
        most would become nodes of their own.
        """
        rows = node.rows
        if len(rows) <= LEAF_ROWS or node.radius == 0:
            return []
        if node.radius <= radius:
            return [node]  # the next level may divide it
        nearest, owner, centres = np.full(len(rows), np.inf), np.zeros(len(rows), dtype=np.int64), []
        while (furthest := int(np.argmax(nearest))) >= 0 and nearest[furthest] > radius:
            if len(centres) * LEAF_ROWS > 4 * len(rows):
                return []
            distance = self._distances(rows, rows[furthest])
            closer = distance < nearest
            nearest[closer], owner[closer] = distance[closer], len(centres)
            centres.append(rows[furthest])
        for i, centre in enumerate(centres):
            own = owner == i
            node.children.append(Node(self.points[centre], float(nearest[own].max()), rows[own], []))
        node.centres, node.radii = self.points[centres], np.array([child.radius for child in node.children])
        return node.children


def search(tree: CoverTree, vectors: np.ndarray, ids: np.ndarray, usable: np.ndarray, anchor: np.ndarray, windows: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
    """For each of ``windows`` (lowest and highest score), the ``k`` best (score, id) among ``usable`` rows.

    Higher scores come first and ties go to smaller ids.
    """
    length = float((anchor.astype(np.float64) ** 2).sum())
    query = np.append(anchor, 0).astype(np.float64)
    slack = 1e-9 * (length + tree.longest) + 1e-6
    least, most = windows[:, 0].astype(np.float64), windows[:, 1].astype(np.float64)

    def bounds(centres: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores lie between these: |query - x|**2 = length + longest - 2 * score."""
        distance = np.sqrt(((centres - query) ** 2).sum(axis=1))
        reach = length + tree.longest
        return (reach - (distance + radii) ** 2) / 2 - slack, (reach - np.maximum(distance - radii, 0) ** 2) / 2 + slack

    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    todo = [(-np.inf, 0, -np.inf, tree.root)]
    added = 0
    while todo:
        upper, _, lower, node = heapq.heappop(todo)
        wanted = (-upper >= least) & (lower <= most)
        if not wanted.any():
            if -upper < least.min(initial=np.inf):
                break
            continue
        if node.children:
            low, high = bounds(node.centres, node.radii)
            useful = ((high[:, None] >= least) & (low[:, None] <= most)).any(axis=1)
            for i in np.flatnonzero(useful):
                added += 1
                heapq.heappush(todo, (-high[i], added, low[i], node.children[i]))
            continue
        rows = node.rows[usable[node.rows]]
        scores = vectors[rows] @ anchor
        for i in np.flatnonzero(wanted):
            inside = np.flatnonzero((scores >= windows[i, 0]) & (scores <= windows[i, 1]))
            if len(inside):
                first = inside[np.lexsort((ids[rows[inside]], -scores[inside]))][:k]
                best[i] = sorted(best[i] + [(int(scores[j]), int(ids[rows[j]])) for j in first], key=lambda b: (-b[0], b[1]))[:k]
                if len(best[i]) == k:
                    least[i] = max(least[i], best[i][-1][0])
    return best


def _tree_index(vectors: DataFrame, width: int) -> DataFrame:
    """One row per shard of ``vectors``: shard and its tree, vectors, ids and labels."""
    shards = vectors.count() // SHARD_ROWS + 1

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", ignore_index=True)
        held = _matrix(rows["vector"], width)
        parts = CoverTree(held), held, rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        return pd.DataFrame({"shard": [key[0]], "index": [pickle.dumps(parts)]})

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("shard").applyInPandas(build, "shard int, index binary"), "cover-trees")


def _search_index(index: DataFrame, asked: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """Up to ``k`` rows of each shard for every anchor and window of ``asked``.

    ``asked`` has vec_id, label, vector and windows (positive_id, least, most). Only rows
    of the anchor's label, or of others, are found, and never the anchor itself.
    """
    blocks = asked.count() // ANCHOR_BLOCK_ROWS + 1
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))

    def find(anchors: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(held):
            tree, vectors, ids, labels = pickle.loads(held["index"][0])
            for own, label, vector, windows in zip(anchors["vec_id"], anchors["label"], _matrix(anchors["vector"], width), anchors["windows"], strict=True):
                usable = ((labels == label) == same_label) & (ids != own)
                limits = np.array([(w["least"], w["most"]) for w in windows], dtype=np.int64)
                for window, best in zip(windows, search(tree, vectors, ids, usable, vector, limits, k), strict=True):
                    found += [(own, window["positive_id"], window["most"], vec_id, score) for score, vec_id in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "most", "vec_id", "score"], dtype="int64")

    trees = index.withColumn("block", every(blocks))
    pairs = asked.groupBy("shard", "block").cogroup(trees.groupBy("shard", "block"))
    return pairs.applyInPandas(find, "anchor_id long, positive_id long, most long, vec_id long, score long")


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Rows of other labels that score nearly as high as a row of the anchor's own label.

    Both tables hold vec_id, label and vector (whole numbers whose products sum to less than
    2**53; a shorter vector counts as filled up with zeros). An anchor's positives are its
    ``positives`` other rows of the same label with the largest inner products. For each of
    them, the ``negatives`` best rows of other labels that score at most as much, and at least
    ``least_percent`` of it, come back: anchor_id, positive_id, rank from 1, negative_id,
    positive_score and negative_score. Ties go to smaller ids. A positive with a negative
    score has no negatives. Rows with a null take no part, and repeated rows count once.
    """
    used = ["vec_id", "label", "vector"]
    anchors, vectors = (table.select(*used).dropna().distinct() for table in (anchors, vectors))
    vectors = stored(vectors, "candidates")
    width = max(1, *[table.agg(F.max(F.size("vector"))).first()[0] or 0 for table in (anchors, vectors)])
    index = _tree_index(vectors, width)

    window = lambda positive, least, most: F.struct(positive.cast("long").alias("positive_id"), least.cast("long").alias("least"), most.cast("long").alias("most"))
    anything = F.array(window(F.lit(-1), F.lit(LOWEST), F.lit(-LOWEST - 1)))
    best = _search_index(index, anchors.withColumn("windows", anything), width, positives, same_label=True)
    chosen = stored(_ranked(best, ["anchor_id"], positives), "positives")

    least = F.expr(f"(score * {least_percent} + 99) div 100")  # rounded up
    windows = chosen.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(window(F.col("vec_id"), least, F.col("score"))).alias("windows"))
    asked = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).select(*used, "windows")
    found = _search_index(index, asked, width, negatives, same_label=False)
    return _ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("most").alias("positive_score"), F.col("score").alias("negative_score")
    )
