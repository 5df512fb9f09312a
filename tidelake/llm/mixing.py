"""Mixing sources by temperature.

Source ``s`` with token share ``p`` gets a weight in proportion to ``p ** exponent``:
1 keeps the natural mix, 0 treats all sources alike. The exponent is found by
bisection, so that the mix reaches a target entropy or no source repeats more than
a limit. Weights are realised by blocks: a source is dealt into blocks by hash, every
pass over it visits the blocks in a new order, and its last pass ends where its token
budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.joins import bounded_broadcast
from tidelake.llm.columns import keeps_underscored

BLOCKS = 1024


def temperature_weights(shares: list[float], exponent: float) -> list[float]:
    """``shares ** exponent``, normalised; sources without tokens keep weight 0."""
    powers = [p**exponent if p > 0 else 0.0 for p in shares]
    total = sum(powers)
    return [x / total for x in powers] if total else powers


def most_repeated(shares: list[float], weights: list[float]) -> float:
    """Passes over the most repeated source when the least repeated one is read once."""
    passes = [w / p for p, w in zip(shares, weights, strict=True) if p > 0]
    return max(passes, default=1.0) / min(passes, default=1.0)


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def find_exponent(shares: list[float], max_passes: float | None = None, target_entropy: float | None = None) -> float:
    """The smallest exponent in [0, 1] that keeps the repetition limit or, without one, the largest
    that reaches the entropy (in nats). Both measures fall as the exponent grows."""
    if (max_passes is None) == (target_entropy is None):
        raise ValueError("give either max_passes or target_entropy")

    def flat_enough(exponent: float) -> bool:
        weights = temperature_weights(shares, exponent)
        return most_repeated(shares, weights) >= max_passes if max_passes else entropy(weights) >= target_entropy

    low, high = 0.0, 1.0
    if not flat_enough(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return high if max_passes else low


@keeps_underscored
def mix_sources(
    docs: DataFrame,
    max_passes: float | None = 2.0,
    target_entropy: float | None = None,
    budget: float | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """``docs`` (text, source and any others), repeated so that sources reach their weights.

    Adds ``mix_pass`` (0 for the first reading of a row) and ``mix_position``: in its order,
    every stretch of the table has the target mix. Without a ``budget`` in tokens, the
    least repeated source is read exactly once, so every row occurs; a smaller budget
    samples sources by whole blocks. ``tokens`` measures a row (default: a quarter of
    its characters, and one). A null source is a source of its own; null texts count
    as empty; equal rows fall into the same block; input columns with the added names
    are replaced. The driver holds one total per source.
    """
    docs = docs.drop("mix_pass", "mix_position")
    size = tokens if tokens is not None else 1 + F.coalesce(F.length("text"), F.lit(0)) / 4
    block = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(BLOCKS)).cast("int")
    sizes = docs.select("source", block.alias("_block"), size.alias("_size")).groupBy("source", "_block").agg(F.sum("_size").alias("_size"))
    totals = {r["source"]: float(r["n"]) for r in sizes.groupBy("source").agg(F.sum("_size").alias("n")).collect()}
    everything = sum(totals.values())
    shares = [n / everything for n in totals.values()]
    limit = None if target_entropy is not None else max_passes
    weights = temperature_weights(shares, find_exponent(shares, limit, target_entropy))
    least = min((w / p for w, p in zip(weights, shares, strict=True)), default=1.0)
    passes = [w / p / least if budget is None else budget * w / (p * everything) for w, p in zip(weights, shares, strict=True)]
    plan = docs.sparkSession.createDataFrame(
        [(source, n, x) for (source, n), x in zip(totals.items(), passes, strict=True)],
        "_source string, _total double, _passes double",
    )

    # A block is part of the last, broken pass if at least half of it lies within the budget.
    place = lambda number: F.pmod(F.xxhash64(F.lit(seed), number.cast("int"), "_block"), F.lit(1 << 30))
    last = Window.partitionBy("source").orderBy(place(F.floor(F.col("_passes") + 1e-9)), "_block")
    middle = F.sum("_size").over(last.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size") / 2
    rest = (F.col("_passes") + 1e-9 - F.floor(F.col("_passes") + 1e-9)) * F.col("_total")
    copies = F.floor(F.col("_passes") + 1e-9) + F.when(middle < rest - F.lit(1e-6) * F.col("_total"), 1).otherwise(0)
    blocks = (
        sizes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies.cast("int"))
        .select("_source", F.col("_block").alias("_of"), "_passes", "_copies")
    )
    order = place(F.col("mix_pass")) / F.lit(float(1 << 30))
    return (
        docs.withColumn("_block", block)
        .join(bounded_broadcast(blocks), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of")))
        .where("_copies > 0")
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
        .withColumn("mix_position", (F.col("mix_pass") + order) / F.greatest("_passes", F.lit(1.0)))
        .select(*[F.col(f"`{c}`") for c in docs.columns], "mix_pass", "mix_position")
    )
