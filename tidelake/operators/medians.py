"""Exact medians of several columns, from counts in ever narrower ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096


def exact_medians(df: DataFrame, columns: Sequence[str]) -> list[float | None]:
    """The median of each whole-number column; of two middle values, their mean.

    Every pass counts rows in ``BINS`` equal ranges between the bounds known so far, so the
    driver holds a bounded number of counts and no task holds the values. Nulls do not count;
    a column without values has no median.
    """
    values = F.array(*[F.col(f"`{c}`").cast("long") for c in columns])
    long = df.select(F.posexplode(values).alias("c", "value")).where("value IS NOT NULL")
    spans = {r["c"]: [r["n"], r["low"], r["high"]] for r in long.groupBy("c").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()}
    # For both middle ranks of every column: the bounds of the value, and how many rows lie below them.
    open_ranges = {(c, rank): (low, high, 0) for c, (n, low, high) in spans.items() for rank in {(n - 1) // 2, n // 2}}
    found: dict[tuple[int, int], int] = {}
    while open_ranges:
        for at, (low, high, _) in list(open_ranges.items()):
            if low == high:
                found[at] = low
                del open_ranges[at]
        ranges = sorted({(c, low, high) for (c, _), (low, high, _) in open_ranges.items()})
        if not ranges:
            break
        edges = df.sparkSession.createDataFrame([(c, low, high, (high - low) // BINS + 1) for c, low, high in ranges], "c int, low long, high long, width long")
        inside = long.join(F.broadcast(edges), "c").where("value BETWEEN low AND high")
        counts: dict[tuple[int, int, int], dict[int, int]] = {}
        for r in inside.groupBy("c", "low", "high", F.expr("(value - low) div width").alias("bin")).count().collect():
            counts.setdefault((r["c"], r["low"], r["high"]), {})[r["bin"]] = r["count"]
        for (c, rank), (low, high, below) in open_ranges.items():
            width = (high - low) // BINS + 1
            for bin_, n in sorted(counts[c, low, high].items()):
                if below + n > rank:
                    open_ranges[c, rank] = (low + bin_ * width, min(high, low + (bin_ + 1) * width - 1), below)
                    break
                below += n
    middle = lambda c, n: (found[c, (n - 1) // 2] + found[c, n // 2]) / 2
    return [middle(c, spans[c][0]) if c in spans else None for c in range(len(columns))]
