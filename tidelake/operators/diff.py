"""Multiset difference of two table versions.

Both versions are tagged (+1 new, -1 old), unioned and grouped by the whole row
in one aggregation; nulls group with nulls. A row whose net count ``d`` is not 0
is emitted ``|d|`` times on the side that has more. Map-side partial aggregation
collapses repeated rows before the shuffle, and the re-expansion of a row with a
large count is split into bounded blocks spread over tasks, so neither step puts
an unbounded group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED = "added"
REMOVED = "removed"

# Largest number of copies of one row produced by a single generator call.
_BLOCK = 100_000


def replicate_rows(df: DataFrame, count_col: str, block: int = _BLOCK) -> DataFrame:
    """Each row repeated ``count_col`` times (which must be >= 0), without the count column."""
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    blocks = df.withColumn("_blk", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(n / block) - 1, F.lit(0)))))
    blocks = blocks.withColumn("_m", F.least(F.lit(block), n - F.col("_blk") * block))
    # Spread the blocks of one heavily repeated row over tasks before expanding them.
    blocks = blocks.repartition(F.xxhash64(F.col("_blk"), *[F.col(f"`{c}`") for c in cols]))
    out = blocks.where(F.col("_m") > 0).withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_m"))))
    return out.select(*[F.col(f"`{c}`") for c in cols])


def diff_versions(old: DataFrame, new: DataFrame, side_col: str = "side") -> DataFrame:
    """Rows of ``old`` not matched in ``new`` (``removed``) and of ``new`` not in ``old`` (``added``),
    matching whole rows with multiplicity. Columns: ``side_col`` then the table's columns."""
    if [f.name for f in old.schema] != [f.name for f in new.schema]:
        raise ValueError("the two versions have different columns")
    cols = old.columns
    tagged = old.withColumn("_w", F.lit(-1)).unionByName(new.withColumn("_w", F.lit(1)))
    net = tagged.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.sum("_w").alias("_d")).where(F.col("_d") != 0)
    sided = net.select(
        F.when(F.col("_d") > 0, F.lit(ADDED)).otherwise(F.lit(REMOVED)).alias(side_col),
        *[F.col(f"`{c}`") for c in cols],
        F.abs(F.col("_d")).alias("_abs"),
    )
    return replicate_rows(sided, "_abs")
