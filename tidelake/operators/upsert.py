"""Keyed merge of a batch into a table: newer rows replace older ones.

The merge is one aggregation over ``table ∪ batch`` grouped by the key, keeping
per key the row with the greatest ordering value; on equal ordering values the
batch row wins (an incoming row with an equal or later timestamp replaces the
stored one, a late older row never does). Rows are combined map-side, so a
key with many rows is reduced in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.operators.cleaning import latest_per_key


def merge_latest(
    table: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tie_break: Sequence[Column | str] = (),
) -> DataFrame:
    """``table`` with ``batch`` merged in by ``keys``; the later ``order_col`` wins, the batch
    wins ties with the table, and ``tie_break`` orders rows of the batch that tie."""
    incoming = batch.withColumn("_src", F.lit(1))
    union = incoming if table is None else table.select(*batch.columns).withColumn("_src", F.lit(0)).unionByName(incoming)
    return latest_per_key(union, keys, [order_col, "_src", *tie_break]).drop("_src")
