"""Partitions whose size does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 200_000


def in_bounded_parts(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df``, which has at most ``n_rows`` rows, dealt by ``keys`` so that a task gets some ``ROWS_PER_TASK`` of them.

    Left alone, Spark merges partitions until there are about as many as cores, so that the
    memory of a task grows with the table. All rows of one key still go to one task.
    """
    return df.repartition(max(1, -(-n_rows // ROWS_PER_TASK)), *keys)
