"""Join helpers: size-checked broadcast and key-clash checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension ever shipped whole to every task: rows, and bytes of its rows as JSON text.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``df`` marked for broadcast only when it has at most ``max_rows`` rows whose
    JSON text totals at most ``max_bytes``.

    The row check reads at most ``max_rows + 1`` rows, so it stays cheap on a big
    input; the byte check runs only on an input already known to be that small.
    Above either bound the join stays a shuffle join (AQE may still pick a
    broadcast at run time from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    if n > max_rows:
        return df
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))).alias("b")).first()
    return F.broadcast(df) if (size["b"] or 0) <= max_bytes else df


def check_no_clash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raises when the two sides share a non-key column name; the error names them."""
    shared = [c for c in left.columns if c in set(right.columns) and c not in set(keys)]
    if shared:
        raise ValueError(f"non-key columns on both join sides: {shared}; rename or drop them first")
