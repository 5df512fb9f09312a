"""Denormalization: a dimension and two facts joined into one wide table.

``dim ⋈ fact_a USING (dim_keys) ⋈ fact_b USING (fact_keys)``, inner joins, nothing
deduplicated: repeated keys on any side multiply rows and unmatched rows vanish.

Before joining, key columns whose types differ between the two fact sides are
aligned (a text date becomes DATE only when it is a valid ``yyyy-MM-dd`` day, so a
malformed key becomes an unmatched row instead of an error), and a non-key column
name present on two sides is reported by name instead of failing at the write.

Plan: the dimension is broadcast when its row count is within a checked bound;
the fact-to-fact join is a sort-merge join shuffled on the full composite key,
which spreads a hot entity over many tasks (AQE splits any skewed partition left).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType

from tidelake.functions.columns import strict_iso_date
from tidelake.functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, check_no_clash


def align_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``left`` with each key cast to the type ``right`` uses for it.

    Text to DATE is a strict ISO parse; other mismatches use ``try_cast`` so a bad
    value becomes null (and never matches) instead of aborting the job.
    """
    out = left
    for k in keys:
        lt, rt = left.schema[k].dataType, right.schema[k].dataType
        if lt.simpleString() == rt.simpleString():
            continue
        if isinstance(lt, StringType) and isinstance(rt, DateType):
            out = out.withColumn(k, strict_iso_date(F.col(k)))
        elif isinstance(lt, NumericType) and isinstance(rt, NumericType):
            out = out.withColumn(k, F.col(k).cast(rt))
        else:
            out = out.withColumn(k, F.col(k).try_cast(rt))
    return out


def denormalize(
    dim: DataFrame,
    fact_a: DataFrame,
    fact_b: DataFrame,
    dim_keys: Sequence[str],
    fact_keys: Sequence[str],
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The wide table: ``fact_keys``, then the other dimension, fact_a and fact_b columns in input order."""
    dim_keys, fact_keys = list(dim_keys), list(fact_keys)
    if not set(dim_keys) <= set(fact_keys):
        raise ValueError("the dimension keys must be part of the fact keys")
    fact_a = align_key_types(fact_a, fact_b, fact_keys)
    dim = align_key_types(dim, fact_a, dim_keys)
    check_no_clash(dim, fact_a, dim_keys)
    check_no_clash(dim.drop(*dim_keys), fact_b, fact_keys)
    check_no_clash(fact_a, fact_b, fact_keys)

    # The facts meet first, so the dimension's columns stay out of the large shuffle.
    joined = fact_a.join(fact_b, fact_keys, "inner").join(bounded_broadcast(dim, broadcast_rows), dim_keys, "inner")
    order = (
        fact_keys
        + [c for c in dim.columns if c not in fact_keys]
        + [c for c in fact_a.columns if c not in fact_keys]
        + [c for c in fact_b.columns if c not in fact_keys]
    )
    return joined.select(*[F.col(f"`{c}`") for c in order])
