"""Profiles of a table: null counts, approximate distinct keys, approximate quantiles,
and consistency of cumulative counters.

Each profile is a single aggregation pass (partial aggregates per task, one small
shuffle); results are unpivoted with ``stack`` so they stay DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.columns import is_missing


def _stack(pairs: Sequence[tuple[str, str]], value_names: Sequence[str]) -> str:
    """A ``stack`` expression over (label, column-prefix) pairs."""
    args = []
    for label, prefix in pairs:
        lit = label.replace("'", "\\'")
        args.append(f"'{lit}'")
        args.extend(f"`{prefix}{v}`" for v in value_names)
    return f"stack({len(pairs)}, {', '.join(args)})"


def null_profile(df: DataFrame) -> DataFrame:
    """column_name, n_rows, n_null per column; NaN counts as null in floating columns.

    An empty array or a struct whose fields are null is not null.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"_z{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    pairs = [(c, f"_z{i}") for i, c in enumerate(cols)]
    stacked = wide.select(F.col("_n"), F.expr(f"{_stack(pairs, [''])} AS (column_name, n_null)"))
    return stacked.select("column_name", F.col("_n").alias("n_rows"), F.col("n_null").cast("long"))


def approx_distinct_keys(
    df: DataFrame, group: str, keys: Sequence[str], rsd: float = 0.01
) -> DataFrame:
    """Per ``group`` value: exact row count and a HyperLogLog++ estimate of distinct ``keys`` tuples.

    ``rsd`` is the target relative standard deviation of the estimate.
    """
    key = F.struct(*[F.col(k) for k in keys]) if len(keys) > 1 else F.col(keys[0])
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(key, rsd).alias("approx_distinct_keys"),
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """One row per column: ``q<p>`` columns holding approximate percentiles.

    The values are input values whose rank is within ``1/accuracy`` of the row count
    of the exact rank (Greenwald-Khanna sketches merged across tasks).
    """
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    aggs = [
        F.percentile_approx(F.col(f"`{c}`").cast("double"), list(probabilities), accuracy).alias(f"_p{i}")
        for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    stacked = wide.select(F.expr(f"{_stack([(c, f'_p{i}') for i, c in enumerate(columns)], [''])} AS (feature, qs)"))
    return stacked.select("feature", *[F.col("qs")[j].alias(n) for j, n in enumerate(names)])


def running_checks(
    df: DataFrame,
    entity: str,
    order: str,
    total: str | Sequence[str],
    daily: str | None = None,
    block: str | None = None,
) -> DataFrame:
    """Per row of ``df`` (one row per entity and ``order`` value): the running sum of
    ``daily`` and, for each ``total`` column, the maximum over earlier rows.

    Output columns: ``running_daily`` and ``previous_max_total`` for a single total,
    or ``previous_max_<column>`` for each of several totals.

    Prefix sums are computed in two levels so one entity never has to sit in one
    task: rows are windowed within (entity, ``block``) segments, and each segment
    gets the sum and maximum of all earlier segments from a small per-segment table.
    Without ``block`` the whole entity is one segment.
    """
    totals = [total] if isinstance(total, str) else list(total)
    out_names = ["previous_max_total"] if isinstance(total, str) else [f"previous_max_{t}" for t in totals]
    seg = F.col(block) if block else F.lit(0)
    x = df.withColumn("_seg", seg)
    daily_v = F.coalesce(F.col(daily), F.lit(0)) if daily else F.lit(0)
    x = x.withColumn("_d", daily_v.cast("long"))

    seg_stats = x.groupBy(entity, "_seg").agg(
        F.sum("_d").alias("_seg_sum"), *[F.max(t).alias(f"_seg_max{i}") for i, t in enumerate(totals)]
    )
    w_seg = Window.partitionBy(entity).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = seg_stats.select(
        entity,
        "_seg",
        F.coalesce(F.sum("_seg_sum").over(w_seg), F.lit(0)).alias("_off_sum"),
        *[F.max(f"_seg_max{i}").over(w_seg).alias(f"_off_max{i}") for i in range(len(totals))],
    )
    w_in = Window.partitionBy(entity, "_seg").orderBy(order)
    earlier = w_in.rowsBetween(Window.unboundedPreceding, -1)
    within = x.select(
        *df.columns,
        "_seg",
        F.sum("_d").over(w_in.rowsBetween(Window.unboundedPreceding, 0)).alias("_in_sum"),
        *[F.max(t).over(earlier).alias(f"_in_max{i}") for i, t in enumerate(totals)],
    )
    joined = within.join(offsets, [entity, "_seg"], "inner")
    return joined.select(
        *df.columns,
        (F.col("_off_sum") + F.col("_in_sum")).alias("running_daily"),
        *[F.greatest(F.col(f"_in_max{i}"), F.col(f"_off_max{i}")).alias(n) for i, n in enumerate(out_names)],
    )
