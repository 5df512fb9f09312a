"""The latest known value of a measure on each day of a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_values(records: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with the newest non-null value of each of ``values`` by ``order``."""
    age = F.struct(*order)
    newest = [F.max_by(v, F.when(F.col(v).isNotNull(), age)).alias(v) for v in values]
    return records.groupBy(*keys).agg(*newest)


def with_last_known(
    rows: DataFrame, records: DataFrame, series: str, day: str, carried: Sequence[str], of_day: Sequence[str] = (), dated: dict[str, str] | None = None
) -> DataFrame:
    """``rows`` with the values that ``records`` knew of their ``series`` on each ``day``.

    Every column of ``carried`` has, on its own, the newest non-null value dated that day or
    earlier; those of ``of_day`` have that day's value alone. ``dated`` maps carried columns to
    columns that get the date of the value. Both tables have at most one row per series and
    day, so a task sorts no more rows of a series than it has days.
    """
    dated = dated or {}
    marked = rows.withColumn("_row", F.lit(True))
    known = records.select(series, day, *carried, *of_day)
    every = marked.join(known, [series, day], "full")
    so_far = Window.partitionBy(series).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = lambda value: F.last(value, ignorenulls=True).over(so_far)
    columns = [last(F.when(F.col(c).isNotNull(), F.col(day))).alias(name) for c, name in dated.items()]
    columns += [last(F.col(c)).alias(c) for c in carried]
    kept = [c for c in every.columns if c not in carried]
    return every.select(*kept, *columns).where("_row").drop("_row")
