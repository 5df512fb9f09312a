"""Periods of steady level in many series, by optimal partitioning.

Each series is divided so that the sum of squared distances to the period means, plus a
penalty per period, is least (Jackson et al., "An algorithm for optimal partitioning of
data on an interval", 2005).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_ends(values: np.ndarray, penalty: float) -> list[int]:
    """Ends (exclusive) of the cheapest periods; of equal divisions, the one with the earlier end."""
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.append(0, np.cumsum(x)) for x in (centred, centred**2))
    rest, end = np.zeros(n + 1), np.zeros(n, dtype=np.int64)
    for start in range(n - 1, -1, -1):
        size = np.arange(1, n - start + 1)
        spread = squares[start + 1 :] - squares[start] - (sums[start + 1 :] - sums[start]) ** 2 / size
        cost = np.maximum(spread, 0) + penalty + rest[start + 1 :]
        least = cost.min()
        end[start] = start + 1 + np.argmax(cost <= least + 1e-9 * (1 + abs(least)))
        rest[start] = least
    ends, at = [], 0
    while at < n:
        at = int(end[at])
        ends.append(at)
    return ends


def level_periods(rows: DataFrame, series: str, day: str, value: str, penalty: float = 10.0) -> DataFrame:
    """Periods of steady ln(1 + ``value``) of each series: first_date, last_date, n_days and mean_value.

    ``rows`` has one row per series and day, with a value of 0 or more; days may be missing.
    Every task takes whole series, each no longer than it has days.
    """

    def divide(series_rows: pd.DataFrame) -> pd.DataFrame:
        series_rows = series_rows.sort_values("day")
        values = series_rows["value"].to_numpy(dtype=np.float64)
        stops = period_ends(np.log1p(values), penalty)
        starts = [0, *stops[:-1]]
        days = series_rows["day"].to_numpy()
        return pd.DataFrame({
            "series": series_rows["series"].iloc[0],
            "first_date": days[starts],
            "last_date": days[[stop - 1 for stop in stops]],
            "n_days": np.diff([0, *stops]),
            "mean_value": [values[a:b].mean() for a, b in zip(starts, stops, strict=True)],
        })

    plain = rows.select(F.col(series).alias("series"), F.col(day).alias("day"), F.col(value).alias("value"))
    found = plain.groupBy("series").applyInPandas(divide, "series string, first_date date, last_date date, n_days long, mean_value double")
    return found.withColumnRenamed("series", series)
