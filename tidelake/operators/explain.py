"""Which measures set outliers apart from the usual rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.operators.medians import exact_medians


def explain_outliers(outliers: DataFrame, usual: DataFrame, features: Sequence[str]) -> DataFrame:
    """``outliers`` with how far each of ``features`` lies from the usual rows.

    parts holds, per feature, the absolute difference to the median of ``usual``, divided by
    the usual rows' mean absolute difference to it (1 if that is 0). score is the sum of the
    parts; main_measure names the feature with the greatest one (the first of equal ones),
    main_value and main_typical its value in the row and the median.
    """
    typical = [m or 0.0 for m in exact_medians(usual, features)]
    away = [F.abs(F.col(f"`{f}`") - F.lit(t)) for f, t in zip(features, typical, strict=True)]
    spreads = [s or 1.0 for s in usual.agg(*[F.avg(a).alias(f"s{i}") for i, a in enumerate(away)]).first()]
    parts = F.array(*[a / F.lit(s) for a, s in zip(away, spreads, strict=True)])
    at = F.array_position("parts", F.array_max("parts")).cast("int")
    of = lambda values: F.element_at(F.array(*values), at)
    return outliers.withColumn("parts", parts).withColumns({
        "score": F.aggregate("parts", F.lit(0.0), lambda total, part: total + part),
        "main_measure": of([F.lit(f) for f in features]),
        "main_value": of([F.col(f"`{f}`") for f in features]),
        "main_typical": of([F.lit(t) for t in typical]),
    })
