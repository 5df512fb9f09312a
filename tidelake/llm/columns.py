"""Input columns that would clash with an operator's helper columns."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame


def keeps_underscored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator, whose helper columns all start with ``_``, take tables that have such columns.

    They go through the operator under other names and get their own back in its result.
    """

    @functools.wraps(operator)
    def apart(docs: DataFrame, *args, **options) -> DataFrame:
        prefix = "input"
        while any(c.lower().startswith(prefix) for c in docs.columns):
            prefix += "_input"
        other = {c: prefix + c for c in docs.columns if c.startswith("_")}
        found = operator(docs.withColumnsRenamed(other), *args, **options)
        return found.withColumnsRenamed({name: c for c, name in other.items()})

    return apart
