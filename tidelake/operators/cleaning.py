"""Cleaning operators: null filling, report validation and latest-row selection.

Keeping "the latest row per key" is an aggregation, the greatest struct of the whole
row, not a window: Spark combines rows map-side before the shuffle, so a
key that holds a large share of the rows is reduced in every task before it reaches
one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.columns import is_missing, strict_iso_date
from tidelake.functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Null and NaN become ``value`` in every top-level numeric column; other columns keep nulls."""
    return df.na.fill(value)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (compared left to right).

    Ties on ``order`` keep one of the tied rows. Columns and their order are kept. Columns that
    ``order`` has by name are shuffled once, as are the keys.
    """
    named = [o for o in order if isinstance(o, str)]
    rest = [c for c in df.columns if c not in keys and c not in named]
    # The greatest of these structs has both the order and the rest of its row. Maps have no order.
    values = [*order, *rest]
    row = F.struct(*[(F.col(f"`{v}`") if isinstance(v, str) else v).alias(f"v{i}") for i, v in enumerate(values)])
    place = {v: i for i, v in enumerate(values) if isinstance(v, str)}
    mapped = any("map<" in df.schema[c].dataType.simpleString() for c in rest)
    greatest = F.max_by(row, F.struct(*order)) if mapped else F.max(row)
    ranked = df.groupBy(*keys).agg(greatest.alias("_row"))
    return ranked.select(*[F.col(f"`{c}`") if c in keys else F.col("_row")[f"v{place[c]}"].alias(c) for c in df.columns])


def with_obs_date(df: DataFrame, text_col: str = "date", out_col: str = "obs_date") -> DataFrame:
    """Adds ``out_col``: the DATE of a valid ``yyyy-MM-dd`` text, else null."""
    return df.withColumn(out_col, strict_iso_date(F.col(text_col)))


CASE_MEASURES = ("new_cases", "new_deaths", "total_cases", "total_deaths")


def revision_tie_break(columns: Sequence[str]) -> list[Column | str]:
    """Order among publications of one (location, date) that share a timestamp: the one
    with more measures filled, then the larger total_cases, new_cases, total_deaths,
    new_deaths, then iso_code. Uses only the measures present in ``columns``."""
    present = [m for m in CASE_MEASURES if m in columns]
    order: list[Column | str] = []
    if present:
        order.append(sum(F.col(m).isNotNull().cast("int") for m in present))
    order += [c for c in ("total_cases", "new_cases", "total_deaths", "new_deaths", "iso_code") if c in columns]
    return order


LATEST_CASE_COLUMNS = (
    "location_key", "obs_date", "reported_at", "iso_code", "new_cases", "new_deaths", "total_cases", "total_deaths",
)


def latest_case_revision(cases: DataFrame) -> DataFrame:
    """Latest publication per (location_key, obs_date); rows with a malformed date are dropped.

    Publications sharing the latest timestamp are ordered by :func:`revision_tie_break`,
    so the result is the same on every run. Only the kept columns enter the
    aggregation, so long free-text columns are never read or shuffled.
    """
    dated = with_obs_date(cases).where(F.col("obs_date").isNotNull()).select(*LATEST_CASE_COLUMNS)
    order = ["reported_at", *revision_tie_break(LATEST_CASE_COLUMNS)]
    return latest_per_key(dated, ["location_key", "obs_date"], order)


def merge_case_revisions(cases: DataFrame, keys: Sequence[str] = ("location_key", "date")) -> DataFrame:
    """One row per ``keys`` from the latest ``reported_at``, whose tied rows count as one.

    Tied rows give the smallest iso_code and the greatest non-null value of every other
    column. The result is the same in any order, and merging it again with rows that it
    already counts changes nothing.
    """
    newest = F.coalesce(F.unix_micros(F.col("reported_at").cast("timestamp")), F.lit(-(2**62)))
    rest = [c for c in cases.columns if c not in (*keys, "reported_at", "iso_code")]
    merged = cases.withColumn("_at", newest).groupBy(*keys).agg(
        F.max("reported_at").alias("reported_at"),
        F.min(F.struct(-F.col("_at"), "iso_code"))["iso_code"].alias("iso_code"),
        *[F.max(F.struct("_at", c))[c].alias(c) for c in rest],
    )
    return merged.select(*cases.columns)


def latest_vaccination_record(vaccinations: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Last updated record per (location_key, date); ties go to the greatest record_id.

    Columns in ``drop`` are pruned before the aggregation instead of after it.
    """
    kept = vaccinations.drop(*drop)
    latest = latest_per_key(kept, ["location_key", "date"], ["updated_at", "record_id"])
    rest = [c for c in kept.columns if c not in ("location_key", "date", "record_id", "iso_code")]
    return latest.select("location_key", "date", "record_id", "iso_code", *rest)


def dedupe_dimension(dim: DataFrame, key: str, prefer_greater: str) -> DataFrame:
    """One line per exact ``key``: identical repeats count once; among differing lines the one
    with fewer null columns wins, then the greater ``prefer_greater``."""
    n_null = sum(is_missing(dim, c).cast("int") for c in dim.columns)
    return latest_per_key(dim, [key], [-n_null, prefer_greater])


def validate_reports(
    cases: DataFrame, locations: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Every case row once, with ``obs_date`` and ``reject_reason``.

    ``bad_date`` when date is not exactly a valid ``yyyy-MM-dd`` day, else
    ``unknown_location`` when location_key matches no location exactly, else null.
    The location keys are de-duplicated and broadcast when within the bound, so
    repeated registry keys never multiply case rows.
    """
    known = bounded_broadcast(
        locations.select("location_key").distinct().withColumn("_known", F.lit(True)), broadcast_rows
    )
    dated = with_obs_date(cases)
    joined = dated.join(known, "location_key", "left")
    reason = (
        F.when(F.col("obs_date").isNull(), F.lit("bad_date"))
        .when(F.col("_known").isNull(), F.lit("unknown_location"))
        .otherwise(F.lit(None).cast("string"))
    )
    return joined.withColumn("reject_reason", reason).select(*dated.columns, "reject_reason")
