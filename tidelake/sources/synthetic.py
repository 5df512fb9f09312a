"""Reproducible synthetic tables generated by Spark at any size.

A table is ``spark.range(rows)`` plus one column expression per spec entry, so
every executor generates its own slice and nothing passes through the driver.
Values come from a hash of (seed, column name, row id) instead of a random
stream, so a row's values do not depend on the partition count or on the other
columns: replacing one column of a spec leaves the others unchanged.

``h(seed, name, id)`` is the first 8 hex digits of ``md5('<seed>:<name>:<id>')`` read
as an unsigned 32-bit number. A string cell takes character ``p`` from hex digits
``3p+1 .. 3p+3`` of ``sha256('<seed>:<name>:<id>')``, so one digest serves the cell.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters of generated strings: letters and digits (62).
ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

# Default sample shape: 5 integer columns, 11 enum columns (letters A..K, values 0..999),
# 5 alphanumeric string columns of 20 characters.
INTEGER_COLUMNS = 5
ENUM_COLUMNS = 11
ENUM_SIZE = 1000
STRING_COLUMNS = 5
STRING_LENGTH = 20

# The declared schema the samples are loaded with: positional names, integers then strings.
SAMPLE_DDL = ", ".join(
    [f"col{i} INT" for i in range(INTEGER_COLUMNS)]
    + [f"col{i} STRING" for i in range(INTEGER_COLUMNS, INTEGER_COLUMNS + ENUM_COLUMNS + STRING_COLUMNS)]
)

ColumnFn = Callable[[Column, int, str], Column]


def cell_hash(seed: int, name: str, row_id: Column, salt: str | None = None) -> Column:
    """Unsigned 32-bit hash of (seed, name, row id[, salt]) as BIGINT."""
    parts = [F.lit(f"{seed}:{name}:"), row_id.cast("string")]
    if salt is not None:
        parts.append(F.lit(f":{salt}"))
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 8), 16, 10).cast("long")


def uniform_int(row_id: Column, seed: int, name: str) -> Column:
    """A signed 32-bit integer, uniform over all values."""
    return (cell_hash(seed, name, row_id) - F.lit(2**31)).cast("int")


def enum_value(prefix: str, size: int = ENUM_SIZE) -> ColumnFn:
    """``<prefix><0..size-1>``, e.g. ``C417``."""

    def make(row_id: Column, seed: int, name: str) -> Column:
        return F.concat(F.lit(prefix), (cell_hash(seed, name, row_id) % size).cast("string"))

    return make


def alphanumeric(length: int = STRING_LENGTH) -> ColumnFn:
    """``length`` (at most 21) characters from :data:`ALPHANUMERIC`, three hex digits of one
    SHA-256 digest per character."""
    if length > 21:
        raise ValueError("at most 21 characters per digest")

    def make(row_id: Column, seed: int, name: str) -> Column:
        digest = F.sha2(F.concat(F.lit(f"{seed}:{name}:"), row_id.cast("string")), 256)
        chars = [
            F.substring(
                F.lit(ALPHANUMERIC), (F.conv(F.substring(digest, 3 * p + 1, 3), 16, 10).cast("int") % 62 + 1), 1
            )
            for p in range(length)
        ]
        return F.concat(*chars)

    return make


def sample_spec() -> dict[str, ColumnFn]:
    """The default 21-column spec: integers, enums (A.., one letter per column), strings."""
    spec: dict[str, ColumnFn] = {}
    for i in range(INTEGER_COLUMNS):
        spec[f"integer_col_{i}"] = uniform_int
    for i in range(ENUM_COLUMNS):
        spec[f"enum_col_{i}"] = enum_value(chr(ord("A") + i))
    for i in range(STRING_COLUMNS):
        spec[f"string_col_{i}"] = alphanumeric()
    return spec


def sequence_value(row_id: Column, seed: int, name: str) -> Column:
    """The 0-based row id as an INT column (a sequence)."""
    return row_id.cast("int")


def generate_table(
    spark: SparkSession,
    rows: int,
    spec: Mapping[str, ColumnFn] | None = None,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` rows with one column per spec entry, in spec order."""
    spec = sample_spec() if spec is None else spec
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    rid = F.col("id")
    return ids.select(*[fn(rid, seed, name).alias(name) for name, fn in spec.items()])


def variant_spec(spec: Mapping[str, ColumnFn], overrides: Mapping[str, ColumnFn]) -> dict[str, ColumnFn]:
    """``spec`` with known names replaced in place and new names appended."""
    out = dict(spec)
    out.update(overrides)
    return out


def generate_variant(
    spark: SparkSession,
    rows: int,
    overrides: Mapping[str, ColumnFn] | None = None,
    spec: Mapping[str, ColumnFn] | None = None,
    seed: int = 42,
) -> DataFrame:
    """A table from ``spec`` (default: the sample spec) with a new row count and column overrides."""
    base = sample_spec() if spec is None else spec
    return generate_table(spark, rows, variant_spec(base, overrides or {}), seed)
