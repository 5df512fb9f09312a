"""Column expressions shared by the operators. All are built-in Spark expressions,
so they run inside whole-stage code generation on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

# A report date is valid only in exactly this shape (no spaces, zero-padded).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
FLOATING_TYPES = (FloatType, DoubleType)


def strict_iso_date(text: Column) -> Column:
    """DATE of a ``yyyy-MM-dd`` string that is a real calendar day, else null (never an error)."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def numeric_columns(df: DataFrame) -> list[str]:
    """Top-level columns of a numeric type, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a floating column."""
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, FLOATING_TYPES):
        return col.isNull() | F.isnan(col)
    return col.isNull()
