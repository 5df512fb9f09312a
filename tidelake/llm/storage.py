"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelake.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back.

    Cuts the lineage, so a lost executor repeats a read and not the work before it,
    and a table used several times is computed once.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
