"""Catalog tables: managed tables addressed by name in the session's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sink_catalog_table(df: DataFrame, name: str) -> None:
    """Creates or replaces the managed table ``name`` (Parquet) with the rows of ``df``."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def sql_over_catalog(spark: SparkSession, statement: str) -> DataFrame:
    """Runs SQL that names catalog tables directly."""
    return spark.sql(statement)
