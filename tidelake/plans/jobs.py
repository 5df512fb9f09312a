"""The pipeline's jobs: ingest, denormalize, curate, export.

Each job reads stored tables (or an external source), builds one DataFrame plan
and writes a new version of its output table(s). Jobs share data only through
stored tables, so each job starts from a materialized input: its lineage is cut
and a lost executor only re-runs tasks of the current job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake.operators.cleaning import fill_numeric_nulls
from tidelake.operators.clustering import ANOMALY, CURATED, Clusters, fit_clusters, split_by_rank
from tidelake.operators.denormalize import denormalize
from tidelake.operators.upsert import merge_latest
from tidelake.sinks.documents import sink_documents
from tidelake.sinks.keyed_documents import replace_documents
from tidelake.sources.files import scan_csv_layouts, scan_file, scan_json_permissive
from tidelake.sources.jdbc import scan_jdbc, scan_jdbc_partitioned
from tidelake.tables.store import TableStore

# The eight curation measures, in the order they form the feature vector (unscaled).
CURATION_FEATURES = (
    "new_cases",
    "new_deaths",
    "new_vaccinations",
    "people_fully_vaccinated",
    "people_vaccinated",
    "total_cases",
    "total_deaths",
    "total_vaccinations",
)

# Size ties between the two clusters go to the one with the smaller mean total_cases.
CURATION_TIE_FEATURES = ("total_cases",) + tuple(f for f in CURATION_FEATURES if f != "total_cases")


def ingest_file(
    spark: SparkSession,
    store: TableStore,
    uri: str,
    fmt: str,
    output: str,
    schema: StructType | str | None = None,
    info: dict | None = None,
    options: Mapping[str, object] | None = None,
) -> int:
    """Fully refreshes ``output`` from a file in a format named at run time; returns the version.

    ``options`` go to the reader, such as ``multiLine`` for CSV fields that hold line breaks.
    """
    return store.replace(output, scan_file(spark, uri, fmt, schema, **(options or {})), info)


def ingest_csv_layouts(
    spark: SparkSession,
    store: TableStore,
    folder: str,
    output: str,
    schema: StructType,
    renamed: Mapping[str, str] | None = None,
    info: dict | None = None,
) -> int:
    """Fully refreshes ``output`` from CSV files whose columns changed over time.

    Every file is read by its own header, line breaks in quoted fields included; columns
    that it lacks are null. ``renamed`` maps former column names to those of ``schema``.
    """
    return store.replace(output, scan_csv_layouts(spark, folder, schema, renamed, multiLine=True), info)


def ingest_json_permissive(
    spark: SparkSession,
    store: TableStore,
    uri: str,
    output: str,
    corrupt_column: str = "corrupt_record",
    rejected: str | None = None,
) -> tuple[dict[str, int], DataFrame]:
    """Refreshes ``output`` from the well-formed lines of a line-JSON file and stores the
    malformed lines' text in ``rejected`` (default ``<output>_rejected``).

    The file is parsed once into a stored table of all lines; both outputs and the
    returned frame (every line: good lines with a null ``corrupt_column``, malformed
    lines with nulls and their exact text there) read that table, never the raw file.
    """
    rejected = rejected or f"{output}_rejected"
    lines_table = f"{output}_lines"
    store.replace(lines_table, scan_json_permissive(spark, uri, corrupt_column))
    lines = store.read(lines_table)
    bad = F.col(corrupt_column).isNotNull()
    versions = {
        output: store.replace(output, lines.where(~bad).drop(corrupt_column)),
        rejected: store.replace(rejected, lines.where(bad).select(corrupt_column)),
    }
    return versions, lines


def ingest_jdbc(
    spark: SparkSession,
    store: TableStore,
    url: str,
    table: str,
    connection: Mapping[str, str],
    output: str,
    id_column: str | None = None,
    partitions: int | None = None,
    info: dict | None = None,
) -> int:
    """Fully refreshes ``output`` from a whole database table (in ``partitions`` id ranges when given)."""
    if id_column and partitions:
        df = scan_jdbc_partitioned(spark, url, table, connection, id_column, partitions)
    else:
        df = scan_jdbc(spark, url, table, connection)
    return store.replace(output, df, info)


def denormalize_tables(
    store: TableStore,
    dimension: str,
    fact_a: str,
    fact_b: str,
    dim_keys: Sequence[str],
    fact_keys: Sequence[str],
    output: str,
    versions: Mapping[str, int] | None = None,
    info: dict | None = None,
) -> int:
    """Joins three stored tables into the wide table ``output``; returns its new version.

    ``versions`` pins the input versions (default: the latest of each).
    """
    v = dict(versions or {})
    wide = denormalize(
        store.read(dimension, v.get(dimension)),
        store.read(fact_a, v.get(fact_a)),
        store.read(fact_b, v.get(fact_b)),
        dim_keys,
        fact_keys,
    )
    return store.replace(output, wide, info)


@dataclass(frozen=True)
class Curation:
    clusters: Clusters
    versions: dict[str, int]


def score(df: DataFrame, features: Sequence[str], k: int, seed: int, max_iter: int, tie_features) -> tuple:
    """(filled rows with cluster_rank and split, clusters) for one table."""
    filled = fill_numeric_nulls(df)
    clusters = fit_clusters(filled, features, k=k, seed=seed, max_iter=max_iter, tie_features=tie_features)
    return split_by_rank(clusters.assign(filled)), clusters


def curate_table(
    store: TableStore,
    source: str,
    curated: str,
    anomalies: str,
    features: Sequence[str] = CURATION_FEATURES,
    k: int = 2,
    seed: int = 1,
    max_iter: int = 200,
    tie_features: Sequence[str] | None = CURATION_TIE_FEATURES,
    version: int | None = None,
    info: dict | None = None,
    resume: bool = False,
) -> Curation:
    """Fills numeric nulls, clusters on ``features`` and stores the largest cluster as ``curated``
    and all others as ``anomalies``; both keep exactly the input columns.

    Both outputs come from one scan and one partitioned write of the scored rows. With
    ``resume``, an output already stored with the labels ``info`` is kept.
    """
    filled = fill_numeric_nulls(store.read(source, version))
    clusters = fit_clusters(filled, features, k=k, seed=seed, max_iter=max_iter, tie_features=tie_features)
    split = "split"
    while split in filled.columns:
        split += "_"
    out = filled.withColumn(split, F.when(clusters.rank_column() == 0, CURATED).otherwise(ANOMALY))
    versions = store.replace_split(out, split, {CURATED: curated, ANOMALY: anomalies}, info, resume)
    return Curation(clusters, versions)


def merge_batch(
    store: TableStore,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    order_col: str,
    partition: Column,
    info: dict | None = None,
    touched: Sequence[str] | None = None,
    tie_break: Sequence[Column | str] = (),
) -> int:
    """Merges ``batch`` into table ``name`` (newer ``order_col`` wins, the batch wins ties) and
    commits a new version that rewrites only the partitions the batch touches.

    ``partition`` must be a function of ``keys`` (for example the month of a date key),
    so each key lives in one partition; untouched partitions are shared, not copied.
    ``touched`` lists the batch's partition values when the caller already knows them.
    """
    if touched is None:
        touched = [r[0] for r in batch.select(partition.cast("string")).distinct().collect()]
    current = store.read_partitions(name, touched, batch.schema)
    merged = merge_latest(current, batch, list(keys), order_col, tie_break)
    return store.replace_partitions(name, merged, partition, info)


def export_documents(
    store: TableStore,
    source: str,
    target: str,
    database: str,
    collection: str,
    fmt: str = "json",
    options: Mapping[str, str] | None = None,
    version: int | None = None,
    keys: Sequence[str] = (),
) -> None:
    """Every row of a stored table version becomes one document of ``database.collection``.

    Without ``keys`` the documents are appended. With them, a document replaces the one of
    the same key, so the export can be repeated.
    """
    docs = store.read(source, version)
    if keys:
        replace_documents(docs, target, database, collection, keys, fmt, options)
    else:
        sink_documents(docs, target, database, collection, fmt, options)


def filled_with_split(store: TableStore, curated: str, anomalies: str, versions: Mapping[str, int]) -> DataFrame:
    """The two curation outputs read back as one table with a ``split`` column."""
    return (
        store.read(curated, versions[curated])
        .withColumn("split", F.lit(CURATED))
        .unionByName(store.read(anomalies, versions[anomalies]).withColumn("split", F.lit(ANOMALY)))
    )
