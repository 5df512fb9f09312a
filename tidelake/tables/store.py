"""Versioned Parquet tables: every version is an immutable snapshot of the table.

Layout under a root URI::

    <root>/<name>/v<n>/            version n, counted from 0 (Parquet files + _SUCCESS)
    <root>/<name>/v<n>/_commit.json  what wrote it (optional labels such as a batch id)
    <root>/<name>/_staging/<id>/   a write in progress

A write goes to a fresh staging folder and is renamed to the next version only
when Spark reports success, so a failed or interrupted write is never visible and
uses up no version number. Old versions stay readable (time travel). One writer
per table is assumed; a concurrent commit of the same number fails loudly.

An append writes only the new rows: its version folder lists, in ``_commit.json``,
the data folders of the previous version it keeps (``inherits``). A partitioned
write replaces only the partitions its rows fall in and lists, per partition
value, the folder that holds it (``partitions``), sharing the untouched ones.
Folders are never modified after their commit, so sharing them keeps every
version immutable. It is not a transaction log: no deletes, compaction or
concurrent writers.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake.tables.fs import HadoopFS

_VERSION_DIR = re.compile(r"^v(\d+)$")
_PART = "_part"
_SCHEMA_ONLY = "_schema"


def partition_name(value: str | None) -> str:
    """A partition value as a folder-safe name: its UTF-8 bytes in hexadecimal, or ``null``."""
    return "null" if value is None else "x" + value.encode().hex().upper()


def _partition_name_column(value: Column) -> Column:
    text = value.cast("string")
    return F.when(text.isNull(), "null").otherwise(F.concat(F.lit("x"), F.hex(F.encode(text, "UTF-8"))))


class TableExistsError(RuntimeError):
    """A create found the table already there."""


class SchemaMismatchError(ValueError):
    """A schema-keeping overwrite got columns or types the table does not have."""


class VersionNotFoundError(KeyError):
    """A read asked for a version that was never committed."""


class TableStore:
    """Named, versioned tables under one root folder, as Parquet or in another format of Spark's.

    ``compression`` is the codec of the files written, by default that of the format."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", compression: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._write_options = {"compression": compression} if compression else {}
        self._fs = HadoopFS(spark, self.root)

    # ---- layout -------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/v{version}"

    # ---- metadata -------------------------------------------------------
    def versions(self, name: str) -> list[int]:
        """Committed version numbers, ascending."""
        found = []
        for d in self._fs.list_dirs(self.table_path(name)):
            m = _VERSION_DIR.match(d)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def latest_version(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    def commit_info(self, name: str, version: int | None = None) -> dict:
        """Labels stored with a version (empty when none were given)."""
        version = self._resolve(name, version)
        text = self._fs.read_text(f"{self.version_path(name, version)}/_commit.json")
        return json.loads(text) if text else {}

    def latest_label(self, name: str, label: str, **others):
        """``label`` of the newest version that has it and the ``others`` given; None without one."""
        for version in reversed(self.versions(name)):
            info = self.commit_info(name, version)
            if label in info and all(info.get(k) == v for k, v in others.items()):
                return info[label]
        return None

    def labels(self, name: str, label: str) -> list:
        """``label`` of every version that has it."""
        infos = (self.commit_info(name, version) for version in self.versions(name))
        return [info[label] for info in infos if label in info]

    def version_with(self, name: str, info: dict) -> int | None:
        """The newest version stored with all labels in ``info``; None without one."""
        for version in reversed(self.versions(name)):
            stored = self.commit_info(name, version)
            if all(label in stored and stored[label] == value for label, value in info.items()):
                return version
        return None

    # ---- reads ----------------------------------------------------------
    def _resolve(self, name: str, version: int | None) -> int:
        committed = self.versions(name)
        if not committed:
            raise VersionNotFoundError(f"table {name!r} has no versions under {self.root}")
        if version is None:
            return committed[-1]
        if version not in committed:
            raise VersionNotFoundError(f"table {name!r} has no version {version}; versions: {committed}")
        return version

    def data_paths(self, name: str, version: int | None = None) -> list[str]:
        """The folders holding a version's rows: inherited ones first, then its own."""
        version = self._resolve(name, version)
        info = self.commit_info(name, version)
        if "partitions" in info:
            parts = [f"{self.table_path(name)}/{p}" for _, p in sorted(info["partitions"].items())]
            return parts or [f"{self.version_path(name, version)}/{_SCHEMA_ONLY}"]
        inherited = info.get("inherits", [])
        own = self.version_path(name, version)
        return [f"{self.table_path(name)}/{p}" for p in inherited] + [own]

    def partition_paths(self, name: str, values, version: int | None = None) -> list[str]:
        """Folders of the given partition values in a partitioned version (missing values are skipped)."""
        info = self.commit_info(name, version)
        parts = info.get("partitions", {})
        return [f"{self.table_path(name)}/{parts[p]}" for p in sorted(map(partition_name, values)) if p in parts]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (the latest when None)."""
        version = self._resolve(name, version)
        return self._read_paths(self.data_paths(name, version))

    def _read_paths(self, paths: list[str]) -> DataFrame:
        first = self.spark.read.format(self.fmt).load(paths[-1])
        if len(paths) == 1:
            return first
        return self.spark.read.format(self.fmt).schema(first.schema).load(paths)

    def read_partitions(self, name: str, values, schema: StructType, version: int | None = None) -> DataFrame:
        """Rows of the given partition values only (an empty frame of ``schema`` when none exist)."""
        paths = self.partition_paths(name, values, version) if self.exists(name) else []
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).schema(schema).load(paths)

    def schema(self, name: str, version: int | None = None) -> StructType:
        return self.read(name, version).schema

    def list_versions(self, name: str) -> DataFrame:
        """One row per readable version: version, n_rows, schema_ddl.

        Counts come from Parquet footers; no data pages are read.
        """
        committed = self.versions(name)
        if not committed:
            raise VersionNotFoundError(f"table {name!r} has no versions under {self.root}")
        parts = []
        for v in committed:
            df = self.read(name, v)
            ddl = df.schema.toDDL()
            parts.append(
                df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                    F.lit(v).cast("int").alias("version"), "n_rows", F.lit(ddl).alias("schema_ddl")
                )
            )
        return reduce(DataFrame.unionByName, parts)

    # ---- writes ---------------------------------------------------------
    def _commit(self, name: str, df: DataFrame, info: dict | None, expect_new: bool = False) -> int:
        staging = f"{self.table_path(name)}/_staging/{uuid.uuid4().hex}"
        try:
            df.write.mode("errorifexists").format(self.fmt).options(**self._write_options).save(staging)
        except Exception:
            if self._fs.exists(staging):
                self._fs.delete(staging)
            raise
        if info:
            self._fs.write_text(f"{staging}/_commit.json", json.dumps(info, sort_keys=True))
        latest = self.latest_version(name)
        if expect_new and latest is not None:
            self._fs.delete(staging)
            raise TableExistsError(f"table {name!r} already exists")
        version = 0 if latest is None else latest + 1
        if not self._fs.rename(staging, self.version_path(name, version)):
            self._fs.delete(staging)
            raise RuntimeError(f"table {name!r}: version {version} was committed by another writer")
        return version

    def create(self, name: str, df: DataFrame, info: dict | None = None) -> int:
        """Writes version 0; fails when the table already exists and leaves it unchanged."""
        if self.exists(name):
            raise TableExistsError(f"table {name!r} already exists")
        return self._commit(name, df, info, expect_new=True)

    def replace(self, name: str, df: DataFrame, info: dict | None = None) -> int:
        """Writes a new version with the rows and schema of ``df`` (creates a missing table)."""
        return self._commit(name, df, info)

    def replace_split(
        self, df: DataFrame, column: str, tables: dict[str, str], info: dict | None = None, resume: bool = False
    ) -> dict[str, int]:
        """Writes ``df`` once, partitioned by ``column``, and commits each value's rows as a new
        version of its table (``tables`` maps value -> table name) without ``column``.
        A row whose value has no table is an error, and nothing is committed.

        One scan and one write serve every output table. Values with no rows get an
        empty version with the same columns. Each table's commit is atomic; the set of
        commits is not. With ``resume``, a table that already has a version with the labels
        ``info`` keeps that one, so a write that stopped between two commits can be repeated.
        """
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        try:
            named = df.withColumn(_PART, _partition_name_column(F.col(f"`{column}`"))).drop(column)
            named.write.mode("errorifexists").partitionBy(_PART).format(self.fmt).options(**self._write_options).save(staging)
        except Exception:
            if self._fs.exists(staging):
                self._fs.delete(staging)
            raise
        folders = {f"{_PART}={partition_name(str(value))}": name for value, name in tables.items()}
        lost = [d for d in self._fs.list_dirs(staging) if d.startswith(f"{_PART}=") and d not in folders]
        if lost:
            self._fs.delete(staging)
            raise ValueError(f"rows whose {column!r} has no table; tables are given for {list(tables)}")
        versions = {}
        for folder, name in folders.items():
            committed = self.version_with(name, info) if resume and info else None
            if committed is not None:
                versions[name] = committed
                continue
            part = f"{staging}/{folder}"
            if not self._fs.exists(part):
                df.drop(column).limit(0).write.format(self.fmt).save(part)
            if info:
                self._fs.write_text(f"{part}/_commit.json", json.dumps(info, sort_keys=True))
            latest = self.latest_version(name)
            version = 0 if latest is None else latest + 1
            if not self._fs.rename(part, self.version_path(name, version)):
                raise RuntimeError(f"table {name!r}: version {version} was committed by another writer")
            versions[name] = version
        self._fs.delete(staging)
        return versions

    def append(self, name: str, df: DataFrame, info: dict | None = None) -> int:
        """Writes a new version holding the previous rows plus ``df`` (same columns, by name).

        Only the new rows are written; earlier data folders are shared, not copied.
        """
        latest = self.latest_version(name)
        if latest is None:
            return self._commit(name, df, info)
        prefix = len(self.table_path(name)) + 1
        inherits = [p[prefix:] for p in self.data_paths(name, latest)]
        return self._commit(name, conform(df, self.schema(name)), {**(info or {}), "inherits": inherits})

    def replace_partitions(
        self, name: str, df: DataFrame, partition: Column, info: dict | None = None, whole: Sequence[str | None] = ()
    ) -> int:
        """A new version in which every partition value of ``partition`` present in ``df``
        holds exactly ``df``'s rows for it, and every other partition is shared unchanged
        from the previous version (which must itself be partitioned, or absent).

        Only the touched partitions are written, so a keyed merge into a large table
        costs the size of the partitions it touches, not of the table. Values in ``whole``
        are replaced even without rows, which removes their partition.
        """
        latest = self.latest_version(name)
        previous = {} if latest is None else self.commit_info(name, latest).get("partitions")
        if previous is None:
            raise ValueError(f"table {name!r} is not partitioned; write it with replace_partitions first")
        staging = f"{self.table_path(name)}/_staging/{uuid.uuid4().hex}"
        try:
            # Rebalance: AQE packs small partitions into few files and splits large ones.
            parted = df.withColumn(_PART, _partition_name_column(partition)).hint("rebalance", _PART)
            parted.write.mode("errorifexists").partitionBy(_PART).format(self.fmt).options(**self._write_options).save(staging)
        except Exception:
            if self._fs.exists(staging):
                self._fs.delete(staging)
            raise
        version = 0 if latest is None else latest + 1
        prefix = f"{_PART}="
        written = {d[len(prefix):]: f"v{version}/{d}" for d in self._fs.list_dirs(staging) if d.startswith(prefix)}
        if not written and not previous:
            df.limit(0).write.format(self.fmt).save(f"{staging}/{_SCHEMA_ONLY}")
        gone = set(map(partition_name, whole))
        kept = {value: folder for value, folder in previous.items() if value not in gone}
        if not written and not kept and previous:
            df.limit(0).write.format(self.fmt).save(f"{staging}/{_SCHEMA_ONLY}")
        meta = {**(info or {}), "partitions": {**kept, **written}}
        self._fs.write_text(f"{staging}/_commit.json", json.dumps(meta, sort_keys=True))
        if not self._fs.rename(staging, self.version_path(name, version)):
            self._fs.delete(staging)
            raise RuntimeError(f"table {name!r}: version {version} was committed by another writer")
        return version

    def overwrite(self, name: str, df: DataFrame, info: dict | None = None) -> int:
        """Writes a new version keeping the stored schema.

        Columns match by name and come out in the stored order; a stored column the
        rows lack becomes null. A column the table lacks or a changed type is
        rejected before anything is written. A missing table is created.
        """
        if not self.exists(name):
            return self._commit(name, df, info)
        return self._commit(name, conform(df, self.schema(name)), info)


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """``df`` rearranged to ``target``'s columns; extra columns or changed types raise."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in target.fields}
    extra = [c for c in have if c not in want]
    if extra:
        raise SchemaMismatchError(f"columns not in the table: {extra}")
    changed = [c for c in have if have[c].simpleString() != want[c].simpleString()]
    if changed:
        detail = ", ".join(f"{c}: {want[c].simpleString()} -> {have[c].simpleString()}" for c in changed)
        raise SchemaMismatchError(f"column types differ from the table: {detail}")
    return df.select(
        *[F.col(f"`{f.name}`") if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]
    )
