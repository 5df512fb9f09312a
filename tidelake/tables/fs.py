"""Listing, renaming and small-file access through Hadoop's FileSystem.

Table roots may be HDFS, S3 or local URIs, so the library never touches them
with ``os``; it asks the FileSystem that Spark itself uses for the path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFS:
    """Thin access to the FileSystem behind one root URI."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._IOUtils = jvm.org.apache.commons.io.IOUtils
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path``; empty when it does not exist."""
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def list_files(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isFile()]

    def files_below(self, path: str) -> list[str]:
        """Paths of all files in ``path`` and its sub-folders, without hidden ones, in order."""
        found, files = [], self._fs.listFiles(self._Path(path), True)
        while files.hasNext():
            file = files.next().getPath()
            if not str(file.getName()).startswith(("_", ".")):
                found.append(str(file))
        return sorted(found)

    def first_line(self, path: str) -> str:
        """The first line of a text file in UTF-8; empty for an empty file."""
        jvm = self._jvm
        stream = self._fs.open(self._Path(path))
        try:
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
            return "" if line is None else str(line).removeprefix("\ufeff")
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> bool:
        """Atomic on HDFS and local file systems; False when ``dst`` already exists."""
        dst_path = self._Path(dst)
        if self._fs.exists(dst_path):
            return False
        parent = dst_path.getParent()
        if parent is not None:
            self._fs.mkdirs(parent)
        return bool(self._fs.rename(self._Path(src), dst_path))

    def delete(self, path: str) -> None:
        """Removes a folder this process created itself (staging output)."""
        self._fs.delete(self._Path(path), True)

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        p = self._Path(path)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            return str(self._IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
