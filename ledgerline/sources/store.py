"""Stored tables that change only by whole new versions.

Parquet has no UPDATE or MERGE, and overwriting a folder that the same plan
reads deletes the input mid-job. A ``VersionedTable`` therefore writes every
change into a fresh version folder; Spark's commit marker (``_SUCCESS``),
written last, is what makes the version current. A failed or refused write
leaves the previous version untouched, and readers always see a complete
version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v"
COMMIT_MARKER = "_SUCCESS"
# In the folder of a version that only adds rows to the one before.
ADDS_MARKER = "_ADDS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def files_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and time of the last change of a file or folder: differs after files were added, removed or replaced."""
    fs, jpath = _fs(spark, path)
    held = fs.getContentSummary(jpath)
    return held.getLength(), held.getFileCount(), fs.getFileStatus(jpath).getModificationTime()


class VersionedTable:
    """A table stored as numbered version folders below ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._made: list[str] = []

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[1:].isdigit():
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)):
                    found.append(int(name[1:]))
        return sorted(found)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version:06d}"

    def read(self, version: int | None = None) -> DataFrame:
        """The current (or a given) version; an empty frame if never written."""
        v = self.current_version() if version is None else version
        if v is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.path}")
            return self.spark.createDataFrame([], self.schema)
        folders = [self._folder(v)]
        earlier = [old for old in self.versions() if old < v]
        while _exists(self.spark, f"{folders[-1]}/{ADDS_MARKER}"):
            folders.append(self._folder(earlier.pop()))
        return self.spark.read.parquet(*folders)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Commit ``df`` as the next version and return its number.

        With a declared schema the frame is first conformed to it (column
        order, names and types), so every version has the declared shape.
        """
        v = self._next()
        writer = self._conformed(df).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._folder(v))
        self._made.append(self._folder(v))
        return v

    def append(self, df: DataFrame) -> int:
        """Commit a version that has the rows of the current one and those of ``df``; only the latter are written."""
        if not self.exists():
            return self.write(df)
        v = self._next()
        fs, marker = _fs(self.spark, f"{self._folder(v)}/{ADDS_MARKER}")
        fs.create(marker).close()  # before the commit marker, so no reader takes the new rows for the whole table
        self._made.append(self._folder(v))
        self._conformed(df).write.mode("append").parquet(self._folder(v))
        return v

    def _next(self) -> int:
        v = (self.current_version() or 0) + 1
        while _exists(self.spark, self._folder(v)):
            v += 1  # an uncommitted leftover of a failed write is never reused
        return v

    def _conformed(self, df: DataFrame) -> DataFrame:
        if self.schema is not None:
            declared = self.schema
            if isinstance(declared, str):
                declared = self.spark.createDataFrame([], declared).schema
            missing = [f.name for f in declared.fields if f.name not in df.columns]
            if missing:
                raise ValueError(f"{self.path}: rows lack declared columns {missing}")
            df = df.to(declared)
        return df

    def truncate(self) -> int:
        """Commit an empty version that keeps the table's columns."""
        current = self.read()
        return self.write(current.limit(0))

    def drop_own(self) -> None:
        """Delete this table's folders, but only those written by this object."""
        for folder in self._made:
            fs, jpath = _fs(self.spark, folder)
            fs.delete(jpath, True)
        self._made.clear()
        fs, root = _fs(self.spark, self.path)
        if fs.exists(root) and len(fs.listStatus(root)) == 0:
            fs.delete(root, False)


def rebuild(spark: SparkSession, df: DataFrame, path: str, schema: StructType | str) -> DataFrame:
    """Replace a stored table's contents with ``df`` under a declared schema."""
    table = VersionedTable(spark, path, schema)
    table.write(df)
    return table.read()


class TableSet:
    """Tables that change together: each version is one folder with all of them, current once its marker is written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version:06d}"

    def current_version(self) -> int | None:
        """The last complete version, or None before the first."""
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return None
        names = [s.getPath().getName() for s in fs.listStatus(root)]
        found = [int(n[1:]) for n in names if n.startswith(VERSION_PREFIX) and n[1:].isdigit()]
        return max((v for v in found if _exists(self.spark, f"{self._folder(v)}/{COMMIT_MARKER}")), default=None)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        version = self.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(f"{self._folder(version)}/{name}")

    def has(self, name: str) -> bool:
        """Whether the current version holds this table."""
        version = self.current_version()
        return version is not None and _exists(self.spark, f"{self._folder(version)}/{name}")

    def write(self, tables: dict[str, DataFrame | Callable[[Callable[[str], DataFrame]], DataFrame]]) -> int:
        """Commit the tables as the next version; readers see all of them or none.

        A table may be a function of the tables written before it: it is given one that reads them by name.
        """
        version = (self.current_version() or 0) + 1
        while _exists(self.spark, self._folder(version)):
            version += 1  # an uncommitted leftover of a failed write is never reused
        for name, table in tables.items():
            if not isinstance(table, DataFrame):
                table = table(lambda written: self.read(written, version))
            table.write.mode("errorifexists").parquet(f"{self._folder(version)}/{name}")
        fs, marker = _fs(self.spark, f"{self._folder(version)}/{COMMIT_MARKER}")
        fs.create(marker).close()
        return version
