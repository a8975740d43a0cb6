"""Versioned tables: replace a table's contents without deleting anything.

A versioned table is a folder holding one sub-folder per committed version
plus a small ``commits`` log with one file per commit, named by version.  A
writer first writes a new version folder and only then its commit file, so
readers never see a half-written version and a crash leaves the previous
version current.  "Overwriting" means committing a newer version; nothing is
ever removed, which keeps reruns, retries and restarted streams safe.

A commit file is created only where none exists, so of two writers that aim at
one version the second gets :class:`VersionTaken`.  Files are reached through
Spark's readers and Hadoop's file systems, so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of a partitioned table that a task writes side by side; with more of them it sorts its rows.
MOST_OPEN_FILES = 16

_LOG_SCHEMA = "version long, folder string, committed_at string, note string"


class VersionTaken(RuntimeError):
    """Raised when another writer has committed the same version first."""


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file at ``path``; raises ``FileExistsError`` if there is one already."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        stream = files.create(target, False)
    except Py4JJavaError as error:
        if files.exists(target):
            raise FileExistsError(path) from error
        raise
    stream.write(bytearray(text, "utf-8"))
    stream.close()


@contextlib.contextmanager
def _open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let tasks write up to ``most`` parts of a table at once, so that they need not sort their rows by part."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(most, int(before))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


class VersionedTable:
    """A table whose current contents are the latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log_path = f"{self.path}/commits"

    def commits(self) -> list[dict]:
        """All commits, oldest first (one small row each)."""
        try:
            rows = self.spark.read.schema(_LOG_SCHEMA).json(f"{self._log_path}/v*.json").collect()
        except AnalysisException:  # no commit yet
            return []
        # A file that is still being written has no row or an incomplete one.
        return sorted((r.asDict() for r in rows if r["folder"]), key=lambda r: r["version"])

    def latest(self, before: int | None = None) -> dict | None:
        """The newest commit, or the newest one with ``version < before``."""
        rows = [r for r in self.commits() if before is None or r["version"] < before]
        return rows[-1] if rows else None

    def has_version(self, version: int) -> bool:
        """Whether ``version`` is committed; a name lookup, so it stays cheap as the log grows."""
        try:
            return not self.spark.read.schema(_LOG_SCHEMA).json(self._entry(version)).isEmpty()
        except AnalysisException:
            return False

    def _entry(self, version: int) -> str:
        return f"{self._log_path}/v{version:012d}.json"

    def read(self, commit: dict | None = None) -> DataFrame | None:
        commit = commit or self.latest()
        if commit is None:
            return None
        return self.spark.read.parquet(f"{self.path}/{commit['folder']}")

    def exists(self) -> bool:
        return self.latest() is not None

    def next_version(self) -> int:
        last = self.latest()
        return 0 if last is None else last["version"] + 1

    def new_folder(self, version: int) -> str:
        """A fresh folder name for a version about to be written."""
        return f"v{version:012d}-{uuid.uuid4().hex[:8]}"

    def folder_path(self, folder: str) -> str:
        return f"{self.path}/{folder}"

    def record(self, version: int, folder: str, note: str | None = None) -> None:
        """Make ``folder`` the contents of ``version``, unless another writer has committed that version."""
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        row = {"version": version, "folder": folder, "committed_at": now, "note": note}
        try:
            create_file(self.spark, self._entry(version), json.dumps(row) + "\n")
        except FileExistsError as error:
            raise VersionTaken(f"version {version} of {self.path} is already committed") from error

    def record_next(self, folder: str, note: str | None = None) -> None:
        """Make ``folder`` the newest version, after those that others commit meanwhile."""
        version = self.next_version()
        while True:
            try:
                return self.record(version, folder, note)
            except VersionTaken:
                version += 1

    def commit(
        self,
        df: DataFrame,
        version: int | None = None,
        *,
        partition_by: list[str] | None = None,
        note: str | None = None,
    ) -> str:
        """Write ``df`` as a new version and make it current; returns its folder.

        With a ``version``, that one and no other: a result that was derived from
        the version before it must not replace one it has not seen.
        """
        folder = self.new_folder(self.next_version() if version is None else version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with _open_files(self.spark, MOST_OPEN_FILES):
            writer.parquet(self.folder_path(folder))
        if version is None:
            self.record_next(folder, note)
        else:
            self.record(version, folder, note)
        return folder
