"""Snapshot tables, exception folders and the load ledger on shared storage.

A keyed table is a series of complete snapshots ``<root>/v=<n>``. A snapshot is
visible only once Spark's committer has written its ``_SUCCESS`` marker, so
readers never see a half-written table. Versions are never overwritten: a
crashed attempt's folder stays, and the next write takes the next number.

File listing goes through Hadoop's FileSystem API, so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


@dataclass
class SnapshotTable:
    """A keyed table stored as complete, numbered snapshots under ``root``."""

    spark: SparkSession
    root: str

    def _versions(self) -> list[int]:
        return sorted(int(m.group(1)) for name in list_children(self.spark, self.root)
                      if (m := _VERSION.match(name)))

    def committed_versions(self) -> list[int]:
        return [v for v in self._versions() if exists(self.spark, f"{self.path(v)}/_SUCCESS")]

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def latest_path(self) -> str | None:
        done = self.committed_versions()
        return self.path(done[-1]) if done else None

    def read(self, initial: DataFrame | None = None) -> DataFrame | None:
        """The latest committed snapshot, else ``initial``."""
        latest = self.latest_path()
        return self.spark.read.parquet(latest) if latest else initial

    def next_version(self) -> int:
        return max(self._versions(), default=0) + 1

    def commit(self, df: DataFrame, version: int | None = None) -> str:
        """Write ``df`` as the next snapshot, or as ``version``, and return its path."""
        path = self.path(version or self.next_version())
        df.write.mode("errorifexists").parquet(path)
        return path


@dataclass
class AttemptLog:
    """An append-only log with one committed folder per key (a run or micro-batch).

    Each write goes to a fresh ``<key>/attempt=<id>`` folder; readers take only
    attempts with a ``_SUCCESS`` marker, the first per key. Writing a key that
    already has a committed attempt does nothing, so retries are harmless.
    """

    spark: SparkSession
    root: str
    prefix: str = "batch"

    def _key_folder(self, key) -> str:
        return f"{self.root}/{self.prefix}={key}"

    def committed_attempt(self, key) -> str | None:
        folder = self._key_folder(key)
        for attempt in sorted(list_children(self.spark, folder)):
            path = f"{folder}/{attempt}"
            if exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def keys(self) -> list[str]:
        """Every key with a folder, committed or not."""
        return [name.split("=", 1)[1] for name in sorted(list_children(self.spark, self.root))
                if name.startswith(self.prefix + "=")]

    def committed(self, since: int | None = None) -> list[str]:
        """The first committed attempt of each key; only of keys from ``since`` on, if given."""
        fs, pattern = _fs(self.spark, f"{self.root}/{self.prefix}=*/attempt=*/_SUCCESS")
        found = {}
        for path in sorted(str(s.getPath().getParent().toString()) for s in fs.globStatus(pattern) or []):
            found.setdefault(path.rsplit("/", 2)[1].split("=", 1)[1], path)
        return [path for key, path in found.items() if since is None or int(key) >= since]

    def write(self, key, df: DataFrame, fmt: str = "parquet", partition_by=(), options=None) -> str:
        done = self.committed_attempt(key)
        if done:
            return done
        path = f"{self._key_folder(key)}/attempt={uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if options:
            writer = writer.options(**options)
        writer.save(path)
        return path

    def adopt(self, key, folders: Sequence[str]) -> str | None:
        """Make the files of ``folders``, which the caller wrote in the log's format, the key's attempt.

        They are moved, so this starts no job. Returns None if there are none.
        """
        done = self.committed_attempt(key)
        if done:
            return done
        files = [f"{folder}/{name}" for folder in folders for name in list_children(self.spark, folder)
                 if not name.startswith((".", "_"))]
        if not files:
            return None
        path = f"{self._key_folder(key)}/attempt={uuid.uuid4().hex[:12]}"
        fs, target = _fs(self.spark, path)
        fs.mkdirs(target)
        for number, file in enumerate(files):  # files of two folders may have one name
            if not fs.rename(_fs(self.spark, file)[1], _fs(self.spark, f"{path}/{number}-{file.rsplit('/', 1)[1]}")[1]):
                raise RuntimeError(f"could not move {file}")
        fs.create(_fs(self.spark, f"{path}/_SUCCESS")[1]).close()
        return path

    def read(self, schema: str | StructType | None = None, since: int | None = None) -> DataFrame | None:
        paths = self.committed(since)
        if not paths:
            return self.spark.createDataFrame([], schema) if schema else None
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(*paths)


LEDGER_COLUMNS = ["run_id", "file_id", "path", "size_bytes", "modified_at", "loaded_at", "status"]


@dataclass
class LedgerStore:
    """Ledger rows appended by this library's runs, one committed folder per run."""

    spark: SparkSession
    root: str

    @property
    def log(self) -> AttemptLog:
        return AttemptLog(self.spark, self.root, "run")

    def appended(self) -> DataFrame | None:
        return self.log.read()

    def read(self, base: DataFrame) -> DataFrame:
        """``base`` plus every row appended so far, in the ledger's columns."""
        extra = self.appended()
        if extra is None:
            return base.select(*LEDGER_COLUMNS)
        return base.select(*LEDGER_COLUMNS).unionByName(extra.select(*LEDGER_COLUMNS))

    def append(self, rows: DataFrame, run_id: int) -> None:
        self.log.write(run_id, rows)


EXCEPTION_CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                         "ignoreTrailingWhiteSpace": "false"}


def write_exceptions(rows: DataFrame, log: AttemptLog, key, fmt: str = "parquet",
                     partition_by: tuple[str, ...] = ("file_id",)) -> str:
    """Write rejected rows once per ``key``, grouped in one folder per source file.

    Rows of a file are brought together first, and a file with very many is split again.
    """
    options = EXCEPTION_CSV_OPTIONS if fmt == "csv" else None
    return log.write(key, rows.hint("rebalance", *partition_by), fmt, partition_by, options)
