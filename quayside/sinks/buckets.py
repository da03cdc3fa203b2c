"""A keyed table in hash buckets, of which an update rewrites only those that hold changed keys.

Every update writes the new content of its buckets to a folder of its own,
``parts/<write>/bucket=<b>``. A version is a small file, ``v=<n>``, that names the folder of each
bucket. It is moved into place once everything it names is written, so a reader finds the
version before or the one after, never a mix, and older versions stay as they were.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.sinks.snapshots import _fs, exists, list_children

_VERSION = re.compile(r"^v=(\d+)$")


@dataclass
class BucketedTable:
    """Versions of a table whose rows lie in ``buckets`` by the hash of their ``keys``.

    The number of buckets is fixed by the first version. Choose it so that a bucket fits a few
    tasks; large buckets are written by several.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    buckets: int = 16
    _made: set[str] = field(default_factory=set, init=False, repr=False)

    # -- versions ----------------------------------------------------------------
    def versions(self) -> list[int]:
        return sorted(int(m.group(1)) for name in list_children(self.spark, self.root) if (m := _VERSION.match(name)))

    def next_version(self) -> int:
        return max(self.versions(), default=0) + 1

    def manifest(self, version: int) -> dict:
        """What a version holds: ``schema``, ``buckets``, ``parts`` (bucket to folder) and ``label``."""
        fs, path = _fs(self.spark, f"{self.root}/v={version}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, version: int, content: dict) -> None:
        name = f"{self.root}/v={version}"
        fs, draft = _fs(self.spark, f"{self.root}/drafts/{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(json.dumps(content).encode())
        stream.close()
        if exists(self.spark, name) or not fs.rename(draft, _fs(self.spark, name)[1]):
            raise RuntimeError(f"version {version} was written by another run meanwhile; run again")
        self._made.add(name)

    # -- reading -----------------------------------------------------------------
    def _rows(self, content: dict, buckets: Sequence[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(content["schema"])
        folders = [f"{self.root}/parts/{part}/bucket={b}" for b, part in content["parts"].items()
                   if buckets is None or int(b) in buckets]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, initial: DataFrame | None = None, version: int | None = None) -> DataFrame | None:
        """The newest version or the given one; ``initial`` while there is none."""
        version = version or max(self.versions(), default=None)
        return self._rows(self.manifest(version)) if version else initial

    @contextmanager
    def reading(self, version: int) -> Iterator[DataFrame]:
        """The rows of a version, which no :meth:`expire` removes before the block ends."""
        fs, sign = _fs(self.spark, f"{self.root}/readers/{version}-{uuid.uuid4().hex}")
        fs.create(sign).close()
        try:
            yield self.read(version=version)  # fails if the version has expired before the sign was up
        finally:
            fs.delete(sign, False)

    # -- writing -----------------------------------------------------------------
    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def _write(self, rows: DataFrame, buckets: int) -> tuple[str, list[int]]:
        part = uuid.uuid4().hex[:12]
        path = f"{self.root}/parts/{part}"
        rows.withColumn("bucket", self._bucket(buckets)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        self._made.add(path)
        return part, [int(name.split("=")[1]) for name in list_children(self.spark, path) if name.startswith("bucket=")]

    def commit(self, rows: DataFrame, version: int | None = None, label: str | None = None) -> int:
        """Write ``rows`` as a whole new version and return its number."""
        version, old = version or self.next_version(), self.versions()
        buckets = self.manifest(old[-1])["buckets"] if old else self.buckets
        part, written = self._write(rows, buckets)
        self._publish(version, {"buckets": buckets, "schema": rows.schema.jsonValue(), "label": label,
                                "parts": {str(b): part for b in written}})
        return version

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], initial: DataFrame,
               version: int | None = None, label: str | None = None) -> int:
        """Make the next version by ``merge(stored rows, changes)``, which keeps all keys apart.

        Only buckets with keys in ``changes`` are read and written. The first version merges ``initial``.
        """
        old = self.versions()
        if not old:
            return self.commit(merge(initial, changes), version, label)
        content = self.manifest(old[-1])
        changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = {r[0] for r in changes.select(self._bucket(content["buckets"])).distinct().collect()}
            parts = {b: part for b, part in content["parts"].items() if int(b) not in touched}
            merged = merge(self._rows(content, touched), changes)
            if touched:
                part, written = self._write(merged, content["buckets"])
                parts |= {str(b): part for b in written}
        finally:
            changes.unpersist()
        version = version or self.next_version()
        self._publish(version, content | {"parts": parts, "label": label, "schema": merged.schema.jsonValue()})
        return version

    def expire(self, keep: int) -> list[str]:
        """Remove all but the newest ``keep`` versions, except those being read, and what only they hold.

        Only files written through this object are removed. Those of earlier runs are returned, for
        the storage's own clean-up rules.
        """
        versions = self.versions()
        read = {int(name.split("-")[0]) for name in list_children(self.spark, f"{self.root}/readers") if not name.startswith(".")}
        gone = [v for v in versions[:-keep] if v not in read]

        def folders(of):
            return {f"{self.root}/parts/{part}/bucket={b}" for v in of for b, part in self.manifest(v)["parts"].items()}

        held = folders(v for v in versions if v not in gone)
        paths = {f"{self.root}/v={v}" for v in gone} | (folders(gone) - held)
        # A write none of whose buckets is held any more goes as a whole.
        writes = {path.rsplit("/", 1)[0] for path in paths} - {path.rsplit("/", 1)[0] for path in held} - {self.root}
        left = []
        for path in sorted(paths | writes, reverse=True):
            if path in self._made or path.rsplit("/", 1)[0] in self._made:
                fs, target = _fs(self.spark, path)
                fs.delete(target, True)
            else:
                left.append(path)
        return left
