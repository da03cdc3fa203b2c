"""Batch load jobs: pending deliveries into a keyed snapshot table.

A run is: list pending files → scan → rename → refuse bad files → check rows →
write rejected rows → collapse by key (last write wins) → upsert → write the
new table as a complete snapshot → append ledger rows. The ledger is written
last, and every earlier write is safe to repeat: reapplying a file gives the
same winners, so a run that crashed before recording its files can simply be
run again (:meth:`KeyedLoad.unrecorded_files` finds such files).

Writes go under ``work_dir``: ``table`` the versions of the table, of which a run
rewrites only the buckets with changed keys, ``applied/v=<n>`` the files each version applied, ``exceptions/run=<id>`` and ``ledger/run=<id>``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.merge import latest_per_key, latest_supplied_per_key, upsert
from quayside.plans.feeds import (CUSTOMERS_CSV, CUSTOMERS_XLSX, CUSTOMERS_XML, KEY_REASON,
                                  ORDERS_CSV, SCHEMA_REASON, PreparedFeed, feed_config,
                                  prepare_csv, prepare_xlsx, prepare_xml, with_reasons)
from quayside.sinks.buckets import BucketedTable
from quayside.sinks.snapshots import AttemptLog, LedgerStore, SnapshotTable, write_exceptions
from quayside.sources.config import TargetSchema
from quayside.sources.listing import IDENTITY, pending_files, select_files
from quayside.sources.tables import LandingZone

_PREPARE = {"csv": partial(prepare_csv, ahead=True), "xml": prepare_xml, "xlsx": prepare_xlsx}
_STORE = {"customer": "customer_store", "orders": "order_store"}

LEDGER_HISTORY_COLUMNS = ["run_id", "loaded_at", "file_id", "path", "size_bytes", "modified_at",
                          "rows_read", "rows_rejected", "status"]


def next_run_id(ledger: DataFrame, *logs: AttemptLog) -> int:
    """One more than the greatest run id in the ledger or among the logs' folders.

    A run that crashed, or had nothing to load, left no ledger row but may have
    written a log, which must not be taken for the next run's.
    """
    top = ledger.agg(F.max("run_id")).first()[0]
    return max([int(top or 0), *(int(key) for log in logs for key in log.keys())]) + 1


@dataclass
class KeyedLoad:
    """One load of deliveries into a keyed target table.

    ``feeds`` are feed tuples from :mod:`quayside.plans.feeds`, all for the
    same target. ``per_column`` merges each column from the newest row that
    supplied it; otherwise the newest row per key wins and replaces the columns
    its file supplied. ``use_ledger`` selects only pending files; otherwise all
    non-empty files count. ``check_rules`` False applies only file refusal and
    the key check. ``buckets`` divide a new table; a run rewrites those with changed keys.
    Runs that share a ``table`` object may also expire its versions.
    """

    zone: LandingZone
    work_dir: str
    feeds: Sequence[tuple[str, str, str, str]]
    use_ledger: bool = True
    per_column: bool = False
    check_rules: bool = True
    empty_store: bool = False
    buckets: int = 16
    run_id: int | None = None
    loaded_at: dt.datetime | None = None
    exception_format: str = "parquet"
    table: BucketedTable | None = None
    _batch: DataFrame | None = field(default=None, init=False, repr=False)

    def __post_init__(self):
        targets = {f[1] for f in self.feeds}
        if len(targets) != 1:
            raise ValueError("all feeds of one load must share a target")
        self.target_name = targets.pop()
        self.typed = self.target_name == "orders"
        self.configs = {f: feed_config(self.zone, f) for f in self.feeds}
        self.target: TargetSchema = next(iter(self.configs.values())).target
        spark = self.zone.spark
        self.table_store = self.table or BucketedTable(spark, f"{self.work_dir}/table", self.target.keys, self.buckets)
        self.applied_store = SnapshotTable(spark, f"{self.work_dir}/applied")
        self.ledger_store = LedgerStore(spark, f"{self.work_dir}/ledger")
        self.exception_log = AttemptLog(spark, f"{self.work_dir}/exceptions", "run")
        if self.loaded_at is None:
            self.loaded_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        if self.run_id is None:
            self.run_id = next_run_id(self.ledger(), self.exception_log, self.ledger_store.log)

    # -- state ---------------------------------------------------------------
    def ledger(self) -> DataFrame:
        return self.ledger_store.read(self.zone.load_ledger)

    def initial(self) -> DataFrame:
        """The table before the first run: the given store, or nothing."""
        if self.empty_store:
            return self.zone.spark.createDataFrame([], self.target.ddl())
        return self.zone.table(_STORE[self.target_name])

    def stored(self) -> DataFrame:
        """The table before this run: its newest version, else the given store."""
        return self.table_store.read(self.initial()).select(*self.target.names)

    # -- selection -----------------------------------------------------------
    def files(self) -> DataFrame:
        """Files this run processes, per format, with ``fmt`` and ``feed`` columns."""
        parts = []
        for feed in self.feeds:
            sel = select_files(self.zone.feed_files, feed[2], [feed[3]], non_empty=True)
            if self.use_ledger:
                sel = pending_files(sel, self.ledger()).drop("reason")
            parts.append(sel.withColumn("fmt", F.lit(feed[3])))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def unrecorded_files(self) -> DataFrame:
        """Pending files that the latest snapshot already applied.

        They were written to the table by a run that stopped before recording
        them; this run reapplies them (harmlessly) and records them.
        """
        files = self.files()
        # A list without a table of the same number belongs to a run that stopped before its table.
        done = set(self.table_store.versions()) & set(self.applied_store.committed_versions())
        if not done:
            return files.limit(0)
        applied = self.zone.spark.read.parquet(self.applied_store.path(max(done)))
        return files.join(applied.select(*IDENTITY).distinct(), IDENTITY, "left_semi")

    # -- the batch -----------------------------------------------------------
    def batch(self) -> DataFrame:
        """Every record of this run's files with its ``reasons`` ('' = accepted)."""
        if self._batch is not None:
            return self._batch
        files = self.files()
        parts = []
        for feed in self.feeds:
            cfg = self.configs[feed]
            sel = files.where(F.col("fmt") == feed[3])
            prepared: PreparedFeed = _PREPARE[feed[3]](self.zone, sel, cfg)
            if self.check_rules:
                checked = with_reasons(prepared, typed=self.typed)
            else:
                checked = _refusal_and_keys(prepared, self.target)
            parts.append(checked.select(
                F.lit(feed[2]).alias("feed"), F.lit(feed[3]).alias("fmt"), "file_id", "position",
                "path", "modified_at", "raw", "refused", "reasons",
                *[f"_has_{n}" for n in self.target.names], *self.target.names))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        self._batch = out
        return self._batch

    def exceptions(self) -> DataFrame:
        """Rejected rows: source file and position, raw text and every reason."""
        return (self.batch().where(F.col("reasons") != "")
                .select("feed", "fmt", "file_id", "position", "path", "raw", "reasons"))

    def winners(self) -> DataFrame:
        accepted = self.batch().where(F.col("reasons") == "")
        order = F.struct("modified_at", "file_id", "position")
        names = self.target.names
        keys = self.target.keys
        if self.per_column:
            return latest_supplied_per_key(accepted, keys, [n for n in names if n not in keys],
                                           {n: f"_has_{n}" for n in names}, order)
        payload = [n for n in names if n not in keys] + [f"_has_{n}" for n in names]
        return latest_per_key(accepted, keys, payload, order)

    def merged(self, stored: DataFrame, winners: DataFrame) -> DataFrame:
        """``stored`` rows after the upsert of one row per key, in the target's types."""
        keys, non_keys = self.target.keys, self.target.non_keys
        merged = upsert(stored, winners, keys, non_keys, {n: f"_has_{n}" for n in non_keys})
        return merged.select(*[F.col(n).cast(self.target.type_of(n)).alias(n) for n in keys + non_keys])

    def history(self) -> DataFrame:
        """One ledger row per processed file, with read and rejected counts."""
        per_file = self.batch().groupBy("file_id").agg(
            F.count("*").alias("rows_read"),
            F.count_if(F.col("reasons") != "").alias("rows_rejected"),
            F.max(F.col("refused").cast("int")).alias("_refused"))
        files = self.files().select("file_id", "path", "size_bytes", "modified_at")
        return (files.join(per_file, "file_id", "left")
                .select(F.lit(self.run_id).cast("bigint").alias("run_id"),
                        F.lit(self.loaded_at).cast("timestamp").alias("loaded_at"),
                        "file_id", "path", "size_bytes", "modified_at",
                        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
                        F.when(F.col("_refused") == 1, "refused").otherwise("loaded").alias("status")))

    # -- writes --------------------------------------------------------------
    def write_exceptions(self) -> str:
        """Write this run's rejected rows (once per run id); returns their folder."""
        return write_exceptions(self.exceptions(), self.exception_log, self.run_id, self.exception_format)

    def write_table(self, label: str | None = None) -> int:
        """Commit the next version of the table. The list of files it applied has the same
        number and counts only once the table is there."""
        version = max(self.table_store.next_version(), self.applied_store.next_version())
        self.applied_store.commit(self.files().select(*IDENTITY, "file_id"), version)
        return self.table_store.update(self.winners(), self.merged, self.initial(), version, label)

    def record_ledger(self) -> None:
        self.ledger_store.append(self.history(), self.run_id)

    def run(self, preview: bool = False, label: str | None = None) -> DataFrame:
        """The whole job; returns the new table as read back."""
        self.batch().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if preview:
                self.batch().select(*self.target.names).show(10, truncate=False)
                self.stored().show(10, truncate=False)
            self.write_exceptions()
            version = self.write_table(label)
            self.record_ledger()
        finally:
            self.release()
        return self.table_store.read(version=version)

    def release(self) -> None:
        if self._batch is not None:
            self._batch.unpersist()
            self._batch = None


def _refusal_and_keys(prepared: PreparedFeed, target: TargetSchema) -> DataFrame:
    key_null = F.lit(False)
    for k in target.keys:
        key_null = key_null | F.col(k).isNull()
    reasons = (F.when(F.col("refused"), F.lit(SCHEMA_REASON))
               .when(key_null, F.lit(KEY_REASON)).otherwise(F.lit("")))
    return prepared.records.withColumn("reasons", reasons)


# -- registered jobs ----------------------------------------------------------

def customer_csv_load(zone: LandingZone, work_dir: str, **kw) -> KeyedLoad:
    return KeyedLoad(zone, work_dir, [CUSTOMERS_CSV], **kw)


def order_csv_load(zone: LandingZone, work_dir: str, **kw) -> KeyedLoad:
    return KeyedLoad(zone, work_dir, [ORDERS_CSV], **kw)


def customer_xml_load(zone: LandingZone, work_dir: str, **kw) -> KeyedLoad:
    return KeyedLoad(zone, work_dir, [CUSTOMERS_XML], **kw)


def customer_xlsx_load(zone: LandingZone, work_dir: str, **kw) -> KeyedLoad:
    return KeyedLoad(zone, work_dir, [CUSTOMERS_XLSX], **kw)


def all_feeds_load(zone: LandingZone, work_dir: str, **kw) -> KeyedLoad:
    return KeyedLoad(zone, work_dir, [CUSTOMERS_CSV, CUSTOMERS_XML, CUSTOMERS_XLSX],
                     per_column=True, **kw)
