"""Erasing customers on request: from the customer table and from the raw deliveries of every format.

A run goes through steps that are each written once, so a run that stopped goes on where it was:

1. find every record of a requested customer, and keep the list as proof;
2. write the deliveries that hold such records again, without them and otherwise verbatim;
3. write the customer table without them;
4. note the new sizes of those deliveries in the listing and the ledger.

The original files and the table's older versions still hold the records. :meth:`CustomerErasure.replaced_files`
and :meth:`CustomerErasure.outdated_versions` name what the storage has to remove.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.csv import field_at
from quayside.functions.text import canonical_key
from quayside.sinks.buckets import BucketedTable
from quayside.sinks.snapshots import AttemptLog
from quayside.sources.csv_feed import file_info, scan_records
from quayside.sources.listing import IDENTITY
from quayside.sources.sheet_feed import scan_sheets
from quayside.sources.tables import LandingZone
from quayside.sources.xml_feed import scan_xml

FOLDER = "landing/customers/"
KEYS = ["customer_uid", "zipcode_prefix"]
# Per table of raw content: the record that a row belongs to, and the bytes that the row takes in its file.
CONTENT = {"feed_lines": ("line_no", "octet_length(line) + 1"),
           "xml_records": ("record_no", "octet_length(xml)"),
           "sheet_cells": ("cast(regexp_extract(cell_ref, '([0-9]+)$', 1) as int)", "octet_length(value)")}


@dataclass
class CustomerErasure:
    """One erasure of the customers in ``requests`` (column ``customer_uid``), kept under ``work_dir``.

    Uids are compared without surrounding spaces and case. Null requests are ignored, repeated ones
    count once. ``table`` holds the customer table; while it has no version, the zone's stored table
    is taken. Rejected rows and archived files that earlier jobs wrote elsewhere are not searched.
    """

    zone: LandingZone
    work_dir: str
    requests: DataFrame
    table: BucketedTable | None = None
    _done: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self):
        self.steps = AttemptLog(self.zone.spark, f"{self.work_dir}/steps", "step")
        self.table = self.table or BucketedTable(self.zone.spark, f"{self.work_dir}/table", KEYS)

    def _once(self, step: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """What the step wrote; ``rows`` are worked out only if no run has finished it."""
        if step not in self._done:
            path = self.steps.committed_attempt(step) or self.steps.write(step, rows())
            self._done[step] = self.zone.spark.read.parquet(path)
        return self._done[step]

    # -- what is erased ------------------------------------------------------------
    def requested(self) -> DataFrame:
        """The uids to erase, in the form in which they are compared."""
        return self._once("requests", lambda: self.requests.select(canonical_key(F.col("customer_uid")).alias("uid"))
                          .dropna().distinct())

    def _stored(self) -> DataFrame:
        return self.table.read(self.zone.customer_store)

    def found(self) -> DataFrame:
        """``(uid, place, file_id, record)`` of every record to erase; ``place`` is ``stored`` or a table of content."""
        return self._once("found", self._find)

    def _find(self) -> DataFrame:
        z = self.zone
        files = z.feed_files.where(F.col("path").startswith(FOLDER)).select("file_id")
        uids = {
            "stored": self._stored().select(F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("int").alias("record"), "customer_uid"),
            "feed_lines": scan_records(file_info(files, z.feed_lines), z.feed_lines).select(
                "file_id", "line_no", field_at(F.col("fields"), F.col("header"), "customer_unique_id")),
            "xml_records": scan_xml(files, z.xml_records, ["unique_id"]).select("file_id", "record_no", "unique_id"),
            "sheet_cells": scan_sheets(files, z.sheet_cells, ["customer_unique_id"]).select("file_id", "row_no", "customer_unique_id"),
        }
        rows = None
        for place, part in uids.items():
            part = part.toDF("file_id", "record", "uid").select(
                canonical_key(F.col("uid")).alias("uid"), F.lit(place).alias("place"), "file_id", "record")
            rows = part if rows is None else rows.unionByName(part)
        return rows.join(self.requested(), "uid", "left_semi")

    # -- the cleaned data ------------------------------------------------------------
    def _rewrite(self, name: str) -> DataFrame:
        """The rows of one content table that belong to deliveries with erased records, without these."""
        record, _ = CONTENT[name]
        erased = self.found().where(F.col("place") == name).select("file_id", F.col("record").alias("_erased")).distinct()
        rows = self.zone.table(name).join(erased.select("file_id").distinct(), "file_id", "left_semi")
        columns = rows.columns
        rows = rows.withColumn("_erased", F.expr(record))
        return rows.join(erased, ["file_id", "_erased"], "left_anti").select(*columns)

    def sizes(self) -> DataFrame:
        """``(file_id, new_size)`` of every rewritten delivery: its old size less what was taken out, at least 1."""
        return self._once("sizes", self._new_sizes)

    def _new_sizes(self) -> DataFrame:
        taken = None
        for name, (record, size) in CONTENT.items():
            erased = self.found().where(F.col("place") == name).select("file_id", F.col("record").alias("_erased")).distinct()
            part = (self.zone.table(name).select("file_id", F.expr(record).alias("_erased"), F.expr(size).alias("bytes"))
                    .join(erased, ["file_id", "_erased"]).groupBy("file_id").agg(F.sum("bytes").alias("bytes")))
            taken = part if taken is None else taken.unionByName(part)
        taken = taken.groupBy("file_id").agg(F.sum("bytes").alias("bytes"))
        return self.zone.feed_files.join(taken, "file_id").select(
            "file_id", F.greatest(F.col("size_bytes") - F.col("bytes"), F.lit(1)).cast("bigint").alias("new_size"))

    def _listing(self) -> DataFrame:
        files = self.zone.feed_files
        return self._with_new_sizes(files).withColumn("size_bytes", F.col("new_size")).select(*files.columns)

    def _with_new_sizes(self, files: DataFrame) -> DataFrame:
        return files.join(self.sizes(), "file_id", "left").withColumn("new_size", F.coalesce("new_size", "size_bytes"))

    def _ledger(self) -> DataFrame:
        """The ledger, with rewritten deliveries under their new size, so that none is loaded again."""
        ledger, files = self.zone.load_ledger, self._with_new_sizes(self.zone.feed_files)
        moved = files.join(self.sizes().join(self.zone.feed_files, "file_id").select(*IDENTITY).distinct(), IDENTITY, "left_semi")
        return (ledger.join(moved.select(*IDENTITY, "new_size").distinct(), IDENTITY, "left")
                .withColumn("size_bytes", F.coalesce("new_size", "size_bytes")).select(*ledger.columns))

    def cleaned(self) -> LandingZone:
        """The landing zone and the customer table without the erased records."""
        z = self.zone
        for name in CONTENT:
            new = self._once(name, lambda: self._rewrite(name))
            gone = self.found().where(F.col("place") == name).select("file_id").distinct()
            z = z.with_table(name, self.zone.table(name).join(gone, "file_id", "left_anti").unionByName(new))
        return (z.with_table("feed_files", self._once("listing", self._listing))
                .with_table("load_ledger", self._once("ledger", self._ledger))
                .with_table("customer_store", self._stored()))

    def _write_table(self) -> None:
        stored = self._stored()
        erased = stored.join(self.requested(), canonical_key(stored["customer_uid"]) == F.col("uid"), "left_semi").select(*KEYS).distinct()
        if not self.table.versions() or not erased.isEmpty():
            self.table.update(erased, lambda rows, gone: rows.join(gone, KEYS, "left_anti").select(*rows.columns), self.zone.customer_store)

    def run(self) -> DataFrame:
        """Erase, and return the proof: per requested uid, how many records were erased where."""
        self.found()  # before the table changes
        self._write_table()
        self.cleaned()
        return self.proof()

    def proof(self) -> DataFrame:
        counts = self.found().groupBy("uid").agg(*[
            F.count_if(F.col("place") == place).alias(name)
            for name, place in (("n_stored", "stored"), ("n_csv", "feed_lines"), ("n_xml", "xml_records"), ("n_xlsx", "sheet_cells"))])
        return (self.requested().join(counts, "uid", "left").na.fill(0)
                .select(F.col("uid").alias("customer_uid"), "n_stored", "n_csv", "n_xml", "n_xlsx"))

    # -- what the storage has to remove -------------------------------------------------
    def replaced_files(self) -> DataFrame:
        """Listing rows of the deliveries whose originals still hold erased records."""
        return self.zone.feed_files.join(self.sizes().select("file_id"), "file_id", "left_semi")

    def outdated_versions(self) -> list[str]:
        """Folders of older table versions. Those that this run wrote itself are removed at once."""
        return self.table.expire(keep=1)
