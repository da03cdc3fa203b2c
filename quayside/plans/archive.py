"""Moving loaded deliveries out of the landing zone into a history by feed and day.

A run goes through three steps, each of which is skipped if an earlier run finished it:

1. fix the list of files: loaded according to the ledger, and in no earlier list;
2. write their whole content to the history, in one folder per feed and day;
3. write what is left as the new landing zone, the listing last.

After a stop between any two, the next run goes on. A file is in the history before it leaves
the landing zone, and only lists whose content is complete are taken out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.paths import feed_of, utc_day
from quayside.plans.feeds import zone
from quayside.session import new_work_dir
from quayside.sinks.snapshots import AttemptLog, exists, list_children
from quayside.sources.listing import IDENTITY
from quayside.sources.tables import LandingZone

CONTENT = "file_id bigint, kind string, position string, value_type string, content string, feed string, day date"
# Per table: kind of row, its position in the file, and its content.
CONTENT_TABLES = {"feed_lines": ("line", "string(line_no)", "line"),
                  "xml_records": ("record", "string(record_no)", "xml"),
                  "sheet_cells": ("cell", "concat(sheet, '!', cell_ref)", "value")}


@dataclass
class HistoryArchive:
    """The history of a landing zone, kept under ``work_dir``."""

    zone: LandingZone
    work_dir: str

    def __post_init__(self):
        self.lists = AttemptLog(self.zone.spark, f"{self.work_dir}/lists", "run")
        self.history = AttemptLog(self.zone.spark, f"{self.work_dir}/history", "run")

    # -- the landing zone --------------------------------------------------------
    def landing(self) -> LandingZone:
        """The landing zone as the last finished run left it."""
        root = f"{self.work_dir}/landing"
        done = [int(name) for name in list_children(self.zone.spark, root)
                if exists(self.zone.spark, f"{root}/{name}/feed_files/_SUCCESS")]
        zone = self.zone
        for name in ("feed_files", *CONTENT_TABLES) if done else ():
            zone = zone.with_table(name, self.zone.spark.read.parquet(f"{root}/{max(done)}/{name}"))
        return zone

    # -- one run -------------------------------------------------------------------
    def run(self) -> int:
        """Archive what has been loaded meanwhile; returns the number of files moved."""
        landing, listed = self.landing(), [int(key) for key in self.lists.keys() if self.lists.committed_attempt(key)]
        unfinished = [key for key in listed if not self.history.committed_attempt(key)]
        run = unfinished[0] if unfinished else max(listed, default=0) + 1
        loaded = landing.load_ledger.where("status = 'loaded'").select(*IDENTITY).distinct()
        files = landing.feed_files.join(loaded, IDENTITY, "left_semi")
        if listed:
            files = files.join(self.archived_files(), "file_id", "left_anti")
        if not unfinished and not files.isEmpty():
            self.lists.write(run, files)
        if self.lists.committed_attempt(run):
            self._write_history(run, landing)
        return self._take_out(landing)

    def archived_files(self) -> DataFrame:
        """Listing rows of every file on a list."""
        return self.lists.read().dropDuplicates(["file_id"])

    def _write_history(self, run: int, landing: LandingZone) -> None:
        files = self.zone.spark.read.parquet(self.lists.committed_attempt(run)).select(
            "file_id", feed_of(F.col("path")).alias("feed"), utc_day(F.col("modified_at")).alias("day"))
        rows = None
        for name, (kind, position, content) in CONTENT_TABLES.items():
            value_type = F.col("value_type") if kind == "cell" else F.lit(None).cast("string")
            part = landing.table(name).select("file_id", F.lit(kind).alias("kind"), F.expr(position).alias("position"),
                                              value_type.alias("value_type"), F.col(content).alias("content"))
            rows = part if rows is None else rows.unionByName(part)
        self.history.write(run, rows.join(files, "file_id").hint("rebalance", "feed", "day"), partition_by=("feed", "day"))

    def _take_out(self, landing: LandingZone) -> int:
        if not self.lists.keys():
            return 0
        gone = landing.feed_files.join(self.archived_files().select("file_id"), "file_id", "left_semi").select("file_id")
        moved = gone.count()
        if moved:
            root = f"{self.work_dir}/landing"
            target = f"{root}/{max((int(n) for n in list_children(self.zone.spark, root)), default=0) + 1}"
            for name in (*CONTENT_TABLES, "feed_files"):
                landing.table(name).join(gone, "file_id", "left_anti").write.parquet(f"{target}/{name}")
        return moved

    # -- reading the history ---------------------------------------------------------
    def read(self) -> DataFrame:
        """Every archived line, record and cell, verbatim. A filter on feed or day reads only their folders."""
        paths = self.history.committed()
        if not paths:
            return self.zone.spark.createDataFrame([], CONTENT)
        return self.zone.spark.read.schema(CONTENT).option("basePath", self.history.root).parquet(*paths).select(
            *[column.split()[0] for column in CONTENT.split(", ")])

    def restored(self) -> LandingZone:
        """The archived files alone, as a landing zone that can be loaded again."""
        rows = self.read()
        cell = F.split("position", "!(?=[^!]*$)")
        return (self.zone.with_table("feed_files", self.archived_files())
                .with_table("feed_lines", rows.where("kind = 'line'").select("file_id", F.col("position").cast("int").alias("line_no"), F.col("content").alias("line")))
                .with_table("xml_records", rows.where("kind = 'record'").select("file_id", F.col("position").cast("int").alias("record_no"), F.col("content").alias("xml")))
                .with_table("sheet_cells", rows.where("kind = 'cell'").select("file_id", cell[0].alias("sheet"), cell[1].alias("cell_ref"), "value_type", F.col("content").alias("value"))))


def history_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """All loaded deliveries, moved to the history and read back from it."""
    archive = HistoryArchive(zone(spark, base_dir), new_work_dir(spark, "history_archive"))
    archive.run()
    return archive.read().select("feed", "day", "file_id", "kind", "position", "value_type", "content")
