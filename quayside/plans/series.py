"""Loads in series: monthly versions of the customer table, and a backlog in runs of bounded size."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.paths import utc_day
from quayside.operators.changes import table_diff
from quayside.plans import loads
from quayside.plans.feeds import SCHEMA_REASON, zone
from quayside.session import new_work_dir
from quayside.sinks.buckets import BucketedTable
from quayside.sinks.snapshots import AttemptLog, exists
from quayside.sources.listing import select_files
from quayside.sources.tables import LandingZone

RUN_TIMES = [dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in range(6, 11)]


def _fresh(z: LandingZone) -> LandingZone:
    """The zone as if no file had been loaded yet."""
    return z.with_table("load_ledger", z.load_ledger.limit(0))


def load_versions(z: LandingZone, work_dir: str, run_times: Iterable[dt.datetime], keep: int) -> BucketedTable:
    """One load of all customer files per run time, of what had been written by then.

    Each makes a version labelled with its time. Afterwards only the newest ``keep`` remain.
    """
    table = None
    for time in run_times:
        files = z.feed_files.where(F.col("modified_at") < F.lit(time))
        job = loads.all_feeds_load(z.with_table("feed_files", files), work_dir, table=table)
        job.run(label=time.isoformat())
        table = job.table_store
        table.expire(keep)
    return table


def customer_table_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer table as of the last three of five monthly loads."""
    table = load_versions(_fresh(zone(spark, base_dir)), new_work_dir(spark, "customer_table_versions"), RUN_TIMES, keep=3)
    parts = [table.read(version=v).select(F.lit(dt.datetime.fromisoformat(table.manifest(v)["label"])).alias("as_of"), "*")
             for v in table.versions()]
    return reduce(DataFrame.unionByName, parts)


def divide_backlog(files: DataFrame, limit: int | None = None, runs: int = 5) -> DataFrame:
    """``files`` with the run that loads each: a new one begins after every ``limit`` bytes.

    The files stand in the order of ``(modified_at, file_id)``, and a file belongs to the run in which
    it begins. Without ``limit`` it is the share of ``runs`` equal ones. The running total is made per
    day and then over the days, so no task sorts the whole listing.
    """
    if limit is None:
        limit = -(-int(files.agg(F.sum("size_bytes")).first()[0] or 1) // runs)
    order = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = files.groupBy(utc_day(F.col("modified_at")).alias("day")).agg(F.sum("size_bytes").alias("bytes"))
    days = days.select("day", F.coalesce(F.sum("bytes").over(order), F.lit(0)).alias("earlier_days"))
    within = Window.partitionBy("day").orderBy("modified_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("earlier_days") + F.coalesce(F.sum("size_bytes").over(within), F.lit(0))
    return (files.withColumn("day", utc_day(F.col("modified_at"))).join(days, "day")
            .withColumn("run_no", (1 + F.floor(before / F.lit(limit))).cast("bigint")).drop("day", "earlier_days"))


def load_backlog(z: LandingZone, work_dir: str, limit: int | None = None) -> DataFrame:
    """Load every customer file in runs of ``limit`` bytes; one report row per run.

    A run records its files under its number, after its table. Called again with the same
    ``work_dir`` after a stop, it goes on with the first run that is not recorded; the reports of
    earlier ones stay. The content of all files is divided by run at first, so a run reads only its own.
    """
    spark, plan = z.spark, f"{work_dir}/plan"
    log, reports = AttemptLog(spark, plan, "plan"), AttemptLog(spark, f"{work_dir}/reports", "run")
    files = select_files(z.feed_files, "customers", non_empty=True)
    planned = spark.read.parquet(log.committed_attempt(1) or log.write(1, divide_backlog(files, limit)))
    run_of, content = planned.select("file_id", "run_no").distinct(), {}
    for name in ("feed_lines", "xml_records", "sheet_cells"):
        divided = AttemptLog(spark, f"{work_dir}/content", name)
        content[name] = divided.committed_attempt(1) or divided.write(
            1, z.table(name).join(run_of, "file_id").hint("rebalance", "run_no"), partition_by=["run_no"])
    for run_no in [r[0] for r in planned.select("run_no").distinct().orderBy("run_no").collect()]:
        if reports.committed_attempt(run_no):
            continue
        own = planned.where(F.col("run_no") == run_no).drop("run_no")
        run_zone = z.with_table("feed_files", own)
        for name, path in content.items():
            schema = z.table(name).schema
            rows = spark.read.schema(schema).parquet(f"{path}/run_no={run_no}") if exists(
                spark, f"{path}/run_no={run_no}") else spark.createDataFrame([], schema)
            run_zone = run_zone.with_table(name, rows)
        job = loads.all_feeds_load(run_zone, work_dir, use_ledger=False, run_id=run_no)
        before = job.stored()
        after = job.run()
        exceptions = spark.read.schema("file_id bigint, reasons string").parquet(job.exception_log.committed_attempt(run_no))
        rejected = exceptions.where(F.col("reasons") != SCHEMA_REASON).agg(F.count("*").alias("n_rejected"))
        changes = table_diff(before, after, job.target.keys, job.target.non_keys).agg(
            F.count_if(F.col("change") == "inserted").alias("n_inserted"),
            F.count_if(F.col("change") == "updated").alias("n_updated"), F.count("*").alias("n_rows"))
        size = own.agg(F.lit(run_no).cast("bigint").alias("run_no"), F.count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes"))
        reports.write(run_no, size.crossJoin(rejected).crossJoin(changes))  # one row each
    return reports.read("run_no bigint, n_files bigint, n_bytes bigint, n_rejected bigint, n_inserted bigint, "
                        "n_updated bigint, n_rows bigint")


def backlog_in_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customer deliveries, loaded in runs of a fifth of their bytes."""
    return load_backlog(_fresh(zone(spark, base_dir)), new_work_dir(spark, "backlog_in_runs"))
