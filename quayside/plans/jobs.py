"""Whole jobs and merge queries as ``(spark, base_dir)`` functions.

Each job writes its snapshots, exception files and ledger rows to a fresh
folder under the session's shared checkpoint folder and returns what it wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.changes import table_diff
from quayside.operators.merge import latest_per_key, latest_supplied_per_key, upsert
from quayside.plans import loads
from quayside.plans.feeds import CUSTOMERS_CSV, feed_config, feed_files, prepare_csv, zone
from quayside.session import new_work_dir
from quayside.sinks.buckets import BucketedTable
from quayside.sources.csv_feed import file_info
from quayside.sources.listing import IDENTITY, select_files
from quayside.sources.tables import LandingZone


def _run(job: loads.KeyedLoad, **kw) -> DataFrame:
    return job.run(**kw)


def customer_csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending customer CSV deliveries into the keyed customer table."""
    return _run(loads.customer_csv_load(zone(spark, base_dir), new_work_dir(spark, "customer_csv_load")))


def order_csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending order CSV deliveries into the typed order table."""
    return _run(loads.order_csv_load(zone(spark, base_dir), new_work_dir(spark, "order_csv_load")))


def customer_xml_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending customer XML deliveries into the customer table."""
    return _run(loads.customer_xml_load(zone(spark, base_dir), new_work_dir(spark, "customer_xml_load")))


def customer_xlsx_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending customer workbooks into the customer table."""
    return _run(loads.customer_xlsx_load(zone(spark, base_dir), new_work_dir(spark, "customer_xlsx_load")))


def all_feeds_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending customer deliveries of all three formats in one per-column upsert."""
    return _run(loads.all_feeds_load(zone(spark, base_dir), new_work_dir(spark, "all_feeds_load")))


def first_load_empty_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer CSV delivery loaded into a new, empty table."""
    job = loads.customer_csv_load(zone(spark, base_dir), new_work_dir(spark, "first_load"),
                                  use_ledger=False, empty_store=True)
    return _run(job)


def full_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer CSV file, renamed and upserted, whatever the ledger says and without rule checks.

    Each column takes its newest supplied value; one that no file supplied keeps the stored value.
    """
    job = loads.customer_csv_load(zone(spark, base_dir), new_work_dir(spark, "full_reload"),
                                  use_ledger=False, check_rules=False, per_column=True)
    return _run(job, preview=True)


def order_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order delivery that passes type and rule checks, ledger ignored."""
    job = loads.order_csv_load(zone(spark, base_dir), new_work_dir(spark, "order_upsert"),
                               use_ledger=False)
    return _run(job)


def without_run(z: LandingZone, run_id: int | None) -> LandingZone:
    """The landing zone as if the customer deliveries that a run loaded had never arrived."""
    loaded = select_files(z.load_ledger, "customers").where((F.col("status") == "loaded") & (F.col("run_id") == F.lit(run_id)))
    return z.with_table("feed_files", z.feed_files.join(loaded.select(*IDENTITY).distinct(), IDENTITY, "left_anti"))


def delivery_retraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undo the last customer run: rebuild the table from all other deliveries.

    The retracted files stay recorded as loaded, so later runs do not load them again.
    """
    z = zone(spark, base_dir)
    last = select_files(z.load_ledger, "customers").where("status = 'loaded'").agg(F.max("run_id")).first()[0]
    job = loads.all_feeds_load(without_run(z, last), new_work_dir(spark, "delivery_retraction"), use_ledger=False)
    return _run(job)


def _csv_jobs(spark: SparkSession, base_dir: str, name: str):
    """The customer and order CSV loads of one run, sharing run id and time."""
    z = zone(spark, base_dir)
    work = new_work_dir(spark, name)
    cust = loads.customer_csv_load(z, f"{work}/customers")
    orders = loads.order_csv_load(z, f"{work}/orders", run_id=cust.run_id, loaded_at=cust.loaded_at)
    return cust, orders


def exception_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows of one run of both CSV jobs, written as files per source file."""
    cust, orders = _csv_jobs(spark, base_dir, "exception_files")
    # Without rejected rows there are no files to infer a schema from.
    schema = "feed string, fmt string, position int, path string, raw string, reasons string, file_id bigint"
    rows = [spark.read.schema(schema).parquet(job.write_exceptions()) for job in (cust, orders)]
    back = rows[0].unionByName(rows[1])
    return back.select("file_id", F.col("position").alias("line_no"), "path",
                       F.col("raw").alias("line"), "reasons")


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per feed and reason for one run of the CSV jobs."""
    cust, orders = _csv_jobs(spark, base_dir, "reject_summary")
    rows = cust.exceptions().unionByName(orders.exceptions())
    return (rows.select("feed", "file_id", F.explode(F.split("reasons", ",")).alias("reason"))
            .groupBy("feed", "reason")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("file_id").alias("n_files")))


def ingest_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows one run of both CSV jobs appends, after its table writes."""
    cust, orders = _csv_jobs(spark, base_dir, "ingest_history")
    for job in (cust, orders):
        job.run()
    back = cust.ledger_store.appended().unionByName(orders.ledger_store.appended())
    return back.select(*loads.LEDGER_HISTORY_COLUMNS)


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, whether a customer load inserted, updated or left it unchanged."""
    z = zone(spark, base_dir)
    job = loads.customer_csv_load(z, new_work_dir(spark, "snapshot_diff"))
    after = job.run()
    return table_diff(z.customer_store, after, job.target.keys, job.target.non_keys)


# -- merge operators on the customer CSV feed ---------------------------------

def _projected(spark: SparkSession, base_dir: str):
    z = zone(spark, base_dir)
    cfg = feed_config(z, CUSTOMERS_CSV)
    feed = prepare_csv(z, feed_files(z, CUSTOMERS_CSV), cfg)
    keyed = feed.records
    for k in cfg.target.keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return z, cfg, keyed


def dedup_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last customer record per key, by (modified_at, file_id, line_no)."""
    _, cfg, keyed = _projected(spark, base_dir)
    order = F.struct("modified_at", "file_id", "position")
    out = latest_per_key(keyed, cfg.target.keys, cfg.target.non_keys + ["file_id", "position"], order)
    return out.withColumnRenamed("position", "line_no")


def keyed_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete customer rows upserted: insert new keys, overwrite existing ones."""
    z, cfg, keyed = _projected(spark, base_dir)
    t = cfg.target
    full = F.lit(True)
    for n in t.names:
        full = full & F.col(f"_has_{n}")
    order = F.struct("modified_at", "file_id", "position")
    winners = latest_per_key(keyed.withColumn("_full", full), t.keys, t.non_keys + ["_full"], order)
    batch = winners.where(F.col("_full"))
    table = BucketedTable(spark, new_work_dir(spark, "keyed_upsert"), t.keys)
    table.update(batch, lambda stored, new: upsert(stored, new, t.keys, t.non_keys).select(*t.keys, *t.non_keys), z.customer_store)
    return table.read()


def partial_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-column deliveries update the columns they carry and keep the rest."""
    z = zone(spark, base_dir)
    cfg = feed_config(z, CUSTOMERS_CSV)
    files = feed_files(z, CUSTOMERS_CSV)
    five = file_info(files, z.feed_lines).where(F.size("header") == 5).select("file_id")
    feed = prepare_csv(z, files.join(five, "file_id", "left_semi"), cfg)
    t = cfg.target
    keyed = feed.records
    for k in t.keys:
        keyed = keyed.where(F.col(k).isNotNull())
    order = F.struct("modified_at", "file_id", "position")
    payload = t.non_keys + [f"_has_{n}" for n in t.non_keys]
    winners = latest_per_key(keyed, t.keys, payload, order)
    return (upsert(z.customer_store, winners, t.keys, t.non_keys, {n: f"_has_{n}" for n in t.non_keys})
            .select(*t.keys, *t.non_keys))


def layout_aware_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """All header layouts merged per column, an absent column kept apart from a NULL."""
    z, cfg, keyed = _projected(spark, base_dir)
    t = cfg.target
    order = F.struct("modified_at", "file_id", "position")
    merged = latest_supplied_per_key(keyed, t.keys, t.non_keys, {n: f"_has_{n}" for n in t.non_keys},
                                     order)
    return (upsert(z.customer_store, merged, t.keys, t.non_keys, {n: f"_has_{n}" for n in t.non_keys})
            .select(*t.keys, *t.non_keys))


def exception_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected XML and workbook customer records, written one folder per format."""
    from quayside.operators.validate import failed_rules
    from quayside.plans.feeds import CUSTOMERS_XLSX, CUSTOMERS_XML, prepare_xlsx, prepare_xml
    from quayside.sinks.snapshots import write_exceptions
    z = zone(spark, base_dir)
    parts = []
    for feed, prepare in ((CUSTOMERS_XML, prepare_xml), (CUSTOMERS_XLSX, prepare_xlsx)):
        cfg = feed_config(z, feed)
        recs = prepare(z, feed_files(z, feed), cfg).records
        cols = {n: F.col(n) for n in cfg.target.names}
        parts.append(recs.select(F.lit(feed[3]).alias("fmt"), "file_id", "position", "path", "raw",
                                 failed_rules(cfg.rules, cols).alias("reasons"))
                     .where(F.col("reasons") != ""))
    from quayside.sinks.snapshots import AttemptLog
    log = AttemptLog(spark, f"{new_work_dir(spark, 'exception_sink')}/exceptions", "run")
    path = write_exceptions(parts[0].unionByName(parts[1]), log, 1, partition_by=("fmt",))
    schema = "file_id bigint, position int, path string, raw string, reasons string, fmt string"
    return spark.read.schema(schema).parquet(path).select("file_id", "position", "path", "raw", "reasons")
