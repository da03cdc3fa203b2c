"""The master customer table: one current record per person, whatever uids and zips they have."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.components import connected_components
from quayside.plans import loads
from quayside.plans.feeds import zone
from quayside.session import new_work_dir
from quayside.sinks.snapshots import SnapshotTable


def people(delivered: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """One row per person: ``person``, ``n_uids`` and the ``columns`` of one whole record.

    Uids with a common account id (``customer_id``) are one person, also through others; the
    smallest uid names it. The record is the newest of ``delivered`` by (modified_at, file_id,
    position), else the first of ``stored`` by uid and zip. Records are reduced to one per uid before
    any join, so a uid with very many rows costs no more than others.
    """
    record = F.struct(*columns)
    newest = delivered.groupBy("customer_uid").agg(
        F.max(F.struct("modified_at", "file_id", "position")).alias("at"),
        F.max_by(record, F.struct("modified_at", "file_id", "position")).alias("newest"))
    first = stored.groupBy("customer_uid").agg(F.min_by(record, "zipcode_prefix").alias("first"))
    accounts = delivered.select("customer_uid", "customer_id").unionByName(stored.select("customer_uid", "customer_id"))
    # A uid without an account still is a person, so it is linked to itself by a name no account has.
    accounts = accounts.select("customer_uid", F.coalesce(F.concat(F.lit("id "), "customer_id"), F.concat(F.lit("uid "), "customer_uid")).alias("account"))
    persons = connected_components(accounts, "customer_uid", "account")
    return (persons.join(newest, "customer_uid", "left").join(first, "customer_uid", "left").groupBy("component")
            .agg(F.count("*").alias("n_uids"), F.max_by("newest", "at").alias("newest"),
                 F.min_by("first", F.when(F.col("first").isNotNull(), F.col("customer_uid"))).alias("first"))
            .select(F.col("component").alias("person"), "n_uids", F.coalesce("newest", "first").alias("record"))
            .select("person", "n_uids", "record.*"))


def customer_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per person from all customer deliveries and the stored table."""
    z, work = zone(spark, base_dir), new_work_dir(spark, "customer_master")
    job = loads.all_feeds_load(z, work, use_ledger=False)
    columns = job.target.keys + job.target.non_keys
    job.batch().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        job.write_exceptions()
        # Written once, so that the search for people does not parse the deliveries in every step.
        job.batch().where("reasons = ''").select(*columns, "modified_at", "file_id", "position").write.parquet(f"{work}/accepted")
    finally:
        job.release()
    master = SnapshotTable(spark, f"{work}/master")
    master.commit(people(spark.read.parquet(f"{work}/accepted"), z.customer_store, columns))
    return master.read()
