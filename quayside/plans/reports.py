"""Monitoring and audit queries over the landing zone and the stores.

All of them are aggregations; where a group can be hot (the guest-checkout uid
is in about a tenth of all lines), they aggregate partially before the shuffle
or use mergeable sketches, so no single task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.paths import extension_of, feed_of, utc_day
from quayside.functions.text import canonical_key, canonical_name
from quayside.functions.types import fits
from quayside.plans.feeds import (CUSTOMERS_CSV, ORDERS_CSV, feed_config, feed_files,
                                  prepare_csv, zone)
from quayside.sources.csv_feed import (CUSTOMER_FEED_FIELDS, ORDER_FEED_FIELDS, content_lines,
                                       file_info, named_fields, scan_records)
from quayside.sources.listing import ledger_by_identity, pending_deliveries, select_files

GUEST_UID = "0" * 32


def incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """This run's input: new deliveries plus retries, skipping loaded files."""
    z = zone(spark, base_dir)
    return pending_deliveries(z.feed_files, z.load_ledger).select("file_id", "path", "reason")


def late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending files older than the newest data already loaded from their feed."""
    z = zone(spark, base_dir)
    pending = pending_deliveries(z.feed_files, z.load_ledger).withColumn("feed", feed_of(F.col("path")))
    watermark = (z.load_ledger.where(F.col("status") == "loaded")
                 .groupBy(feed_of(F.col("path")).alias("feed"))
                 .agg(F.max("modified_at").alias("watermark")))
    late = pending.join(watermark, "feed").where(F.col("modified_at") < F.col("watermark"))
    behind = (F.unix_micros("watermark") - F.unix_micros("modified_at")) / F.lit(86_400_000_000.0)
    return late.select("file_id", "path", "modified_at", "arrived_at", behind.alias("days_behind"))


def ledger_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """File identities recorded more than once, or never as loaded."""
    z = zone(spark, base_dir)
    g = ledger_by_identity(z.load_ledger)
    return (g.where((F.col("n_entries") >= 2) | (F.col("n_loaded") == 0))
            .select("path", "size_bytes", "modified_at", "n_loaded", "n_failed",
                    "first_loaded_at", "last_loaded_at"))


def feed_volume_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, bytes and empty files delivered per feed, extension and UTC day."""
    files = zone(spark, base_dir).feed_files
    day = utc_day(F.coalesce("arrived_at", "modified_at"))
    return (files.groupBy(feed_of(F.col("path")).alias("feed"),
                          extension_of(F.col("path")).alias("extension"), day.alias("day"))
            .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes"),
                 F.count_if(F.col("size_bytes") == 0).alias("n_empty")))


def _customer_records(spark, base_dir, names=CUSTOMER_FEED_FIELDS):
    z = zone(spark, base_dir)
    files = select_files(z.feed_files, "customers", ["csv"])
    recs = scan_records(file_info(files, z.feed_lines), z.feed_lines)
    return z, recs.select("file_id", "line_no", "modified_at", *named_fields(recs, names))


def _order_records(spark, base_dir):
    z = zone(spark, base_dir)
    files = select_files(z.feed_files, "orders", ["csv"])
    recs = scan_records(file_info(files, z.feed_lines), z.feed_lines)
    return z, recs.select("file_id", "line_no", "modified_at", *named_fields(recs, ORDER_FEED_FIELDS))


def distinct_customers_estimate(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct customers per UTC day of delivery, from mergeable HLL sketches.

    Each task builds a sketch per day and only sketches are shuffled. With
    ``lg_k`` 14 the relative standard error is about 0.8%; small days are
    counted exactly because the sketch keeps a list of hashes until it fills.
    """
    _, recs = _customer_records(spark, base_dir)
    return (recs.where(F.col("customer_unique_id").isNotNull())
            .groupBy(utc_day(F.col("modified_at")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k))
                 .alias("est_customers")))


def heavy_key_estimate(spark: SparkSession, base_dir: str, share: float = 0.01,
                       max_tracked: int = 10_000) -> DataFrame:
    """Customers behind at least ``share`` of order records, from a frequent-items sketch.

    The sketch tracking ``max_tracked`` items estimates each count to within
    about 3.5/16384 of all records, so reporting estimates at or above 95% of
    the threshold keeps every value above ``share`` and no value below 90% of it.
    """
    _, recs = _order_records(spark, base_dir)
    k = int(2 / share) + 1
    summary = (recs.where(F.col("customer_unique_id").isNotNull())
               .agg(F.expr(f"approx_top_k(customer_unique_id, {k}, {max_tracked})").alias("top"),
                    F.count("*").alias("n")))
    return (summary.select("n", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("n") * F.lit(share * 0.95))
            .select(F.col("t.item").alias("customer_uid"), F.col("t.count").cast("bigint").alias("est_count")))


def guest_checkout_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of order records placed under the guest placeholder uid."""
    _, recs = _order_records(spark, base_dir)
    out = (recs.groupBy(utc_day(F.col("modified_at")).alias("day"))
           .agg(F.count("*").alias("n_records"),
                F.count_if(F.col("customer_unique_id") == GUEST_UID).alias("n_guest")))
    return out.withColumn("guest_share", F.col("n_guest") / F.col("n_records"))


def multi_zip_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored customers with rows under several zip prefixes."""
    store = zone(spark, base_dir).customer_store
    return (store.groupBy("customer_uid")
            .agg(F.count("*").alias("n_zips"), F.array_sort(F.collect_list("zipcode_prefix")).alias("zips"))
            .where(F.col("n_zips") >= 2))


def orphan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored orders whose customer uid is not in the customer table."""
    z = zone(spark, base_dir)
    known = z.customer_store.select("customer_uid").distinct()
    return (z.order_store.where(F.col("customer_uid").isNotNull())
            .join(known, "customer_uid", "left_anti")
            .select("order_id", "customer_uid", "order_date"))


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer keys delivered more than once, with files and distinct versions."""
    z = zone(spark, base_dir)
    cfg = feed_config(z, CUSTOMERS_CSV)
    recs = prepare_csv(z, feed_files(z, CUSTOMERS_CSV), cfg).records
    t = cfg.target
    for k in t.keys:
        recs = recs.where(F.col(k).isNotNull())
    version = F.struct(*[F.col(c) for c in t.non_keys])
    # Pre-aggregate versions per key so hot keys are combined before counting.
    per_version = recs.groupBy(*t.keys, version.alias("v")).agg(F.count("*").alias("n"))
    per_file = recs.groupBy(*t.keys, "file_id").agg(F.count("*").alias("n"))
    versions = per_version.groupBy(*t.keys).agg(F.sum("n").alias("n_rows"),
                                                 F.count("*").alias("n_versions"))
    files = per_file.groupBy(*t.keys).agg(F.count("*").alias("n_files"))
    return (versions.where(F.col("n_rows") >= 2).join(files, t.keys)
            .select(*t.keys, F.col("n_rows").cast("bigint"), "n_files", "n_versions"))


def redelivery_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dropped, added and kept between consecutive versions of a rewritten path."""
    z = zone(spark, base_dir)
    files = z.feed_files
    w = Window.partitionBy("path").orderBy("modified_at", "file_id")
    versions = (files.select("path", "file_id", "modified_at",
                             F.count("*").over(Window.partitionBy("path")).alias("n_versions"))
                .where(F.col("n_versions") >= 2))
    pairs = (versions.withColumn("old_file_id", F.lag("file_id").over(w))
             .where(F.col("old_file_id").isNotNull())
             .select("path", "old_file_id", F.col("file_id").alias("new_file_id")))
    involved = versions.select("file_id")
    info = file_info(involved, z.feed_lines).select("file_id", "header_line_no")
    data = (content_lines(z.feed_lines).join(info, "file_id")
            .where(F.col("line_no") > F.col("header_line_no"))
            .groupBy("file_id", "line").agg(F.count("*").alias("c")))
    old = pairs.join(data.withColumnRenamed("file_id", "old_file_id"), "old_file_id") \
        .select("path", "old_file_id", "new_file_id", "line", F.col("c").alias("c_old"))
    new = pairs.join(data.withColumnRenamed("file_id", "new_file_id"), "new_file_id") \
        .select("path", "old_file_id", "new_file_id", "line", F.col("c").alias("c_new"))
    both = old.join(new, ["path", "old_file_id", "new_file_id", "line"], "full_outer")
    c_old = F.coalesce("c_old", F.lit(0))
    c_new = F.coalesce("c_new", F.lit(0))
    sums = both.groupBy("path", "old_file_id", "new_file_id").agg(
        F.sum(F.greatest(c_old - c_new, F.lit(0))).alias("n_removed"),
        F.sum(F.greatest(c_new - c_old, F.lit(0))).alias("n_added"),
        F.sum(F.least(c_old, c_new)).alias("n_kept"))
    out = pairs.join(sums, ["path", "old_file_id", "new_file_id"], "left")
    return out.select("path", "old_file_id", "new_file_id",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_removed", "n_added", "n_kept")])


def key_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer uids spelled several ways that differ only by case or surrounding spaces."""
    z, recs = _customer_records(spark, base_dir, ["customer_unique_id"])
    values = (recs.select(F.col("customer_unique_id").alias("v"))
              .unionByName(z.customer_store.select(F.col("customer_uid").alias("v")))
              .where(F.col("v").isNotNull()))
    per_spelling = values.groupBy("v").agg(F.count("*").alias("n"))
    return (per_spelling.groupBy(canonical_key(F.col("v")).alias("canonical_uid"))
            .agg(F.count("*").alias("n_spellings"), F.sum("n").cast("bigint").alias("n_rows"))
            .where(F.col("n_spellings") >= 2))


def city_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered city names that differ only by case, spaces or Unicode composition."""
    _, recs = _customer_records(spark, base_dir, ["customer_city"])
    per_spelling = (recs.where(F.col("customer_city").isNotNull())
                    .groupBy(F.col("customer_city").alias("v")).agg(F.count("*").alias("n")))
    canon = per_spelling.withColumn("canonical_city", canonical_name(F.col("v")))
    return (canon.groupBy("canonical_city")
            .agg(F.count("*").alias("n_spellings"), F.sum("n").cast("bigint").alias("n_rows"))
            .where(F.col("n_spellings") >= 2))


def type_fitness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each order feed column fits its target type across all deliveries."""
    z = zone(spark, base_dir)
    cfg = feed_config(z, ORDERS_CSV)
    recs = prepare_csv(z, feed_files(z, ORDERS_CSV), cfg).records
    aggs = [F.count("*").alias("n_records")]
    for c in cfg.target.columns:
        aggs.append(F.count_if(F.col(c.name).isNull()).alias(f"null_{c.name}"))
        aggs.append(F.count_if(~fits(F.col(c.name), c.data_type)).alias(f"unfit_{c.name}"))
    totals = recs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c.name).alias("column_name"),
                              F.col(f"null_{c.name}").alias("n_null"),
                              F.col(f"unfit_{c.name}").alias("n_unfit"))
                     for c in cfg.target.columns])
    out = totals.select("n_records", F.explode(rows).alias("r")).select(
        "r.column_name", "n_records", "r.n_null", "r.n_unfit")
    denom = F.col("n_records") - F.col("n_null")
    return out.withColumn("share_fit", F.when(denom > 0, (denom - F.col("n_unfit")) / denom))


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer CSV file and header name: records, nulls and distinct values."""
    z = zone(spark, base_dir)
    files = select_files(z.feed_files, "customers", ["csv"])
    info = file_info(files, z.feed_lines)
    recs = scan_records(info, z.feed_lines)
    names = F.array_distinct(F.filter("header", lambda h: h.isNotNull()))
    cells = recs.select("file_id", "fields", "header", F.explode(names).alias("column_name"))
    position = F.array_position("header", F.col("column_name"))
    cells = cells.select("file_id", "column_name",
                         F.get("fields", (position - 1).cast("int")).alias("value"))
    per_value = cells.groupBy("file_id", "column_name", "value").agg(F.count("*").alias("n"))
    stats = per_value.groupBy("file_id", "column_name").agg(
        F.sum("n").alias("n_records"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.count("value").alias("n_distinct"))
    all_names = info.select("file_id", F.explode(names).alias("column_name"))
    return (all_names.join(stats, ["file_id", "column_name"], "left")
            .select("file_id", "column_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_records", "n_null", "n_distinct")]))


def customer_id_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer uids grouped by shared account ids, directly or through chains."""
    from quayside.operators.components import connected_components, with_component_sizes
    from quayside.session import checkpoint_root
    checkpoint_root(spark)
    z, recs = _customer_records(spark, base_dir, ["customer_unique_id", "customer_id"])
    pairs = (recs.select(F.col("customer_unique_id").alias("node"), F.col("customer_id").alias("group"))
             .unionByName(z.customer_store.select(F.col("customer_uid").alias("node"),
                                                  F.col("customer_id").alias("group")))
             .where(F.col("node").isNotNull() & F.col("group").isNotNull()))
    labels = connected_components(pairs)
    return with_component_sizes(labels).select(F.col("node").alias("customer_uid"), "component",
                                               "component_size")
