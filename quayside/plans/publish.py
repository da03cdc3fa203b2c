"""Tables made for readers of the loaded data: sales per customer, order versions, header checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.xml import child_names
from quayside.operators.rename import has_duplicate_names, rename_header
from quayside.plans import loads
from quayside.plans.feeds import (CUSTOMERS_CSV, CUSTOMERS_XLSX, CUSTOMERS_XML, ORDERS_CSV,
                                  feed_config, feed_files, zone)
from quayside.session import new_work_dir
from quayside.sinks.snapshots import SnapshotTable
from quayside.sources.csv_feed import file_info
from quayside.sources.sheet_feed import cell_positions
from quayside.sources.tables import LandingZone


def sales_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer uid found in either table.

    Each table is summed up by uid before the join, so several zips of a customer
    never multiply its orders, and a customer with very many orders is one row by then.
    """
    zips = customers.where("customer_uid is not null").groupBy("customer_uid").agg(F.count("*").alias("n_zips"))
    sales = orders.where("customer_uid is not null").groupBy("customer_uid").agg(
        F.count("*").alias("n_orders"), F.sum("total").alias("total_amount"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return zips.join(sales, "customer_uid", "full_outer").select(
        "customer_uid", F.coalesce("n_zips", F.lit(0)).alias("n_zips"),
        F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
        "total_amount", "first_order_date", "last_order_date")


def customer_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load pending customer and order deliveries, then write the sales of each customer."""
    z, work = zone(spark, base_dir), new_work_dir(spark, "customer_sales_summary")
    customers = loads.all_feeds_load(z, f"{work}/customers").run()
    orders = loads.order_csv_load(z, f"{work}/orders").run()
    summary = SnapshotTable(spark, f"{work}/summary")
    summary.commit(sales_per_customer(customers, orders))
    return summary.read()


def order_versions(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The versions of each order, with the time from and to which each was valid.

    The ``stored`` row comes first, then the ``delivered`` rows by (modified_at, file_id,
    position). A row equal to the one before it is no new version; a return to older
    values is. All steps use one shuffle by order and one sort.
    """
    values = ["customer_uid", "total", "order_date", "status"]
    first = stored.select("order_id", *values, F.lit(None).cast("timestamp").alias("valid_from"),
                          F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("int").alias("position"))
    rows = first.unionByName(delivered.select("order_id", *values, F.col("modified_at").alias("valid_from"),
                                              "file_id", "position"))
    by_time = Window.partitionBy("order_id").orderBy(F.col("file_id").isNotNull(), "valid_from", "file_id", "position")
    state = F.struct(*values)
    changed = rows.withColumn("same", state.eqNullSafe(F.lag(state).over(by_time))).where("not same")
    return changed.select(
        "order_id", F.row_number().over(by_time).alias("version_no"), *values, "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
        F.lead(F.lit(True)).over(by_time).isNull().alias("is_current"))


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every order, from the stored table and all accepted delivery rows."""
    z = zone(spark, base_dir)
    job = loads.order_csv_load(z, new_work_dir(spark, "order_history"), use_ledger=False)
    return order_versions(z.order_store, job.batch().where("reasons = ''"))


def check_headers(z: LandingZone) -> DataFrame:
    """Per delivery, whether its column names allow loading, and why not.

    ``duplicate_target``: two source columns get the same target name. ``missing_key``: a CSV
    file lacks a key column. ``unknown_column``: a name that the target does not have.
    """
    def judged(feed: tuple[str, str, str, str], names: DataFrame) -> DataFrame:
        cfg = feed_config(z, feed)
        header = rename_header(F.coalesce("names", F.array().cast("array<string>")), cfg.mapping)
        target = F.array(*map(F.lit, cfg.target.names))
        keys = F.array(*map(F.lit, cfg.target.keys)) if feed[3] == "csv" else F.array().cast("array<string>")
        return (feed_files(z, feed, non_empty=True).select("file_id").join(names, "file_id", "left")
                .select("file_id", header.alias("header"))
                .select("file_id", F.concat_ws(
                    ",", F.when(has_duplicate_names(F.col("header")), "duplicate_target"),
                    F.when(F.size(F.array_except(keys, "header")) > 0, "missing_key"),
                    F.when(F.size(F.array_except("header", target)) > 0, "unknown_column")).alias("reasons")))

    parts = [judged(feed, file_info(feed_files(z, feed), z.feed_lines).select("file_id", F.col("header").alias("names")))
             for feed in (CUSTOMERS_CSV, ORDERS_CSV)]
    elements = z.xml_records.select("file_id", F.explode(child_names(F.col("xml"))).alias("name"))
    parts.append(judged(CUSTOMERS_XML, elements.groupBy("file_id").agg(F.collect_set("name").alias("names"))))
    cells = cell_positions(z.sheet_cells).where("row_no = 1").dropDuplicates(["file_id", "cell_ref"])
    parts.append(judged(CUSTOMERS_XLSX, cells.groupBy("file_id").agg(F.collect_list("value").alias("names"))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("file_id", (F.col("reasons") != "").alias("refused"), "reasons")


def delivery_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each customer and order delivery can be loaded, by its column names."""
    return check_headers(zone(spark, base_dir))
