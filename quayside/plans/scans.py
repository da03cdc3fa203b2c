"""Scan, rename, projection and validation queries over the landing zone.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds the
landing-zone tables, and returns a DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.paths import normalize_format
from quayside.operators.validate import failed_rules, null_keys, unfit_columns
from quayside.plans.feeds import (CUSTOMERS_CSV, CUSTOMERS_XLSX, CUSTOMERS_XML, ORDERS_CSV,
                                  csv_file_table, feed_config, feed_files, prepare_csv, zone)
from quayside.sources.csv_feed import (CUSTOMER_FEED_FIELDS, ORDER_FEED_FIELDS, file_info,
                                       named_fields, record_counts, scan_records)
from quayside.sources.listing import select_files
from quayside.sources.sheet_feed import CUSTOMER_SHEET_FIELDS, cell_positions, scan_sheets
from quayside.sources.xml_feed import scan_xml

CUSTOMER_TABLE_COLUMNS = ["customer_id", "customer_uid", "fname", "lname", "address",
                          "zipcode_prefix", "city", "country"]


def _feed_scan(spark: SparkSession, base_dir: str, feed: str, names: list[str]) -> DataFrame:
    z = zone(spark, base_dir)
    files = select_files(z.feed_files, feed, ["csv"])
    recs = scan_records(file_info(files, z.feed_lines), z.feed_lines)
    return recs.select("file_id", "line_no", *named_fields(recs, names))


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order CSV record as raw strings under its header names."""
    return _feed_scan(spark, base_dir, "orders", ORDER_FEED_FIELDS)


def multi_file_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customer CSV records of every header layout, lined up by column name."""
    return _feed_scan(spark, base_dir, "customers", CUSTOMER_FEED_FIELDS)


def csv_scan_ragged(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV records whose field count differs from their file's header."""
    z = zone(spark, base_dir)
    files = select_files(z.feed_files, None, ["csv"])
    recs = scan_records(file_info(files, z.feed_lines), z.feed_lines)
    return (recs.select("file_id", "line_no", F.size("fields").alias("n_fields"),
                        F.size("header").alias("n_header"))
            .where(F.col("n_fields") != F.col("n_header")))


def header_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct CSV header layouts with how many files and records use each."""
    z = zone(spark, base_dir)
    files = select_files(z.feed_files, None, ["csv"])
    info = file_info(files, z.feed_lines)
    counts = record_counts(info, z.feed_lines)
    header = F.array_join(F.transform("header", lambda h: F.coalesce(h, F.lit(""))), ",")
    per_file = info.select("file_id", header.alias("header"),
                           F.size("header").alias("n_columns")).join(counts, "file_id", "left")
    return per_file.groupBy("header", "n_columns").agg(
        F.count("*").alias("n_files"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("n_records"))


def format_scan_one(spark: SparkSession, base_dir: str, fmt_name: str) -> DataFrame:
    """Files of the customer landing folder in one format, with their record counts."""
    fmt = normalize_format(fmt_name)
    z = zone(spark, base_dir)
    files = select_files(z.feed_files, "customers", [fmt], non_empty=True).select("file_id", "path")
    if fmt == "csv":
        counts = record_counts(file_info(files, z.feed_lines), z.feed_lines)
    elif fmt == "xml":
        counts = (z.xml_records.select("file_id").join(files.select("file_id"),
                             "file_id", "left_semi")
                  .groupBy("file_id").agg(F.count("*").alias("n_records")))
    else:
        cells = cell_positions(z.sheet_cells).select("file_id", "row_no").join(files.select("file_id"), "file_id", "left_semi")
        counts = (cells.where(F.col("row_no") > 1)
                  .groupBy("file_id").agg(F.count_distinct("row_no").alias("n_records")))
    return (files.join(counts, "file_id", "left")
            .select(F.lit(fmt).alias("fmt"), "file_id", "path",
                    F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint").alias("n_records")))


def format_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer folder scanned as csv, xml and xlsx, results combined."""
    parts = [format_scan_one(spark, base_dir, f) for f in ("csv", "xml", "xlsx")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed customer table as stored, in target column order."""
    return zone(spark, base_dir).customer_store.select(*CUSTOMER_TABLE_COLUMNS)


def preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` stored customers by key, for a repeatable look before a write."""
    store = zone(spark, base_dir).customer_store
    return (store.orderBy("customer_uid", "zipcode_prefix").limit(n)
            .select("customer_uid", "zipcode_prefix", "customer_id", "fname", "lname",
                    "address", "city", "country"))


def xml_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer XML records as rows, one string column per child element."""
    z = zone(spark, base_dir)
    files = select_files(z.feed_files, "customers", ["xml"]).select("file_id")
    recs = scan_xml(files, z.xml_records)
    return recs.drop("xml")


def excel_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer workbook rows: first sheet, header in row 1, stored text values."""
    z = zone(spark, base_dir)
    files = select_files(z.feed_files, "customers", ["xlsx"]).select("file_id")
    return scan_sheets(files, z.sheet_cells).select("file_id", "row_no", *CUSTOMER_SHEET_FIELDS)


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer CSV file's header names resolved to target names."""
    z = zone(spark, base_dir)
    cfg = feed_config(z, CUSTOMERS_CSV)
    info = csv_file_table(z, feed_files(z, CUSTOMERS_CSV), cfg)
    pairs = F.arrays_zip(F.col("header").alias("src"), F.col("dst_header").alias("dst"))
    return (info.select("file_id", "dup_target", F.posexplode(pairs).alias("pos", "p"))
            .select("file_id", (F.col("pos") + 1).cast("int").alias("col_pos"),
                    F.col("p.src").alias("src_name"), F.col("p.dst").alias("dst_name"),
                    "dup_target"))


def output_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer CSV records shaped to the target's columns and order."""
    z = zone(spark, base_dir)
    cfg = feed_config(z, CUSTOMERS_CSV)
    feed = prepare_csv(z, feed_files(z, CUSTOMERS_CSV), cfg)
    return feed.records.select("file_id", F.col("position").alias("line_no"), *cfg.target.names)


def validate_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order records' target columns whose raw text does not fit the column type."""
    z = zone(spark, base_dir)
    cfg = feed_config(z, ORDERS_CSV)
    feed = prepare_csv(z, feed_files(z, ORDERS_CSV), cfg)
    cols = {n: F.col(n) for n in cfg.target.names}
    return feed.records.select("file_id", F.col("position").alias("line_no"),
                               unfit_columns(cfg.target, cols).alias("bad_columns"))


def validate_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The configured rules each renamed customer CSV record fails."""
    z = zone(spark, base_dir)
    cfg = feed_config(z, CUSTOMERS_CSV)
    feed = prepare_csv(z, feed_files(z, CUSTOMERS_CSV), cfg)
    cols = {n: F.col(n) for n in cfg.target.names}
    return feed.records.select("file_id", F.col("position").alias("line_no"),
                               failed_rules(cfg.rules, cols).alias("failed"))


def validate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records that cannot be stored because a key part is NULL."""
    z = zone(spark, base_dir)
    cfg = feed_config(z, CUSTOMERS_CSV)
    feed = prepare_csv(z, feed_files(z, CUSTOMERS_CSV), cfg)
    cols = {n: F.col(n) for n in cfg.target.names}
    return (feed.records.select("file_id", F.col("position").alias("line_no"),
                                null_keys(cfg.target, cols).alias("null_keys"))
            .where(F.col("null_keys") != ""))


def unmapped_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header names of customer deliveries that rename to no target column."""
    from quayside.functions.xml import child_names
    from quayside.operators.rename import rename_name
    z = zone(spark, base_dir)
    names = {}
    csv_cfg = feed_config(z, CUSTOMERS_CSV)
    csv_info = file_info(feed_files(z, CUSTOMERS_CSV), z.feed_lines)
    names["csv"] = (csv_info.select("file_id", F.explode("header").alias("src_name")), csv_cfg)
    xml_cfg = feed_config(z, CUSTOMERS_XML)
    xml_recs = z.xml_records.select("file_id", "xml").join(feed_files(z, CUSTOMERS_XML).select("file_id"), "file_id", "left_semi")
    names["xml"] = (xml_recs.select("file_id", F.explode(child_names(F.col("xml"))).alias("src_name")),
                    xml_cfg)
    xlsx_cfg = feed_config(z, CUSTOMERS_XLSX)
    cells = cell_positions(z.sheet_cells).where(F.col("row_no") == 1)
    cells = cells.join(feed_files(z, CUSTOMERS_XLSX).select("file_id"), "file_id", "left_semi")
    names["xlsx"] = (cells.select("file_id", F.col("value").alias("src_name")), xlsx_cfg)
    out = None
    for part, cfg in names.values():
        targets = cfg.target.names
        renamed = (part.where(F.col("src_name").isNotNull()).distinct()
                   .withColumn("dst_name", rename_name(F.col("src_name"), cfg.mapping))
                   .where(~F.col("dst_name").isin(targets)))
        out = renamed if out is None else out.unionByName(renamed)
    return out
