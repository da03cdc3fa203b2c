"""Preparing each delivery format for loading into a keyed target.

For every format the same three steps run:

1. per file, rename the header (or element / column names) with the feed's
   mapping and decide whether the file is refused whole — this happens on a
   table with one row per file;
2. per record, read the target columns by their renamed names;
3. per record, evaluate the target's type checks and configured rules into a
   ``reasons`` string ('' for an accepted row).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.csv import field_at
from quayside.functions.types import cast_fitting
from quayside.operators.rename import has_duplicate_names, rename_header
from quayside.operators.validate import failed_rules, join_reasons, type_reasons
from quayside.session import new_work_dir
from quayside.sources.config import FeedConfig, load_feed_config
from quayside.sources.csv_feed import file_info, scan_records
from quayside.sources.listing import select_files
from quayside.sources.sheet_feed import CUSTOMER_SHEET_FIELDS, scan_sheets
from quayside.sources.tables import LandingZone
from quayside.sources.xml_feed import CUSTOMER_XML_FIELDS, scan_xml

# Feed name in the mapping table, target table, landing folder and format.
CUSTOMERS_CSV = ("customers_csv", "customer", "customers", "csv")
CUSTOMERS_XML = ("customers_xml", "customer", "customers", "xml")
CUSTOMERS_XLSX = ("customers_xlsx", "customer", "customers", "xlsx")
ORDERS_CSV = ("orders_csv", "orders", "orders", "csv")

SCHEMA_REASON = "schema"
KEY_REASON = "key"


def zone(spark: SparkSession, base_dir: str) -> LandingZone:
    return LandingZone(spark, base_dir)


def feed_config(z: LandingZone, feed: tuple[str, str, str, str]) -> FeedConfig:
    return load_feed_config(z.field_mappings, z.column_specs, z.check_rules, feed[0], feed[1])


def feed_files(z: LandingZone, feed: tuple[str, str, str, str], non_empty: bool = False) -> DataFrame:
    return select_files(z.feed_files, feed[2], [feed[3]], non_empty=non_empty)


@dataclass
class PreparedFeed:
    """Records of one format mapped to a target, with per-file supply flags."""

    config: FeedConfig
    records: DataFrame  # file_id, position, path, modified_at, raw, refused, _has_*, target cols

    @property
    def target_names(self) -> list[str]:
        return self.config.target.names


def _supply_flags(dst_header: Column, names: list[str]) -> list[Column]:
    return [F.array_contains(dst_header, n).alias(f"_has_{n}") for n in names]


def _refusal(dst_header: Column, cfg: FeedConfig) -> Column:
    target = cfg.target
    unknown = F.exists(dst_header, lambda n: F.coalesce(~n.isin(target.names), F.lit(True)))
    missing_key = F.lit(False)
    for k in target.keys:
        missing_key = missing_key | ~F.array_contains(dst_header, k)
    return unknown | missing_key


def csv_file_table(z: LandingZone, files: DataFrame, cfg: FeedConfig) -> DataFrame:
    """One row per CSV file: header, renamed header, refusal and supply flags."""
    info = file_info(files, z.feed_lines)
    dst = rename_header(F.col("header"), cfg.mapping)
    return (info.withColumn("dst_header", dst)
            .withColumn("refused", _refusal(F.col("dst_header"), cfg))
            .withColumn("dup_target", has_duplicate_names(F.col("dst_header")))
            .select("*", *_supply_flags(F.col("dst_header"), cfg.target.names)))


def prepare_csv(z: LandingZone, files: DataFrame, cfg: FeedConfig, ahead: bool = False) -> PreparedFeed:
    """With ``ahead``, the table of files is written at once. So Spark knows its size and, while it
    is small, joins it to the lines without a shuffle of these."""
    info = csv_file_table(z, files, cfg)
    if ahead:
        path = new_work_dir(z.spark, "csv-files")
        info.write.parquet(path)
        info = z.spark.read.parquet(path)
    recs = scan_records(info, z.feed_lines)
    names = cfg.target.names
    out = recs.select(
        "file_id", F.col("line_no").alias("position"), "path", "modified_at",
        F.col("line").alias("raw"), "refused", "dup_target", "dst_header",
        *[F.col(f"_has_{n}") for n in names],
        *[field_at(F.col("fields"), F.col("dst_header"), n).alias(n) for n in names])
    return PreparedFeed(cfg, out)


def prepare_xml(z: LandingZone, files: DataFrame, cfg: FeedConfig) -> PreparedFeed:
    """XML files supply every target column; a missing element is NULL."""
    recs = scan_xml(files, z.xml_records)
    names = cfg.target.names
    src_of = {}
    for src in CUSTOMER_XML_FIELDS:
        dst = cfg.mapping.get(src, src)
        src_of.setdefault(dst, src)
    out = recs.select(
        "file_id", F.col("record_no").alias("position"), "path", "modified_at",
        F.col("xml").alias("raw"), F.lit(False).alias("refused"), F.lit(False).alias("dup_target"),
        *[F.lit(True).alias(f"_has_{n}") for n in names],
        *[(F.col(src_of[n]) if n in src_of else F.lit(None).cast("string")).alias(n) for n in names])
    return PreparedFeed(cfg, out)


def prepare_xlsx(z: LandingZone, files: DataFrame, cfg: FeedConfig) -> PreparedFeed:
    """Workbooks supply every target column; an absent cell is NULL."""
    rows = scan_sheets(files, z.sheet_cells)
    names = cfg.target.names
    src_of = {}
    for src in CUSTOMER_SHEET_FIELDS:
        src_of.setdefault(cfg.mapping.get(src, src), src)
    raw = F.concat_ws("\t", *[F.coalesce(F.col(s), F.lit("")) for s in CUSTOMER_SHEET_FIELDS])
    out = rows.select(
        "file_id", F.col("row_no").alias("position"), "path", "modified_at",
        raw.alias("raw"), F.lit(False).alias("refused"), F.lit(False).alias("dup_target"),
        *[F.lit(True).alias(f"_has_{n}") for n in names],
        *[(F.col(src_of[n]) if n in src_of else F.lit(None).cast("string")).alias(n) for n in names])
    return PreparedFeed(cfg, out)


def with_reasons(feed: PreparedFeed, typed: bool = False) -> DataFrame:
    """Adds ``reasons`` and, for typed targets, casts target columns in place.

    'schema' marks every row of a refused file. Otherwise type failures
    (``type:<column>``) come first in column order, then failed rule ids in
    rule order, rules being checked on the cast values; 'key' is added only
    when a key part is NULL and no rule reported it.
    """
    target = feed.config.target
    raw = {n: F.col(n) for n in target.names}
    if typed:
        cast = {c.name: cast_fitting(F.col(c.name), c.data_type) for c in target.columns}
        type_part = type_reasons(target, raw)
    else:
        cast = raw
        type_part = F.lit("")
    rules_part = failed_rules(feed.config.rules, cast)
    key_null = F.lit(False)
    for k in target.keys:
        key_null = key_null | cast[k].isNull()
    checks = join_reasons(type_part, rules_part)
    reasons = (F.when(F.col("refused"), F.lit(SCHEMA_REASON))
               .when(checks != "", checks)
               .when(key_null, F.lit(KEY_REASON))
               .otherwise(F.lit("")))
    df = feed.records.withColumn("reasons", reasons)
    if typed:
        df = df.select(*[c for c in df.columns if c not in raw],
                       *[cast[n].alias(n) for n in target.names])
    return df
