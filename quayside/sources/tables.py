"""Access to the landing-zone tables and the job configuration.

The landing zone is described by a handful of tables, one Parquet folder or
file each, under one base folder:

* ``feed_files``   listing of delivered files (path, size, modified/arrived times)
* ``feed_lines``   physical text lines of every CSV delivery
* ``xml_records``  one ``<customer>`` element per row for XML deliveries
* ``sheet_cells``  non-empty cells of each workbook's first worksheet
* ``customer_store`` / ``order_store``  the keyed tables before this period
* ``load_ledger``  files recorded by earlier runs
* ``field_mappings`` / ``column_specs`` / ``check_rules``  configuration
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class LandingZone:
    """Reads the landing-zone tables from ``base_dir`` lazily."""

    spark: SparkSession
    base_dir: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return self.spark.read.parquet(f"{self.base_dir.rstrip('/')}/{name}.parquet")

    def with_table(self, name: str, df: DataFrame) -> "LandingZone":
        """A copy of this zone where ``name`` reads from ``df`` instead."""
        return LandingZone(self.spark, self.base_dir, {**self.overrides, name: df})

    # Named accessors keep call sites readable.
    @property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @property
    def xml_records(self) -> DataFrame:
        return self.table("xml_records")

    @property
    def sheet_cells(self) -> DataFrame:
        return self.table("sheet_cells")

    @property
    def customer_store(self) -> DataFrame:
        return self.table("customer_store")

    @property
    def order_store(self) -> DataFrame:
        return self.table("order_store")

    @property
    def load_ledger(self) -> DataFrame:
        return self.table("load_ledger")

    @property
    def field_mappings(self) -> DataFrame:
        return self.table("field_mappings")

    @property
    def column_specs(self) -> DataFrame:
        return self.table("column_specs")

    @property
    def check_rules(self) -> DataFrame:
        return self.table("check_rules")
