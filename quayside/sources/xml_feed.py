"""Scanning XML deliveries: one ``<customer>`` element per record row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.xml import parse_record, xml_text

# Child elements of a customer record.
CUSTOMER_XML_FIELDS = ["unique_id", "zip", "address", "city", "country",
                       "customer_id", "first_name", "last_name"]


def scan_xml(files: DataFrame, records: DataFrame, fields=CUSTOMER_XML_FIELDS) -> DataFrame:
    """Records of the selected ``files``, one string column per child element.

    Carries every column of ``files`` (path, modified_at, ...) plus ``xml``.
    """
    joined = records.join(files, "file_id")
    parsed = joined.withColumn("_rec", parse_record(F.col("xml"), list(fields)))
    cols = [xml_text(F.col("_rec").getField(n)).alias(n) for n in fields]
    return parsed.select(*[c for c in joined.columns], *cols)
