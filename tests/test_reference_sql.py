"""Queries compared with their DuckDB reference SQL on the sf0.01 tables."""

import pytest

from compare import duckdb_rows, spark_rows
from quayside.plans import archive, jobs, reference_sql, reports, scans

CASES = [
    ("incremental_ingest", reports.incremental_ingest, reference_sql.INCREMENTAL_INGEST_SQL),
    ("late_file_report", reports.late_file_report, reference_sql.LATE_FILE_REPORT_SQL),
    ("ledger_conflicts", reports.ledger_conflicts, reference_sql.LEDGER_CONFLICTS_SQL),
    ("feed_volume_by_day", reports.feed_volume_by_day, reference_sql.FEED_VOLUME_BY_DAY_SQL),
    ("multi_zip_customers", reports.multi_zip_customers, reference_sql.MULTI_ZIP_CUSTOMERS_SQL),
    ("orphan_orders", reports.orphan_orders, reference_sql.ORPHAN_ORDERS_SQL),
    ("table_scan", scans.table_scan, reference_sql.TABLE_SCAN_SQL),
    ("preview", scans.preview, reference_sql.PREVIEW_SQL),
    ("csv_scan", scans.csv_scan, reference_sql.CSV_SCAN_SQL),
    ("csv_scan_ragged", scans.csv_scan_ragged, reference_sql.CSV_SCAN_RAGGED_SQL),
    ("multi_file_union", scans.multi_file_union, reference_sql.MULTI_FILE_UNION_SQL),
    ("header_layouts", scans.header_layouts, reference_sql.HEADER_LAYOUTS_SQL),
    ("guest_checkout_share", reports.guest_checkout_share, reference_sql.GUEST_CHECKOUT_SHARE_SQL),
    ("key_variants", reports.key_variants, reference_sql.KEY_VARIANTS_SQL),
    ("dedup_by_key", jobs.dedup_by_key, reference_sql.DEDUP_BY_KEY_SQL),
    ("redelivery_diff", reports.redelivery_diff, reference_sql.REDELIVERY_DIFF_SQL),
    ("output_projection", scans.output_projection, reference_sql.OUTPUT_PROJECTION_SQL),
    ("validate_keys", scans.validate_keys, reference_sql.VALIDATE_KEYS_SQL),
    ("customer_csv_load", jobs.customer_csv_load, reference_sql.CUSTOMER_CSV_LOAD_SQL),
    ("order_csv_load", jobs.order_csv_load, reference_sql.ORDER_CSV_LOAD_SQL),
    ("history_archive", archive.history_archive, reference_sql.HISTORY_ARCHIVE_SQL),
    ("order_upsert", jobs.order_upsert, reference_sql.ORDER_UPSERT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert spark_rows(query(spark, sf001)) == duckdb_rows(sql, sf001)
