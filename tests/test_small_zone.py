"""Merges, loads and reports on a landing zone of a few rows, each made up to show one rule."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest

from quayside.plans import jobs, reports, scans

A, B, C, D = ("a" * 32, "b" * 32, "c" * 32, "d" * 32)
FULL = "customer_unique_id,customer_zip_code_prefix,address,customer_city,customer_country,customer_id,first_name,last_name"
FILES = {  # id: (path, day of March, lines)
    1: ("customers/full.csv", 1, [FULL, f"{A},01234,new street,town,land,{C},Ann,Lee", f"{B},,x,y,z,{C},,", f"{A},01234,last street,,land,{C},Ann,Lee",
                                  f"{D},99999,,,,{C},,Doe"]),
    2: ("customers/state.csv", 2, ["# comment", "", "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state",
                                   f"{D},{A},01234,city five,ST"]),
    3: ("customers/few.csv", 3, ["customer_city,customer_unique_id,customer_zip_code_prefix", f"few,{A},01234", f",{B},55555"]),
    4: ("orders/orders.csv", 1, ["order_id,customer_unique_id,order_total,order_date,order_status", f"1,{A},5.00,2026-03-01,NEW",
                                 f"2,{A},abc,2026-02-30,PAID"]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("zone")
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("field_mappings", "column_specs", "check_rules"):
        shutil.copyfile(f"{source}/{name}.parquet", path / f"{name}.parquet")

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")

    time = [dt.datetime(2026, 3, day, 12) for day in range(1, 29)]
    table("feed_files", [(i, f"landing/{p}", 100, time[day], time[day]) for i, (p, day, _) in FILES.items()],
          "file_id long, path string, size_bytes long, modified_at timestamp, arrived_at timestamp")
    table("feed_lines", [(i, n, line) for i, (_, _, lines) in FILES.items() for n, line in enumerate(lines, 1)],
          "file_id long, line_no int, line string")
    table("xml_records", [], "file_id long, record_no int, xml string")
    table("sheet_cells", [], "file_id long, sheet string, cell_ref string, value_type string, value string")
    table("customer_store", [(A, "01234", B, "Old", "Name", "old street", "old town", "old land"), (D, "99999", None, "Dee", None, None, None, None)],
          "customer_uid string, zipcode_prefix string, customer_id string, fname string, lname string, address string, city string, country string")
    table("order_store", [(1, A, Decimal("4.00"), dt.date(2026, 2, 1), "NEW")],
          "order_id long, customer_uid string, total decimal(12,2), order_date date, status string")
    table("load_ledger", [], "run_id long, file_id long, path string, size_bytes long, modified_at timestamp, loaded_at timestamp, status string")
    return str(path)


OLD_D, NEW_D = (D, "99999", None, "Dee", None, None, None, None), (D, "99999", C, None, "Doe", None, None, None)
NEW_B = (B, "55555", None, None, None, None, None, None)
EXPECTED = {
    # The newest row of A comes from a file with three columns, so only D is a complete row; its nulls erase.
    jobs.keyed_upsert: [(A, "01234", B, "Old", "Name", "old street", "old town", "old land"), NEW_D],
    jobs.partial_upsert: [(A, "01234", D, "Old", "Name", "old street", "city five", "old land"), OLD_D],
    # A file with an unknown column is refused; each column takes its newest supplied value.
    jobs.full_reload: [(A, "01234", C, "Ann", "Lee", "last street", "few", "land"), NEW_B, NEW_D],
    jobs.layout_aware_merge: [(A, "01234", D, "Ann", "Lee", "last street", "few", "land"), NEW_B, NEW_D],
    jobs.first_load_empty_store: [(A, "01234", None, None, None, None, "few", None), NEW_B, NEW_D],
    jobs.snapshot_diff: [(A, "01234", "updated", "city"), (B, "55555", "inserted", ""), (D, "99999", "updated", "customer_id,fname,lname")],
    jobs.exception_files: [(1, 3, "landing/customers/full.csv", FILES[1][2][2], "c_zip_req"),
                           (2, 4, "landing/customers/state.csv", FILES[2][2][3], "schema"),
                           (4, 3, "landing/orders/orders.csv", FILES[4][2][2], "type:total,type:order_date")],
    jobs.reject_summary: [("customers", "c_zip_req", 1, 1), ("customers", "schema", 1, 1), ("orders", "type:order_date", 1, 1),
                          ("orders", "type:total", 1, 1)],
    scans.format_scan: [("csv", 1, "landing/customers/full.csv", 4), ("csv", 2, "landing/customers/state.csv", 1),
                        ("csv", 3, "landing/customers/few.csv", 2)],
    scans.unmapped_columns: [(2, "customer_state", "customer_state")],
    reports.duplicate_key_report: [(A, "01234", 4, 3, 4)],
    reports.type_fitness_profile: [("customer_uid", 2, 0, 0, 1.0), ("order_date", 2, 0, 1, 0.5), ("order_id", 2, 0, 0, 1.0),
                                   ("status", 2, 0, 0, 1.0), ("total", 2, 0, 1, 0.5)],
    reports.column_null_profile: [
        (1, "address", 4, 1, 3), (1, "customer_city", 4, 2, 2), (1, "customer_country", 4, 1, 2), (1, "customer_id", 4, 0, 1),
        (1, "customer_unique_id", 4, 0, 3), (1, "customer_zip_code_prefix", 4, 1, 2), (1, "first_name", 4, 2, 1), (1, "last_name", 4, 1, 2),
        (2, "customer_city", 1, 0, 1), (2, "customer_id", 1, 0, 1), (2, "customer_state", 1, 0, 1), (2, "customer_unique_id", 1, 0, 1),
        (2, "customer_zip_code_prefix", 1, 0, 1), (3, "customer_city", 2, 1, 1), (3, "customer_unique_id", 2, 0, 2),
        (3, "customer_zip_code_prefix", 2, 0, 2)],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_query_on_small_zone(spark, folder, query):
    assert sorted(map(tuple, query(spark, folder).collect()), key=repr) == sorted(EXPECTED[query], key=repr)


def test_ledger_rows_of_a_run(spark, folder):
    rows = jobs.ingest_history(spark, folder).orderBy("file_id").collect()
    assert [(r.file_id, r.rows_read, r.rows_rejected, r.status) for r in rows] == [
        (1, 4, 1, "loaded"), (2, 1, 1, "refused"), (3, 2, 0, "loaded"), (4, 2, 1, "loaded")]
    assert len({(r.run_id, r.loaded_at) for r in rows}) == 1
