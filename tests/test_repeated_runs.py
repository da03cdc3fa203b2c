"""Loads that run again in one session, with deliveries that arrive in between."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.plans import jobs, loads
from quayside.session import new_work_dir
from quayside.sources.tables import LandingZone

HEADER = ("customer_unique_id,customer_zip_code_prefix,address,customer_city,customer_country,"
          "customer_id,first_name,last_name")


@pytest.fixture
def folder(sf001, tmp_path):
    for name in os.listdir(sf001):
        if name.startswith(("feed_", "load_", "field_", "column_", "check_", "customer_store", "order_store", "xml_", "sheet_")):
            shutil.copyfile(f"{sf001}/{name}", tmp_path / name)
    return str(tmp_path)


def deliver(folder, file_id, lines):
    """Add a customer file, made up for the test, without Spark's knowledge."""
    def add(name, rows):
        path = f"{folder}/{name}.parquet"
        table = pq.read_table(path)
        added = pa.table({c: pa.array([r.get(c) for r in rows]).cast(table.schema.field(c).type) for c in table.column_names},
                         schema=table.schema)
        os.chmod(path, 0o644)
        pq.write_table(pa.concat_tables([table, added]), path)

    last = pq.read_table(f"{folder}/feed_files.parquet")["modified_at"].to_pylist()[0]
    add("feed_files", [{"file_id": file_id, "path": f"landing/customers/2026/08/new_{file_id}.csv", "size_bytes": 100,
                        "modified_at": last, "arrived_at": last}])
    add("feed_lines", [{"file_id": file_id, "line_no": i, "line": line} for i, line in enumerate([HEADER, *lines], 1)])


BAD = f",01234,Some Street 1,town,land,{'a' * 32},Ann,Lee"
GOOD = "f" * 32 + BAD


def cached(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_second_run_finds_new_delivery(spark, folder):
    work, before = new_work_dir(spark, "twice"), cached(spark)
    loads.customer_csv_load(LandingZone(spark, folder), work).run()
    idle = loads.customer_csv_load(LandingZone(spark, folder), work)
    idle.run()
    deliver(folder, 900001, [GOOD, BAD])
    job = loads.customer_csv_load(LandingZone(spark, folder), work)
    table = job.run()
    assert table.where(f"customer_uid = '{'f' * 32}'").count() == 1
    row = job.ledger_store.appended().where("file_id = 900001").first()
    assert (row["run_id"], row["status"]) == (job.run_id, "loaded") and job.run_id > idle.run_id
    assert cached(spark) == before


def test_rows_rejected_after_a_crash_are_written(spark, folder):
    work = new_work_dir(spark, "crash")
    loads.customer_csv_load(LandingZone(spark, folder), work).write_exceptions()  # and stops
    deliver(folder, 900002, [BAD])
    job = loads.customer_csv_load(LandingZone(spark, folder), work)
    path = job.write_exceptions()
    assert spark.read.parquet(path).where("file_id = 900002").count() == 1


def test_crash_between_file_list_and_table(spark, folder):
    work = new_work_dir(spark, "between")
    job = loads.customer_csv_load(LandingZone(spark, folder), work)
    job.applied_store.commit(job.files().select("path", "size_bytes", "modified_at", "file_id"), 1)  # and stops
    again = loads.customer_csv_load(LandingZone(spark, folder), work)
    assert again.unrecorded_files().count() == 0
    assert again.run().count() > 0


def test_nothing_rejected_gives_no_rows(spark, folder):
    rules = pq.read_table(f"{folder}/check_rules.parquet")
    os.chmod(f"{folder}/check_rules.parquet", 0o644)
    pq.write_table(rules.slice(0, 0), f"{folder}/check_rules.parquet")
    found = jobs.exception_sink(spark, folder)
    assert found.count() == 0 and dict(found.dtypes)["file_id"] == "bigint"
