"""Physical plans: line scans are pruned, and records never shuffle for a join."""

import datetime as dt

from quayside.plans import jobs, scans
from quayside.plans.feeds import CUSTOMERS_CSV, feed_config, prepare_csv
from quayside.session import new_work_dir
from quayside.sources.tables import LandingZone


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_scan_broadcasts_file_metadata(spark, sf001):
    plan = _plan(scans.csv_scan(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_line_scan_reads_three_columns(spark, sf001):
    df = scans.validate_rules(spark, sf001)
    text = df._jdf.queryExecution().simpleString()
    scans_of_lines = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "line_no" in ln]
    assert scans_of_lines
    for line in scans_of_lines:
        assert "ReadSchema: struct<file_id:bigint,line_no:int,line:string>" in line


def test_last_write_wins_combines_before_shuffle(spark, sf001):
    plan = _plan(jobs.dedup_by_key(spark, sf001))
    assert "partial_max_by" in plan


def test_loads_do_not_shuffle_lines_to_join_their_files(spark, sf001):
    # Made-up deliveries of one column, selected by a join, as those still to be loaded are.
    day, path = dt.datetime(2026, 3, 1), new_work_dir(spark, "made_up_lines")
    lines = [(i, n, text) for i in range(3) for n, text in enumerate(["customer_unique_id", "a", "b"], 1)]
    spark.createDataFrame(lines, "file_id BIGINT, line_no INT, line STRING").write.parquet(path)
    files = spark.createDataFrame([(i, f"landing/customers/{i}.csv", 10, day) for i in range(3)],
                                  "file_id BIGINT, path STRING, size_bytes BIGINT, modified_at TIMESTAMP")
    zone = LandingZone(spark, sf001, {"feed_lines": spark.read.parquet(path)})
    files = files.join(files.select("file_id"), "file_id")
    records = prepare_csv(zone, files, feed_config(zone, CUSTOMERS_CSV), ahead=True).records
    assert "Exchange hashpartitioning" not in _plan(records)
    assert sorted((r.file_id, r.raw) for r in records.collect()) == [(i, text) for i in range(3) for text in "ab"]
