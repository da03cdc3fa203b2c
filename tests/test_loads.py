"""Whole load jobs: reruns change nothing, checks and merges behave."""

from pyspark.sql import functions as F

from compare import spark_rows
from quayside.plans import loads
from quayside.session import new_work_dir
from quayside.sources.tables import LandingZone


def test_customer_load_rerun_is_a_no_op(spark, sf001):
    zone = LandingZone(spark, sf001)
    work = new_work_dir(spark, "test_rerun")
    first = spark_rows(loads.customer_csv_load(zone, work).run())
    second_job = loads.customer_csv_load(zone, work)
    # Only refused files are tried again.
    refused = second_job.ledger_store.appended().where("status = 'refused'")
    assert spark_rows(second_job.files().select("file_id")) == spark_rows(refused.select("file_id"))
    second = spark_rows(second_job.run())
    assert first == second


def test_crash_before_ledger_gives_same_table(spark, sf001):
    zone = LandingZone(spark, sf001)
    clean = spark_rows(loads.customer_csv_load(zone, new_work_dir(spark, "clean")).run())
    work = new_work_dir(spark, "crash")
    crashed = loads.customer_csv_load(zone, work)
    crashed.write_table()
    crashed.release()
    rerun = loads.customer_csv_load(zone, work)
    assert rerun.unrecorded_files().count() == rerun.files().count()
    assert spark_rows(rerun.run()) == clean
    assert rerun.ledger_store.appended().count() == rerun.files().count()


def test_order_load_accepts_only_clean_rows(spark, sf001):
    zone = LandingZone(spark, sf001)
    job = loads.order_csv_load(zone, new_work_dir(spark, "orders"), use_ledger=False)
    batch = job.batch()
    accepted = batch.where(F.col("reasons") == "")
    assert accepted.where(F.col("order_id").isNull()).count() == 0
    assert accepted.where(F.col("total") < 0).count() == 0
    assert accepted.where(~F.col("status").isin("NEW", "PAID", "SHIPPED", "DELIVERED", "CANCELLED")).count() == 0
    assert accepted.count() + job.exceptions().count() == batch.count()
    table = job.merged(job.stored(), job.winners())
    assert table.count() == table.select("order_id").distinct().count()
    job.release()
