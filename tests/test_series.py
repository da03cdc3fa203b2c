"""Loads in series against single loads of the same files, and people against a plain walk."""

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from quayside.plans import loads, master, series
from quayside.plans.feeds import zone
from quayside.session import new_work_dir


def single_load(spark, folder, before):
    z = zone(spark, folder)
    z = z.with_table("feed_files", z.feed_files.where(F.col("modified_at") < F.lit(before)))
    return spark_rows(loads.all_feeds_load(z, new_work_dir(spark, "single"), use_ledger=False).run())


def test_every_version_is_a_single_load(spark, sf001):
    found = series.customer_table_versions(spark, sf001)
    assert found.columns[0] == "as_of"
    for time in series.RUN_TIMES[-3:]:
        own = found.where(F.col("as_of") == F.lit(time)).drop("as_of")
        assert spark_rows(own) == single_load(spark, sf001, time)
    assert found.select("as_of").distinct().count() == 3


def test_runs_of_a_backlog(spark, sf001):
    z, work = series._fresh(zone(spark, sf001)), new_work_dir(spark, "backlog")
    report = series.load_backlog(z, work).orderBy("run_no").collect()
    files = z.feed_files.where("path like 'landing/customers/%' and size_bytes > 0").orderBy("modified_at", "file_id").collect()
    files = [f for f in files if f.path.endswith((".csv", ".xml", ".xlsx"))]
    limit, before, wanted = -(-sum(f.size_bytes for f in files) // 5), 0, {}
    for f in files:
        run = wanted.setdefault(1 + before // limit, [0, 0])
        run[0], run[1], before = run[0] + 1, run[1] + f.size_bytes, before + f.size_bytes
    assert {r.run_no: [r.n_files, r.n_bytes] for r in report} == wanted
    assert report[-1].n_rows == z.customer_store.count() + sum(r.n_inserted for r in report)
    job = loads.all_feeds_load(z, work)
    assert spark_rows(job.table_store.read()) == single_load(spark, sf001, dt.datetime(2100, 1, 1))
    version = job.table_store.versions()[-1]
    assert spark_rows(series.load_backlog(z, work)) == spark_rows(spark.createDataFrame(report))  # all runs are recorded
    assert job.table_store.versions()[-1] == version


def test_people_take_whole_records(spark):
    time = dt.datetime(2026, 3, 1)
    delivered = spark.createDataFrame(
        [("b", "1", "x", "old", time, 1, 2), ("b", "1", "x", None, time, 1, 3), ("c", "1", "y", "other", time, 0, 9),
         ("c", "2", "x", "link", time, 0, 1), ("d", "1", None, "alone", time, 5, 5)],
        "customer_uid string, zipcode_prefix string, customer_id string, city string, modified_at timestamp, file_id long, position int")
    stored = spark.createDataFrame([("a", "9", "y", "stored"), ("e", "2", "z", "late"), ("e", "1", "z", None), ("f", "1", "z", "f")],
                                   "customer_uid string, zipcode_prefix string, customer_id string, city string")
    found = master.people(delivered, stored, ["customer_uid", "zipcode_prefix", "customer_id", "city"])
    assert sorted(map(tuple, found.collect())) == [("a", 3, "b", "1", "x", None), ("d", 1, "d", "1", None, "alone"), ("e", 2, "e", "1", "z", None)]


def test_every_uid_is_one_person(spark, sf001):
    found = master.customer_master(spark, sf001)
    job = loads.all_feeds_load(zone(spark, sf001), new_work_dir(spark, "uids"), use_ledger=False)
    uids = job.batch().where("reasons = ''").select("customer_uid").union(job.stored().select("customer_uid")).distinct().count()
    assert found.agg(F.sum("n_uids")).first()[0] == uids
    assert found.select("person").distinct().count() == found.count()


def test_a_run_of_a_backlog_reads_only_its_own_content(spark, sf001, monkeypatch):
    load, own = series.loads.all_feeds_load, []

    def checked(z, *args, **kw):
        files = z.feed_files.select("file_id")
        own.extend(z.table(name).join(files, "file_id", "left_anti").isEmpty() for name in ("feed_lines", "xml_records", "sheet_cells"))
        return load(z, *args, **kw)

    monkeypatch.setattr(series.loads, "all_feeds_load", checked)
    series.load_backlog(series._fresh(zone(spark, sf001)), new_work_dir(spark, "own_content"))
    assert own and all(own)
