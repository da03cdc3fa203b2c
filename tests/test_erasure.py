"""Erased customers leave the table and every delivery; everything else stays as it was."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from quayside.plans.erasure import CONTENT, CustomerErasure
from quayside.plans.feeds import zone
from quayside.session import new_work_dir
from quayside.sources.listing import pending_deliveries


@pytest.fixture(scope="module")
def asked(spark, sf001):
    """The uids of some stored customers, oddly written, and one that nobody has."""
    stored = zone(spark, sf001).customer_store.where("customer_uid != repeat('0', 32)")
    some = stored.select(F.concat(F.lit(" "), F.upper("customer_uid")).alias("customer_uid")).distinct().orderBy("customer_uid").limit(400)
    return some.unionByName(spark.createDataFrame([("nobody",), (None,), ("NOBODY ",)], "customer_uid string")).cache()


@pytest.fixture(scope="module")
def erasure(spark, sf001, asked):
    job = CustomerErasure(zone(spark, sf001), new_work_dir(spark, "erasure"), asked)
    job.run()
    return job


def uids(asked):
    return {r[0].strip(" ").lower() for r in asked.dropna().collect()}


def test_proof_counts_every_record(spark, erasure, asked):
    proof = {r.customer_uid: r for r in erasure.proof().collect()}
    assert set(proof) == uids(asked) and sum(proof["nobody"][1:]) == 0
    assert all(sum(r[i] for r in proof.values()) > 0 for i in (1, 2, 3, 4))
    stored = erasure.zone.customer_store.collect()
    assert all(r.n_stored == sum(s.customer_uid.strip(" ").lower() == u for s in stored) for u, r in proof.items())


def test_nothing_else_changes(spark, erasure, asked):
    gone, clean = uids(asked), erasure.cleaned()
    holds = lambda row: any(uid in str(row).lower() for uid in gone)
    counts = erasure.proof().groupBy().sum().first()
    for i, name in enumerate(("feed_lines", "xml_records"), 1):
        before, after = spark_rows(erasure.zone.table(name)), spark_rows(clean.table(name))
        orders = {r.file_id for r in erasure.zone.feed_files.where("path like 'landing/orders/%'").collect()}
        kept = [r for r in before if r[0] in orders or not holds(r)]
        assert after == kept and len(before) - len(after) == counts[i]
    assert not any(holds(r) for r in clean.sheet_cells.collect())
    assert spark_rows(clean.customer_store) == [r for r in spark_rows(erasure.zone.customer_store) if not holds(r[:1])]


def test_cleaned_files_are_not_loaded_again(erasure):
    pending = lambda z: sorted(r.file_id for r in pending_deliveries(z.feed_files, z.load_ledger).collect())
    assert erasure.replaced_files().count() > 0
    assert pending(erasure.cleaned()) == pending(erasure.zone)


def test_second_run_finds_nothing(spark, erasure, asked):
    again = CustomerErasure(erasure.cleaned(), new_work_dir(spark, "erasure"), asked)
    assert {tuple(r) for r in again.run().collect()} == {(uid, 0, 0, 0, 0) for uid in uids(asked)}
    assert again.replaced_files().count() == 0


def test_goes_on_after_a_stop(spark, erasure, asked, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    work = new_work_dir(spark, "erasure")
    for step in ("_write_table", "_rewrite", "_ledger"):
        with monkeypatch.context() as patch:
            patch.setattr(CustomerErasure, step, stop)
            with pytest.raises(KeyboardInterrupt):
                CustomerErasure(erasure.zone, work, asked).run()
    job = CustomerErasure(erasure.zone, work, asked)
    assert spark_rows(job.run()) == spark_rows(erasure.proof())
    assert job.table.versions() == [1]
