"""Undoing the last customer run."""

from quayside.plans import jobs, loads
from quayside.plans.feeds import zone
from quayside.session import new_work_dir
from quayside.sources.listing import IDENTITY


def test_retraction_changes_only_what_the_run_brought(spark, sf001):
    z, keys = zone(spark, sf001), ["customer_uid", "zipcode_prefix"]
    last = max(r.run_id for r in z.load_ledger.collect()
               if r.status == "loaded" and r.path.startswith("landing/customers/") and r.path.endswith((".csv", ".xml", ".xlsx")))
    gone = {tuple(r[c] for c in IDENTITY) for r in z.load_ledger.collect() if r.run_id == last and r.status == "loaded"}
    ids = {r.file_id for r in z.feed_files.collect() if tuple(r[c] for c in IDENTITY) in gone}
    assert ids

    whole = loads.all_feeds_load(z, new_work_dir(spark, "retraction_test"), use_ledger=False)
    brought, others = set(), {tuple(r) for r in z.customer_store.select(*keys).collect()}
    for row in whole.batch().where("reasons = ''").select("file_id", *keys).collect():
        (brought if row.file_id in ids else others).add(tuple(row[1:]))
    assert brought

    table = lambda df: {(r.customer_uid, r.zipcode_prefix): tuple(r) for r in df.collect()}
    before, after = table(whole.run()), table(jobs.delivery_retraction(spark, sf001))
    assert after.keys() == others
    assert all(after[key] == before[key] for key in others - brought)


def test_without_a_run_nothing_is_retracted(spark, sf001):
    z = zone(spark, sf001)
    assert jobs.without_run(z, None).feed_files.count() == z.feed_files.count()
