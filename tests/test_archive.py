"""The history of loaded files: complete, restorable, and safe to stop at any step."""

import pytest

from compare import spark_rows
from quayside.plans.archive import CONTENT_TABLES, HistoryArchive
from quayside.plans.feeds import zone
from quayside.session import new_work_dir


@pytest.fixture
def archive(spark, sf001):
    return HistoryArchive(zone(spark, sf001), new_work_dir(spark, "archive"))


def loaded_ids(z):
    loaded = {(r.path, r.size_bytes, r.modified_at) for r in z.load_ledger.where("status = 'loaded'").collect()}
    return {r.file_id for r in z.feed_files.collect() if (r.path, r.size_bytes, r.modified_at) in loaded}


def test_archived_files_can_be_restored(spark, archive):
    ids = loaded_ids(archive.zone)
    assert ids and archive.run() == len(ids)
    back, left = archive.restored(), archive.landing()
    assert {r.file_id for r in left.feed_files.collect()}.isdisjoint(ids)
    for name in CONTENT_TABLES:
        whole = archive.zone.table(name)
        own = whole.where(whole.file_id.isin(ids))
        assert spark_rows(back.table(name).select(*whole.columns)) == spark_rows(own)
        assert spark_rows(left.table(name)) == spark_rows(whole.where(~whole.file_id.isin(ids)))
    assert archive.run() == 0 and len(archive.history.committed()) == 1


def test_goes_on_after_a_stop(spark, archive, monkeypatch):
    """Stops after each step; a file loaded meanwhile waits for the run after."""
    def stop(*_):
        raise KeyboardInterrupt

    for step in ("_write_history", "_take_out"):
        with monkeypatch.context() as patch:
            patch.setattr(HistoryArchive, step, stop)
            with pytest.raises(KeyboardInterrupt):
                archive.run()
        assert archive.landing().feed_files.count() == archive.zone.feed_files.count()
    more = archive.zone.feed_files.where("size_bytes > 0").selectExpr("1L as run_id", "*", "modified_at as loaded_at", "'loaded' as status")
    later = HistoryArchive(archive.zone.with_table("load_ledger", more), archive.work_dir)
    assert later.run() == later.zone.feed_files.where("size_bytes > 0").count()
    assert later.landing().feed_files.where("size_bytes > 0").count() == 0
    assert later.read().select("file_id", "kind", "position").distinct().count() == later.read().count()
