"""A table in buckets: what an update rewrites, what readers see, and what expiry leaves."""

import pytest

from quayside.operators.merge import upsert
from quayside.session import new_work_dir
from quayside.sinks.buckets import BucketedTable

SCHEMA = "k long, v string"


def merge(stored, changes):
    return upsert(stored, changes, ["k"], ["v"])


@pytest.fixture
def table(spark):
    found = BucketedTable(spark, new_work_dir(spark, "buckets"), ["k"], buckets=8)
    found.commit(spark.range(200).selectExpr("id as k", "'old' as v"))
    return found


def rows(df):
    return {r.k: r.v for r in df.collect()}


def test_one_row_writes_one_bucket(spark, table):
    old = table.read()
    table.update(spark.createDataFrame([(7, "new")], SCHEMA), merge, None)
    first, second = table.manifest(1)["parts"], table.manifest(2)["parts"]
    assert len(first) == 8 and sum(first[b] != second[b] for b in first) == 1
    assert rows(table.read()) == {k: "new" if k == 7 else "old" for k in range(200)}
    assert rows(old) == rows(table.read(version=1)) == dict.fromkeys(range(200), "old")


def test_no_change_is_a_version(spark, table):
    table.update(spark.createDataFrame([], SCHEMA), merge, None)
    assert table.versions() == [1, 2] and table.manifest(1)["parts"] == table.manifest(2)["parts"]


def test_unfinished_update_is_not_seen(spark, table):
    table._write(spark.createDataFrame([(1, "half")], SCHEMA), 8)  # and stops
    assert rows(table.read()) == dict.fromkeys(range(200), "old")
    with pytest.raises(RuntimeError):
        table._publish(1, {})


def test_expiry_bounds_storage_and_spares_readers(spark, table):
    from quayside.sinks.snapshots import list_children
    with table.reading(1) as old:
        for i in range(5):
            table.update(spark.createDataFrame([(3, str(i))], SCHEMA), merge, None)
            assert table.expire(keep=2) == []
            assert len(list_children(spark, f"{table.root}/parts")) <= 3
        assert table.versions() == [1, 5, 6]
        assert rows(old) == dict.fromkeys(range(200), "old")
    assert table.expire(keep=2) == [] and table.versions() == [5, 6]
    assert rows(table.read(version=5))[3] == "3" and rows(table.read(version=5))[4] == "old"
    first = table.manifest(6)["parts"]["0"]
    assert len([n for n in list_children(spark, f"{table.root}/parts/{first}") if n.startswith("bucket")]) in (7, 8)
    other = BucketedTable(spark, table.root, ["k"])
    assert f"{table.root}/v=5" in other.expire(keep=1) and other.versions() == [5, 6]
