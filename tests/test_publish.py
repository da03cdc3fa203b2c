"""Sales per customer, order versions, header checks and exports of the order table."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from compare import normalize, spark_rows
from quayside.plans import export, jobs, publish
from quayside.plans.feeds import zone


def test_sales_equal_sums_over_both_tables(spark, sf001):
    zips, sales = defaultdict(int), defaultdict(list)
    for row in jobs.all_feeds_load(spark, sf001).collect():
        zips[row.customer_uid] += 1
    for row in jobs.order_csv_load(spark, sf001).collect():
        sales[row.customer_uid].append(row)
    wanted = []
    for uid in (zips.keys() | sales.keys()) - {None}:
        totals = [o.total for o in sales[uid] if o.total is not None]
        dates = [o.order_date for o in sales[uid] if o.order_date]
        wanted.append((uid, zips[uid], len(sales[uid]), sum(totals) if totals else None,
                       min(dates, default=None), max(dates, default=None)))
    found = publish.customer_sales_summary(spark, sf001)
    assert dict(found.dtypes)["total_amount"] == "decimal(22,2)"
    assert spark_rows(found) == normalize(wanted)


def test_current_versions_are_the_upserted_orders(spark, sf001):
    history = publish.order_history(spark, sf001)
    current = history.where("is_current").select("order_id", "customer_uid", "total", "order_date", "status")
    assert spark_rows(current) == spark_rows(jobs.order_upsert(spark, sf001))


def test_order_versions(spark):
    """Order 1 repeats, changes to NULL and returns; order 2 is only stored, order 3 only delivered."""
    day = [dt.datetime(2026, 3, d) for d in range(1, 6)]
    values = "customer_uid string, total decimal(12,2), order_date date, status string"
    stored = spark.createDataFrame([(1, "a", Decimal(5), None, "NEW"), (2, "b", None, None, "NEW")], f"order_id bigint, {values}")
    delivered = spark.createDataFrame(
        [(1, "a", Decimal(5), None, "NEW", day[0], 9, 2), (1, "a", Decimal(5), None, None, day[1], 8, 3),
         (1, "a", Decimal(5), None, "NEW", day[1], 8, 4), (1, "a", Decimal(5), None, "NEW", day[2], 7, 2),
         (3, "c", None, None, "NEW", day[0], 9, 3)],
        f"order_id bigint, {values}, modified_at timestamp, file_id bigint, position int")
    found = publish.order_versions(stored, delivered).select(
        "order_id", "version_no", "status", "valid_from", "valid_to", "is_current").collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == [
        (1, 1, "NEW", None, day[1], False), (1, 2, None, day[1], day[1], False), (1, 3, "NEW", day[1], None, True),
        (2, 1, "NEW", None, None, True), (3, 1, "NEW", day[0], None, True)]


def test_header_check_names_every_reason(spark, sf001):
    """The files are made up for the test."""
    files = {1: ("customers", "csv", ["# note", "customer_unique_id,customer_zip_code_prefix"]),
             2: ("customers", "csv", ["customer_unique_id,customer_unique_id,colour"]),
             3: ("orders", "csv", ["", "# no header"]), 4: ("customers", "xml", []), 5: ("customers", "xlsx", []),
             6: ("orders", "csv", ["order_id,customer_unique_id,order_total,order_date,order_status"])}
    now = dt.datetime(2026, 3, 1)
    z = zone(spark, sf001)
    z = z.with_table("feed_files", spark.createDataFrame(
        [(n, f"landing/{feed}/x{n}.{fmt}", 9, now, now) for n, (feed, fmt, _) in files.items()], z.feed_files.schema))
    z = z.with_table("feed_lines", spark.createDataFrame(
        [(n, at, line) for n, (_, _, lines) in files.items() for at, line in enumerate(lines, 1)], z.feed_lines.schema))
    z = z.with_table("xml_records", spark.createDataFrame(
        [(4, 1, "<customer><unique_id>a</unique_id></customer>"),
         (4, 2, "<customer><customer_uid>a</customer_uid></customer>")], z.xml_records.schema))
    cells = [{"file_id": 5, "cell_ref": ref, "value": value} for ref, value in (("A1", "first_name"), ("B1", "shoe"), ("A2", "x"))]
    z = z.with_table("sheet_cells", spark.createDataFrame(
        [tuple(c.get(name) for name in z.sheet_cells.columns) for c in cells], z.sheet_cells.schema))
    found = {r.file_id: (r.refused, r.reasons) for r in publish.check_headers(z).collect()}
    assert found == {1: (False, ""), 2: (True, "duplicate_target,missing_key,unknown_column"), 3: (True, "missing_key"),
                     4: (True, "duplicate_target"), 5: (True, "unknown_column"), 6: (False, "")}


@pytest.mark.parametrize("fmt", ["csv", " JSON ", "orc", "parquet"])
def test_orders_come_back_from_every_format(spark, tmp_path, fmt):
    rows = [(1, "", Decimal("0.10"), dt.date(1899, 12, 31), " a,\"b\"\r\nc "), (2, None, Decimal("9999999999.99"), None, "é"),
            (3, "x\\", None, dt.date(2026, 3, 29), "\n")]
    orders = spark.createDataFrame(rows, "order_id bigint, customer_uid string, total decimal(12,2), order_date date, status string")
    back = export.export_table(spark, orders, str(tmp_path / "out"), fmt, None)
    assert back.dtypes == orders.dtypes
    assert spark_rows(back) == normalize(rows)


def test_unknown_format_leaves_the_export(spark, tmp_path):
    first = export.write_export(spark.range(3), str(tmp_path / "out"), "json")
    with pytest.raises(Exception, match="nonsense"):
        export.write_export(spark.range(5), str(tmp_path / "out"), "nonsense")
    assert spark.read.json(first).count() == 3
    assert [p.name for p in (tmp_path / "out").iterdir()] == ["v=1"]


def test_order_export_holds_all_orders_in_each_format(spark, sf001):
    found = export.order_export(spark, sf001)
    wanted = spark_rows(zone(spark, sf001).order_store.select("order_id", "customer_uid", "total", "order_date", "status"))
    for fmt in ("csv", "json", "orc", "parquet"):
        assert spark_rows(found.where(found.fmt == fmt).drop("fmt")) == wanted
