"""XML, workbook and all-format loads: keys stay unique and formats agree."""

from pyspark.sql import functions as F

from compare import spark_rows
from quayside.plans import loads
from quayside.session import new_work_dir
from quayside.sources.tables import LandingZone


def _keys(df):
    return df.select("customer_uid", "zipcode_prefix")


def test_single_format_loads_keep_keys_unique_and_store_rows(spark, sf001):
    zone = LandingZone(spark, sf001)
    store_keys = _keys(zone.customer_store)
    for make in (loads.customer_xml_load, loads.customer_xlsx_load, loads.all_feeds_load):
        table = make(zone, new_work_dir(spark, "fmt")).run()
        assert table.count() == _keys(table).distinct().count()
        assert store_keys.subtract(_keys(table)).count() == 0


def test_all_formats_equal_single_format_where_keys_do_not_overlap(spark, sf001):
    zone = LandingZone(spark, sf001)
    per_format = {}
    for name, make in (("csv", loads.customer_csv_load), ("xml", loads.customer_xml_load),
                       ("xlsx", loads.customer_xlsx_load)):
        job = make(zone, new_work_dir(spark, "single"))
        accepted = job.batch().where(F.col("reasons") == "")
        per_format[name] = (set(map(tuple, _keys(accepted).distinct().collect())), spark_rows(job.run()))
    combined = {(r[0], r[1]): r for r in spark_rows(loads.all_feeds_load(zone, new_work_dir(spark, "all")).run())}
    for name, (keys, rows) in per_format.items():
        others = set().union(*[k for n, (k, _) in per_format.items() if n != name])
        for row in rows:
            key = (row[0], row[1])
            if key in keys and key not in others:
                assert combined[key] == row
