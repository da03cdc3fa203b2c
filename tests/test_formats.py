"""XML and workbook records, and export round trips, on made-up rows."""

from pyspark.sql import functions as F

from quayside.plans.export import export_table
from quayside.sources.sheet_feed import scan_sheets
from quayside.sources.xml_feed import scan_xml


def test_xml_values(spark):
    # Made-up customer records exercising CDATA, entities, layout white space and empties.
    xml = ("<customer>\n  <unique_id>\n    abc\n  </unique_id>\n  <zip>01151</zip>\n"
           "  <address><![CDATA[ 1 <main> st ]]></address>\n  <city> lead</city>\n"
           "  <country>a &amp; b</country>\n  <first_name/>\n  <last_name>\n  </last_name>\n</customer>")
    files = spark.createDataFrame([(1,)], "file_id long")
    recs = spark.createDataFrame([(1, 1, xml)], "file_id long, record_no int, xml string")
    r = scan_xml(files, recs).first()
    assert (r.unique_id, r.zip, r.address, r.city, r.country, r.customer_id, r.first_name, r.last_name) == \
        ("abc", "01151", " 1 <main> st ", " lead", "a & b", None, None, None)


def test_sheet_rows(spark):
    cells = [(1, "s", "A1", "s", "customer_unique_id"), (1, "s", "B1", "s", "customer_zip_code_prefix"),
             (1, "s", "A2", "s", "u1"), (1, "s", "B2", "n", "1151"),
             (1, "s", "B4", "s", "00200"), (1, "s", "C3", "s", "orphan cell"),
             (2, "s", "A1", "s", "customer_unique_id"), (2, "s", "A2", "s", "x")]
    df = spark.createDataFrame(cells, "file_id long, sheet string, cell_ref string, value_type string, value string")
    files = spark.createDataFrame([(1,)], "file_id long")
    got = {(r.row_no, r.customer_unique_id, r.customer_zip_code_prefix)
           for r in scan_sheets(files, df).collect()}
    assert got == {(2, "u1", "1151"), (3, None, None), (4, None, "00200")}


def test_export_round_trips(spark, tmp_path):
    rows = [("u1", "00123", "c1", None, "", " lead", "trail ", None),
            ("u2", "0", "c2", "x\ny", 'q"q', "é", "é", ""),
            ("u3", " 1", "c3", "a,b", None, "", "  ", " sp ")]
    df = spark.createDataFrame(rows, "customer_uid string, zipcode_prefix string, customer_id string, "
                                     "fname string, lname string, address string, city string, country string")
    for fmt in ("csv", "parquet"):
        back = export_table(spark, df, str(tmp_path / fmt), fmt)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
        parts = {p.name for p in (tmp_path / fmt / "v=1").iterdir() if p.name.startswith("part_country=")}
        assert len(parts) == 3
