"""Rename semantics, type fitness and row rules on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from quayside.functions.types import cast_fitting, fits
from quayside.operators.rename import rename_columns, rename_header
from quayside.operators.validate import failed_rules, null_keys
from quayside.sources.config import Rule, TargetColumn, TargetSchema


@pytest.mark.parametrize("mapping,expected", [
    ({"a": "x"}, ["x", "b", "c"]),
    ({"a": "b", "b": "a"}, ["b", "a", "c"]),
    ({"a": "b", "b": "x"}, ["b", "x", "c"]),
    ({"A": "x", "z": "y"}, ["a", "b", "c"]),
])
def test_rename_columns(spark, mapping, expected):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert rename_columns(df, mapping).columns == expected


def test_rename_collision_raises(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "b"})


def test_rename_header_is_simultaneous(spark):
    df = spark.createDataFrame([(["a", "b", "c", None],)], "h array<string>")
    got = df.select(rename_header(F.col("h"), {"a": "b", "b": "a", "c": "c2"})).first()[0]
    assert got == ["b", "a", "c2", None]


@pytest.mark.parametrize("value,dtype,ok", [
    ("12", "bigint", True), (" -12 ", "bigint", True), ("+7", "bigint", True),
    ("1.5", "bigint", False), ("9223372036854775808", "bigint", False), ("1e3", "bigint", False),
    ("12.50", "decimal(12,2)", True), ("-0.5", "decimal(12,2)", True), (" 3 ", "decimal(12,2)", True),
    ("1,234.50", "decimal(12,2)", False), ("n/a", "decimal(12,2)", False), ("1.234", "decimal(12,2)", False),
    ("12345678901.00", "decimal(12,2)", False), ("+1.00", "decimal(12,2)", False),
    ("2026-02-28", "date", True), ("2026-02-30", "date", False), ("03/15/2026", "date", False),
    ("2026-2-3", "date", False), (" 2026-02-28", "date", False), (None, "date", True),
    ("anything", "string", True),
])
def test_type_fitness(spark, value, dtype, ok):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(fits(F.col("v"), dtype)).first()[0] is ok


def test_cast_fitting(spark):
    df = spark.createDataFrame([(" 42 ", "12.5", "2026-01-31", "bad")], "a string, b string, c string, d string")
    row = df.select(cast_fitting(F.col("a"), "bigint"), cast_fitting(F.col("b"), "decimal(12,2)"),
                    cast_fitting(F.col("c"), "date"), cast_fitting(F.col("d"), "bigint")).first()
    assert row[0] == 42 and str(row[1]) == "12.50" and str(row[2]) == "2026-01-31" and row[3] is None


RULES = [
    Rule("r_req", 1, "uid", "required", None),
    Rule("r_hex", 2, "uid", "pattern", "^[0-9a-f]{4}$"),
    Rule("r_len", 3, "addr", "max_length", "3"),
    Rule("r_min", 4, "total", "min", "0"),
    Rule("r_in", 5, "status", "allowed", "A|B"),
]


@pytest.mark.parametrize("row,expected", [
    (("ab12", "xyz", "1.00", "A"), ""),
    ((None, None, None, None), "r_req"),
    (("AB12", "abcd", "-1", "a"), "r_hex,r_len,r_min,r_in"),
    (("ab12\n", "ñño", "0", "B"), "r_hex"),
    ((" ab12", "", "0.00", "B "), "r_hex,r_in"),
])
def test_failed_rules(spark, row, expected):
    df = spark.createDataFrame([row], "uid string, addr string, total string, status string")
    cols = {c: F.col(c) for c in df.columns}
    assert df.select(failed_rules(RULES, cols)).first()[0] == expected


def test_null_keys(spark):
    target = TargetSchema("t", (TargetColumn("k1", "string", False, 1), TargetColumn("v", "string", True, None),
                                TargetColumn("k2", "string", False, 2)))
    df = spark.createDataFrame([(None, "x", None), ("a", None, " ")], "k1 string, v string, k2 string")
    cols = {c: F.col(c) for c in df.columns}
    assert [r[0] for r in df.select(null_keys(target, cols)).collect()] == ["k1,k2", ""]
