"""Field splitting and unquoting of single CSV lines (made-up lines)."""

import pytest
from pyspark.sql import functions as F

from quayside.functions.csv import is_content_line, parse_fields

CASES = [
    ('a,b,c', ["a", "b", "c"]),
    ('"a","b"', ["a", "b"]),
    ('a,,c', ["a", None, "c"]),
    ('a,"",c', ["a", None, "c"]),
    ('a,b,', ["a", "b", None]),
    (',a', [None, "a"]),
    (' a , b ', [" a ", " b "]),
    ('"x, y",z', ["x, y", "z"]),
    ('"say ""hi""",2', ['say "hi"', "2"]),
    ('"",""', [None, None]),
    ('"open,quote', ['"open,quote']),
    ('007,"00123"', ["007", "00123"]),
    ('é,"ü, ñ"', ["é", "ü, ñ"]),
]


@pytest.mark.parametrize("line,expected", CASES)
def test_parse_fields(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(parse_fields(F.col("line"))).first()[0]
    assert got == expected


def test_long_field_does_not_overflow(spark):
    line = "a" * 50_000 + ',"' + "b," * 20_000 + '"'
    got = spark.createDataFrame([(line,)], "line string").select(parse_fields(F.col("line"))).first()[0]
    assert len(got) == 2 and got[0] == "a" * 50_000


def test_content_lines(spark):
    rows = [("",), ("#comment",), (" #not a comment",), ("x",)]
    kept = (spark.createDataFrame(rows, "line string").where(is_content_line(F.col("line")))
            .collect())
    assert [r[0] for r in kept] == [" #not a comment", "x"]
