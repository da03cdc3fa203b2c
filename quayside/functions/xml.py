"""Column expressions for XML record text.

Spark's built-in ``from_xml`` parses each record; values come back verbatim
(entities decoded, CDATA taken literally) because surrounding white space is
kept. :func:`xml_text` then applies the feed's rule for layout white space: at
either end of a value, a run of white space that holds a line break is
indentation and goes; a run without one is data and stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

_LEADING_LAYOUT = r"^[ \t\r\n\f\x0B]*[\r\n][ \t\r\n\f\x0B]*"
_TRAILING_LAYOUT = r"[ \t\r\n\f\x0B]*[\r\n][ \t\r\n\f\x0B]*$"


def parse_record(xml: Column, fields: list[str]) -> Column:
    """A struct with one string field per child element name."""
    schema = ", ".join(f"`{name}` STRING" for name in fields)
    return F.from_xml(xml, schema, XML_OPTIONS)


def xml_text(value: Column) -> Column:
    """Strip layout white space at both ends; an empty value becomes NULL."""
    stripped = F.regexp_replace(F.regexp_replace(value, _LEADING_LAYOUT, ""), _TRAILING_LAYOUT, "")
    return F.nullif(stripped, F.lit(""))


def child_names(xml: Column) -> Column:
    """Distinct element names directly under the record's root element."""
    inner = F.regexp_replace(F.regexp_replace(xml, r"^\s*<[^>]*>", ""), r"</[^>]*>\s*$", "")
    # Drop CDATA sections and nested content is not expected; start tags only.
    no_cdata = F.regexp_replace(inner, r"<!\[CDATA\[(?s).*?\]\]>", "")
    names = F.regexp_extract_all(no_cdata, F.lit(r"<([A-Za-z_][A-Za-z0-9_.\-]*)[\s/>]"), 1)
    return F.array_distinct(names)
