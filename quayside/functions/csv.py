"""Column expressions that parse one CSV line into fields, JVM-side.

A line is split at commas outside double quotes. A field wrapped in quotes
loses them and a doubled quote inside becomes one; unquoted fields keep their
spaces. An empty field, quoted or not, becomes NULL. A quote that is never
closed runs to the end of the line, as in a quoted field.

The split is one ``regexp_extract_all`` with possessive quantifiers, so long
fields (addresses of thousands of characters) neither backtrack nor recurse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a comma, then any run of quoted segments and unquoted
# characters other than commas and quotes. The line is matched with a comma
# prepended, so every match consumes its separator and no match is empty
# (an empty match would make the matcher step over the next comma).
FIELD_PATTERN = r',((?:"[^"]*+(?:"|$)|[^,"]++)*+)'
QUOTED_PATTERN = r'^"((?s).*)"$'


def raw_fields(line: Column) -> Column:
    """The fields of ``line`` as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def clean_field(field: Column) -> Column:
    """Strip one field's quotes, undouble inner quotes, and turn '' into NULL."""
    unquoted = F.when(
        field.rlike(QUOTED_PATTERN),
        F.replace(F.regexp_extract(field, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"')),
    ).otherwise(field)
    return F.nullif(unquoted, F.lit(""))


def parse_fields(line: Column) -> Column:
    """``array<string>`` of the line's field values."""
    return F.transform(raw_fields(line), clean_field)


def is_content_line(line: Column) -> Column:
    """Lines a CSV reader keeps: not empty and not a '#' comment."""
    return (line != "") & ~line.startswith("#")


def field_at(fields: Column, header: Column, name: str) -> Column:
    """The value under header ``name``; NULL when the header lacks the name or
    the record is too short for it."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.get(fields, (pos - 1).cast("int")))
