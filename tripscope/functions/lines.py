"""Expressions that take apart raw bike export lines.

A line is split at every comma, quotes ignored, after its trailing commas
are removed.  Only commas at the very end of the text count as trailing:
a line ending in a comma and a carriage return keeps that comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT

# White space trimmed from coordinate fields: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"
# A time written exactly as yyyy-MM-dd HH:mm:ss.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A comma and a field: quoted up to its closing quote, or anything up to the
# next comma.  Possessive, so that long fields need no backtracking.
COMMA_AND_FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|(?!")[^,]*+)'


def split_fields(value: Column) -> Column:
    """Array of comma-separated fields with trailing empty fields dropped."""
    return F.split(F.rtrim(value, F.lit(",")), ",")


def quoted_fields(value: Column) -> Column:
    """Array of comma-separated fields, quotes respected; NULL for a broken quote.

    Commas inside a quoted field belong to it and two quotes inside mean one.
    A closing quote must be there and end its field.  Empty fields count.
    """
    line = F.concat(F.lit(","), value)
    found = F.regexp_extract_all(line, F.lit(COMMA_AND_FIELD), F.lit(0))
    return F.when(
        line.rlike(rf"\A(?:{COMMA_AND_FIELD})++\z"),
        F.transform(
            found,
            lambda x: F.when(x.startswith(',"'), F.replace(x.substr(F.lit(3), F.length(x) - 3), F.lit('""'), F.lit('"'))).otherwise(
                x.substr(F.lit(2), F.length(x))
            ),
        ),
    )


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (from 0), NULL when the line is shorter."""
    return F.get(fields, index)


def layout_of(fields: Column) -> Column:
    """'current' for 13 fields, 'legacy' for 15, NULL otherwise."""
    n = F.size(fields)
    return (
        F.when(n == CURRENT_LAYOUT["fields"], F.lit(CURRENT_LAYOUT["name"]))
        .when(n == LEGACY_LAYOUT["fields"], F.lit(LEGACY_LAYOUT["name"]))
    )


def is_header(fields: Column) -> Column:
    """True for a header line of either layout (case-sensitive marker test)."""
    n = F.size(fields)
    first = field(fields, 0)
    return (
        (n == CURRENT_LAYOUT["fields"]) & first.contains(CURRENT_LAYOUT["header_marker"])
    ) | ((n == LEGACY_LAYOUT["fields"]) & first.contains(LEGACY_LAYOUT["header_marker"]))


def current_time_texts(fields: Column) -> tuple[Column, Column]:
    """Start and end time text of a current-layout line.

    The end time is cut to the length of the start time, which drops a
    sub-second fraction the start does not have.
    """
    start_i, end_i = CURRENT_LAYOUT["times"]
    start = field(fields, start_i)
    end = F.left(field(fields, end_i), F.length(start))
    return start, end


def legacy_time_texts(fields: Column) -> tuple[Column, Column]:
    """Start and end time text of a legacy line: characters 2 to 20.

    This skips the opening quote and the sub-second fraction.
    """
    start_i, end_i = LEGACY_LAYOUT["times"]
    return (
        F.substring(field(fields, start_i), 2, 19),
        F.substring(field(fields, end_i), 2, 19),
    )


def parse_trip_time(text: Column) -> Column:
    """Zone-less timestamp of ``yyyy-MM-dd HH:mm:ss`` text, else NULL.

    The pattern guard rejects partial forms the cast would accept (such as
    '2021-02'); the cast rejects impossible dates and hours such as
    February 30 or 24:00:00.
    """
    return F.when(text.rlike(TIME_TEXT), text.try_cast("timestamp_ntz"))


def parse_coordinate(text: Column) -> Column:
    """Double of a coordinate field after trimming white space, else NULL."""
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(NUMBER_TEXT), trimmed.try_cast("double"))
