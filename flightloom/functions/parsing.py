"""Validation patterns and type conversion for source text. Malformed input never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightloom.feeds import TIMESTAMP, Feed, Field

# Patterns for valid calendar dates and times of day. They allow a whole file to be validated in a
# single regex pass, without splitting it.
_COMMON_YEAR_MONTH_DAY = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31"
)
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DATE = rf"(?:(?!0000)\d{{4}}-(?:{_COMMON_YEAR_MONTH_DAY})|(?:{_LEAP_YEAR})-02-29)"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

INTEGER = r"-?\d+"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex so that it must match the entire string."""
    return rf"\A(?:{pattern})\z"


def csv_value_pattern(field: Field) -> str:
    """Build a regex for CSV values of the field's type and width. Empty values always match."""
    width = field.width or ""
    if field.type == TIMESTAMP:
        return f"(?:{_DATE} {_TIME})?"
    if field.type == "string":
        return rf"[^,\n]{{0,{width}}}"
    return rf"(?:-?\d{{1,{width}}})?"


def csv_line_pattern(feed: Feed) -> str:
    """Build a regex for CSV lines with a valid value for every column of the feed."""
    return ",".join(map(csv_value_pattern, feed.fields))


def parse_json_value(field: Field, text: Column) -> Column:
    """Cast the text of a JSON value to the field's type, returning null if it cannot be parsed.

    Timestamps must be in ISO format with no time zone and a ``T`` or space separator. Fractional
    numbers are rounded half away from zero.
    """
    if field.type == "string":
        return text
    if field.type == TIMESTAMP:
        iso_pattern = anchor_pattern(rf"{_DATE}[T ]{_TIME}(?:\.\d+)?")
        return F.regexp_extract(text, iso_pattern, 0).try_cast(TIMESTAMP)
    return text.try_cast("decimal(38, 0)").try_cast(field.type)


def json_keys(json_col: str) -> Column:
    """Return the distinct top-level keys of a JSON string column, or null for non-objects."""
    return F.array_distinct(F.json_object_keys(json_col))
