"""Split delivered JSON arrays into documents, and shred the documents into typed rows.

Each document keeps its original text, so nothing is lost, even numbers that overflow every type.
Keys are case-sensitive, and unknown keys stay in the document. Numbers may be quoted. In a string
column, non-string values are serialized as compact JSON.
"""

from __future__ import annotations

import json
import re
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.feeds import JSON_FEEDS, Feed, Field
from flightloom.functions.choices import value_by_feed
from flightloom.functions.parsing import json_keys, parse_json_value

PARSING_SETTINGS = {
    # JSON allows duplicate keys, and the last value is used. Spark rejects them by default.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Each row is a whole file, and a Python worker needs several times its batch size in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

WHOLE_DOCUMENT = "$"
"""Sentinel in ``unreadable`` for a document too large or too deeply nested for Spark to parse."""

_ARRAY_START = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*")
_COMMA = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")
_ARRAY_END = re.compile(r"[ \t\r\n]*\][ \t\r\n]*")


def _split_json_array(content: str) -> list[str] | None:
    """Return each element's raw text, or ``None`` if ``content`` is not exactly one JSON array."""
    # Keep numbers as strings to avoid Python's digit limit. int() rejects NaN and Infinity.
    decode = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=int
    ).raw_decode
    if not (delimiter := _ARRAY_START.match(content)):
        return None
    elements, end = [], delimiter.end()
    while delimiter and not _ARRAY_END.fullmatch(content, end):
        try:
            _, end = decode(content, delimiter.end())
        except (ValueError, RecursionError):
            return None
        elements.append(content[delimiter.end() : end])
        delimiter = _COMMA.match(content, end)
    return elements if _ARRAY_END.fullmatch(content, end) else None


def split_documents(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per array element.

    ``position`` is 1-based and ``src`` is the element's raw text. ``well_formed`` indicates whether
    the file is exactly one JSON array. A malformed file or an empty array produces one row with a
    null position, so that it can be reported. Element boundaries are found in Python because
    Spark's JSON functions all re-serialize their output.
    """

    @F.arrow_udf("array<string>")
    def extract_elements(contents: pa.Array) -> pa.Array:
        return pa.array(
            (_split_json_array(text.as_py()) for text in contents),
            pa.list_(pa.string()),
        )

    keep_cols = [column for column in files_df.columns if column != "content"]
    well_formed = F.isnotnull("elements").alias("well_formed")
    return (
        files_df.select(
            *keep_cols, extract_elements(F.make_valid_utf8("content")).alias("elements")
        )
        .select(
            *keep_cols,
            well_formed,
            F.posexplode_outer("elements").alias("index", "src"),
        )
        .selectExpr(*keep_cols, "well_formed", "index + 1L AS position", "src")
    )


def _with_parsed_json(documents_df: DataFrame) -> DataFrame:
    # Wrapping the parse in explode stops Spark from re-evaluating it for each downstream use.
    return documents_df.withColumn(
        "_parsed", F.explode_outer(F.array(F.try_parse_json("src")))
    )


def _unreadable_keys(feed: Feed) -> Column:
    def name_if_unreadable(field: Field) -> Column:
        text = F.try_variant_get("_parsed", f"$.{field.name}", "string")
        return F.when(
            parse_json_value(field, text).isNull() & text.isNotNull(), field.name
        )

    document_error = F.when(F.isnull("_parsed") & F.isnotnull("src"), WHOLE_DOCUMENT)
    field_errors = (
        name_if_unreadable(field) for field in feed.fields if field.type != "string"
    )
    return F.array_compact(F.array(document_error, *field_errors))


def flag_unreadable(documents_df: DataFrame) -> DataFrame:
    """Add ``unreadable``, an array of the numeric or timestamp keys whose values fail to parse."""
    unreadable_keys = F.coalesce(value_by_feed(JSON_FEEDS, _unreadable_keys), F.array())
    return (
        _with_parsed_json(documents_df)
        .withColumn("unreadable", unreadable_keys)
        .drop("_parsed")
    )


def shred(documents_df: DataFrame, feed: Feed, *keep_cols: str) -> DataFrame:
    """Parse documents with no ``unreadable`` keys into raw feed rows, with ``keep_cols`` first."""
    string_schema = ", ".join(
        replace(field, type="string").ddl for field in feed.fields
    )
    return (
        _with_parsed_json(documents_df.filter(F.size("unreadable") == 0))
        .select(
            *keep_cols,
            F.try_variant_get("_parsed", "$", f"struct<{string_schema}>").alias("text"),
        )
        .select(
            *keep_cols,
            *(
                parse_json_value(f, F.col(f"text.{f.name}")).alias(f.name)
                for f in feed.fields
            ),
        )
    )


def with_key_count(documents_df: DataFrame) -> DataFrame:
    """Add ``key_count``, the number of top-level keys in each document that is a JSON object."""
    return documents_df.withColumn("key_count", F.array_size(json_keys("src")))
