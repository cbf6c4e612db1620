"""Read and validate delivered CSV files.

The format is simple: lines end in LF or CRLF, the header and empty lines are skipped, every comma
is a delimiter, quoting is not supported, and fields map to columns by position. Empty fields are
null, and whitespace is preserved.

The input has one row per file with ``file_name``, ``feed`` and ``content``. Each file is validated
and split within that row, so rejecting an entire file requires no shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.feeds import CSV_FEEDS, TIMESTAMP, Feed
from flightloom.functions.choices import value_by_feed
from flightloom.functions.parsing import (
    INTEGER,
    csv_line_pattern,
    csv_value_pattern,
    anchor_pattern,
)


def _count_lines(other_than: str = "") -> Column:
    """Count the non-empty data lines in ``content`` that do not match the ``other_than`` regex."""
    return F.regexp_count(
        "content", F.lit(rf"\n(?!(?:{other_than})?(?:\r?\n|\z))")
    ).cast("bigint")


def _count_bad_lines(feed: Feed) -> Column:
    return _count_lines(other_than=csv_line_pattern(feed))


def _is_good_line(feed: Feed) -> Column:
    return F.col("line").rlike(anchor_pattern(csv_line_pattern(feed)))


def _explode_data_lines(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per data ``line`` with its ``line_number``, where the header is line 1."""
    return (
        files_df.select(
            *keep_cols,
            F.posexplode(F.split("content", r"\r?\n")).alias("index", "line"),
        )
        .filter("index > 0 AND line != ''")
        .selectExpr(*keep_cols, "index + 1L AS line_number", "line")
    )


def _parse_lines(lines_df: DataFrame, feed: Feed, *keep_cols: str) -> DataFrame:
    cast_exprs = (
        f"try_cast(nullif(get(fields, {position}), '') AS {field.type}) AS {field.name}"
        for position, field in enumerate(feed.fields)
    )
    # Wrapping the split in explode stops Spark from re-evaluating it for each downstream filter.
    fields = F.explode(F.array(F.split("line", ",")))
    return lines_df.select(*keep_cols, fields.alias("fields")).selectExpr(
        *keep_cols, *cast_exprs
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Add ``rows_parsed`` and ``bad_rows`` per file. All lines of an unknown feed count as bad."""
    bad_rows = F.coalesce(value_by_feed(CSV_FEEDS, _count_bad_lines), "rows_parsed")
    return files_df.withColumn("rows_parsed", _count_lines()).withColumn(
        "bad_rows", bad_rows
    )


def parse_typed_rows(
    files_df: DataFrame, feed: Feed, *keep_cols: str, rebalance: bool = False
) -> DataFrame:
    """Parse already validated files into typed rows, with the ``keep_cols`` columns first.

    ``rebalance`` repartitions the lines before parsing, to spread a large file across tasks.
    """
    lines_df = _explode_data_lines(files_df, *keep_cols)
    if rebalance:
        lines_df = lines_df.repartition(*keep_cols, "line_number")
    return _parse_lines(lines_df, feed, *keep_cols)


def parse_valid_files(files_df: DataFrame, feed: Feed, *keep_cols: str) -> DataFrame:
    """Parse a feed's files into typed rows, skipping any file that contains an invalid line."""
    valid_df = files_df.filter(
        (F.col("feed") == feed.table) & (_count_bad_lines(feed) == 0)
    )
    return parse_typed_rows(valid_df, feed, *keep_cols)


def _declared_columns(spark: SparkSession) -> DataFrame:
    """Build a lookup table with one row per CSV feed column (a few dozen in total)."""
    column_specs = [
        {
            "feed": feed.table,
            "position": position,
            "column_name": field.name,
            "type": field.type,
            "pattern": anchor_pattern(csv_value_pattern(field)),
        }
        for feed in CSV_FEEDS
        for position, field in enumerate(feed.fields)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(column_specs))


def list_validation_errors(files_df: DataFrame) -> DataFrame:
    """Return one row per validation error in the files of the six CSV feeds, for senders to fix.

    A line with the wrong number of fields gets a single ``FIELD_COUNT`` error. Otherwise each value
    can fail with ``BAD_TIMESTAMP``, ``BAD_NUMBER`` or ``TOO_WIDE``. Only invalid lines are split.
    """
    invalid_files_df = files_df.filter(value_by_feed(CSV_FEEDS, _count_bad_lines) > 0)
    lines_df = _explode_data_lines(invalid_files_df, "file_name", "feed")
    fields = F.split("line", ",")
    field_count_matches = F.size(fields) == value_by_feed(
        CSV_FEEDS, lambda feed: len(feed.fields)
    )
    values_df = lines_df.filter(~value_by_feed(CSV_FEEDS, _is_good_line)).select(
        "*",
        F.posexplode_outer(F.when(field_count_matches, fields)).alias(
            "position", "value"
        ),
    )
    error_code = (
        F.when(F.isnull("position"), "FIELD_COUNT")
        .when(F.regexp_like("value", "pattern"), None)
        .when(F.col("type") == TIMESTAMP, "BAD_TIMESTAMP")
        .when(
            (F.col("type") == "string") | F.col("value").rlike(anchor_pattern(INTEGER)),
            "TOO_WIDE",
        )
        .otherwise("BAD_NUMBER")
    )
    column_specs_df = F.broadcast(_declared_columns(files_df.sparkSession))
    return (
        values_df.join(column_specs_df, ["feed", "position"], "left")
        .select(
            "file_name",
            "line_number",
            "column_name",
            error_code.alias("fault"),
            "value",
        )
        .dropna(subset="fault")
    )


def scan_csv(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed's bulk exports of any size in parallel, failing on any invalid line.

    Lines are read whole and validated here, because Spark's ``FAILFAST`` mode does not enforce
    field widths and misses errors in columns that a query does not select.
    """
    lines_df = spark.read.csv(
        path, "line string", header=True, sep="\x00\x01", quote=""
    )
    bad_line_error = F.raise_error(F.concat(F.lit(f"Bad {feed.table} line: "), "line"))
    validated_df = lines_df.filter(
        F.when(_is_good_line(feed), True).otherwise(bad_line_error)
    )
    return _parse_lines(
        validated_df.select("_metadata.file_name", "line"), feed, "file_name"
    )
