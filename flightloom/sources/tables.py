"""Read tables from a data folder, each stored as a file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightloom.feeds import FEEDS, Feed

FeedReader = Callable[[Feed], DataFrame]
"""Reads a feed's raw rows on demand, so that a job only accesses the feeds it needs."""

TableReader = Callable[[str], DataFrame]
"""Reads a table by name."""

STAGED_CSV = "staged_csv_files"
STAGED_JSON = "staged_json_files"
LEXICON = "sentiment_lexicon"
GLOSSARY = "translation_glossary"

MAX_CYCLE_BYTES = 256 * 2**30
"""Input limit per micro-batch, so that a stream stopped in a large backlog loses little progress."""

DELIVERY_SCHEMA = (
    "file_name string, feed string, arrived_ts timestamp_ntz, content string"
)

SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS},
    STAGED_CSV: DELIVERY_SCHEMA,
    STAGED_JSON: DELIVERY_SCHEMA,
    LEXICON: "term string, weight int",
    GLOSSARY: "term string, from_lang string, to_lang string, replacement string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_feeds(spark: SparkSession, data_dir: str) -> FeedReader:
    """Return a reader for the raw feeds in the data folder."""
    return lambda feed: read_table(spark, data_dir, feed.table)


def stream_files(
    spark: SparkSession, pattern: str, schema: str, kind: str = "parquet"
) -> DataFrame:
    """Stream existing and future files that match a glob pattern."""
    # By default Spark ignores late-arriving files whose modification time is over a week old.
    return spark.readStream.load(
        pattern, kind, schema, maxBytesPerTrigger=MAX_CYCLE_BYTES, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream the existing and future files of a table in the data folder."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return stream_files(spark, table_path(data_dir, "{" + table + "}"), SCHEMAS[table])
