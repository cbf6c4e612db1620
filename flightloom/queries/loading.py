"""Queries that ingest delivered files into raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightloom.feeds import ALERTS, CREW, EVENTS, GATES, Feed
from flightloom.operators import deliveries
from flightloom.operators.cleanse import flatten
from flightloom.operators.frames import union_all
from flightloom.plans import load
from flightloom.plans.warehouse import Warehouse
from flightloom.queries.context import read_staged_deliveries
from flightloom.sources import csv_files, json_files
from flightloom.sources.catalog_tables import append_by_position, replace_table
from flightloom.sources.scratch import scratch_path
from flightloom.sources.store import Store
from flightloom.sources.tables import STAGED_CSV, STAGED_JSON, read_table


def csv_scan(spark: SparkSession, data_dir: str, feed: Feed = CREW) -> DataFrame:
    """Parse a feed's valid CSV files into typed rows with their file name, without writing them."""
    return csv_files.parse_valid_files(
        read_table(spark, data_dir, STAGED_CSV), feed, "file_name"
    )


def typed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivered CSV values that fail column type or width validation, by file and line."""
    return csv_files.list_validation_errors(read_table(spark, data_dir, STAGED_CSV))


def load_csv_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into six raw tables and report each file's load status."""
    raw_store = Warehouse.scratch(spark).raw
    load.load_csv(raw_store, read_table(spark, data_dir, STAGED_CSV))
    return load.build_load_report(raw_store, load.CSV)


def table_append(spark: SparkSession, data_dir: str, feed: Feed = GATES) -> DataFrame:
    """Append a feed's valid CSV files to its Spark catalog table and return the table."""
    table_name = f"scratch_{feed.table}"
    replace_table(
        read_table(spark, data_dir, feed.table),
        table_name,
        scratch_path(spark, table_name),
    )
    delivered_df = csv_files.parse_valid_files(
        read_table(spark, data_dir, STAGED_CSV), feed
    )
    return append_by_position(delivered_df, table_name)


def _load_json(spark: SparkSession, data_dir: str, feed: Feed | None = None) -> Store:
    files = read_table(spark, data_dir, STAGED_JSON)
    raw_store = Warehouse.scratch(spark).raw
    load.load_json(raw_store, files.filter(files.feed == feed.table) if feed else files)
    return raw_store


def json_array_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each element of the delivered JSON arrays as a full document, including unknown keys."""
    return json_files.with_key_count(
        load.read_landed_documents(_load_json(spark, data_dir))
    )


def unknown_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys in delivered documents that map to no column, to detect schema drift."""
    return deliveries.find_unknown_keys(
        load.read_landed_documents(_load_json(spark, data_dir))
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate files that were redelivered under a new name and are thus double-counted."""
    return deliveries.resent_files(
        union_all(read_staged_deliveries(spark, data_dir).values())
    )


def delivery_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of records at file arrival, per feed and day."""
    files = read_staged_deliveries(spark, data_dir)
    return deliveries.compute_freshness(files[load.CSV], files[load.JSON])


def json_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered JSON files and report corrupt files and malformed documents per file."""
    return load.build_load_report(_load_json(spark, data_dir), load.JSON)


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered status events and return them as typed rows, one per tag."""
    return flatten(
        _load_json(spark, data_dir, EVENTS).read(EVENTS.table, EVENTS.schema), EVENTS
    )


def load_alert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered disruption alerts and return them as typed rows."""
    return flatten(
        _load_json(spark, data_dir, ALERTS).read(ALERTS.table, ALERTS.schema), ALERTS
    )


def _union_delivered_documents(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    raw_store = _load_json(spark, data_dir, feed)
    load.rebuild_typed_table(raw_store, feed)
    return flatten(
        union_all(
            [read_table(spark, data_dir, feed.table), raw_store.read(feed.table)]
        ),
        feed,
    )


def shred_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union existing status events with those rebuilt from landed documents, and flatten them."""
    return _union_delivered_documents(spark, data_dir, EVENTS)


def shred_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union existing alerts with those rebuilt from landed documents, and flatten them."""
    return _union_delivered_documents(spark, data_dir, ALERTS)
