"""Staging queries for clean rows, rejected rows and row count reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flightloom import feeds
from flightloom.feeds import FLIGHTS, Feed
from flightloom.operators import audit, cleanse, profile, quality
from flightloom.plans.catalog import Catalog
from flightloom.plans.staging import (
    append_audit,
    build_staging,
    merge_flights,
    rebuild_schedule_history,
)
from flightloom.plans.warehouse import Warehouse
from flightloom.queries.context import AS_OF, read_clean_feeds, create_scratch_warehouse
from flightloom.schema import AUDIT_TABLE
from flightloom.sources.catalog_tables import replace_table
from flightloom.sources.csv_files import parse_valid_files
from flightloom.sources.scratch import scratch_path
from flightloom.sources.tables import STAGED_CSV, read_feeds, read_table


def _clean(
    spark: SparkSession, data_dir: str, feed: Feed, year: int = AS_OF.year
) -> DataFrame:
    return cleanse.clean(read_table(spark, data_dir, feed.table), feed, year)


def _read_rejected_rows(
    spark: SparkSession, data_dir: str, feed: Feed, year: int = AS_OF.year
) -> DataFrame:
    return cleanse.get_rejected_rows(
        read_table(spark, data_dir, feed.table), feed, year
    )


def clean_aircraft(
    spark: SparkSession, data_dir: str, current_year: int = AS_OF.year
) -> DataFrame:
    """Return aircraft records with an id, a status and a build year before the current year."""
    return _clean(spark, data_dir, feeds.AIRCRAFT, current_year)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scheduled flights, keeping the valid version with the latest departure."""
    return _clean(spark, data_dir, FLIGHTS)


def clean_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crew assignments with an id, a flight, a role and a positive duty duration."""
    return _clean(spark, data_dir, feeds.CREW)


def clean_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gate allocations and changes for flights whose id starts with ``FL``."""
    return _clean(spark, data_dir, feeds.GATES)


def clean_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnaround logs with a positive duration and a ready or at-risk status."""
    return _clean(spark, data_dir, feeds.TURNAROUNDS)


def clean_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maintenance records with both an event id and an aircraft id."""
    return _clean(spark, data_dir, feeds.MAINTENANCE)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status events with an event id, a flight id and a valid status, one row per tag."""
    return _clean(spark, data_dir, feeds.EVENTS)


def clean_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts with an id, a flight and an airport."""
    return _clean(spark, data_dir, feeds.ALERTS)


def rejected_aircraft(
    spark: SparkSession, data_dir: str, current_year: int = AS_OF.year
) -> DataFrame:
    """Return records of aircraft missing an id or status, or built in the current year or later."""
    return _read_rejected_rows(spark, data_dir, feeds.AIRCRAFT, current_year)


def rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight versions that are superseded, lack an id, or do not arrive after departure."""
    return _read_rejected_rows(spark, data_dir, FLIGHTS)


def rejected_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crew assignments with a missing id, flight or role, or an invalid duty time range."""
    return _read_rejected_rows(spark, data_dir, feeds.CREW)


def rejected_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gate allocations with a missing id, or an invalid flight id prefix or status."""
    return _read_rejected_rows(spark, data_dir, feeds.GATES)


def rejected_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnaround logs with a missing id, an invalid time range or an invalid status."""
    return _read_rejected_rows(spark, data_dir, feeds.TURNAROUNDS)


def rejected_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maintenance records with a missing event id or aircraft id."""
    return _read_rejected_rows(spark, data_dir, feeds.MAINTENANCE)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status events with a missing id or the unknown status, one row per tag."""
    return _read_rejected_rows(spark, data_dir, feeds.EVENTS)


def rejected_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts with a missing id, flight or airport."""
    return _read_rejected_rows(spark, data_dir, feeds.ALERTS)


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: missing values, variant spellings and dominant defaults."""
    return profile.profile_feeds(read_feeds(spark, data_dir))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each validation rule, per feed."""
    return quality.count_reject_reasons(read_feeds(spark, data_dir), AS_OF.year)


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean rows unmatched in star schema joins, and those id normalization would recover."""
    return quality.count_unmatched_references(read_clean_feeds(spark, data_dir))


def table_replace(
    spark: SparkSession, data_dir: str, feed: Feed = feeds.TURNAROUNDS
) -> DataFrame:
    """Create or replace a Spark catalog table with a feed's clean rows and return the table."""
    table_name = f"scratch_{feed.clean_table}"
    return replace_table(
        _clean(spark, data_dir, feed), table_name, scratch_path(spark, table_name)
    )


def staging_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight clean tables, register eight reject views and reconcile both with the input.

    Both remain queryable under names such as ``scratch_only_stg.rejected_gates``.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, "scratch_only_")
    raw_feeds = warehouse.raw_feeds()
    build_staging(warehouse, raw_feeds, AS_OF.year)
    Catalog.register(warehouse)
    return quality.reconcile(raw_feeds, warehouse.clean, AS_OF.year)


def load_audit(
    spark: SparkSession, data_dir: str, load_ts: datetime = AS_OF
) -> DataFrame:
    """Append raw, clean and rejected flight counts to the audit log and return the log."""
    audit_store = Warehouse.scratch(spark).audit
    append_audit(audit_store, read_table(spark, data_dir, FLIGHTS.table), load_ts)
    return audit_store.read(AUDIT_TABLE)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five-minute audit log from the arrival times of the delivered flight files."""
    files = read_table(spark, data_dir, STAGED_CSV).filter(f"feed = '{FLIGHTS.table}'")
    delivered_df = parse_valid_files(files, FLIGHTS, "arrived_ts")
    return audit.replay_audit(
        read_table(spark, data_dir, FLIGHTS.table), delivered_df, files
    )


def merge_flight_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean flights, upsert the delivered schedule files and report the changes."""
    warehouse = Warehouse.scratch(spark)
    build_staging(warehouse, read_feeds(spark, data_dir), AS_OF.year, [FLIGHTS])
    delivered_df = parse_valid_files(read_table(spark, data_dir, STAGED_CSV), FLIGHTS)
    return merge_flights(warehouse.staging(FLIGHTS), delivered_df)


def flight_schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each clean flight with its validity period (SCD Type 2)."""
    delivered_df = parse_valid_files(
        read_table(spark, data_dir, STAGED_CSV), FLIGHTS, "arrived_ts"
    )
    versions = read_table(spark, data_dir, FLIGHTS.table).unionByName(
        delivered_df, True
    )
    return rebuild_schedule_history(Warehouse.scratch(spark).schedule_history, versions)
