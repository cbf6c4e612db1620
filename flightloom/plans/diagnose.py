"""Read-only data quality diagnostics for a running warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightloom.operators import deliveries, integrity, profile, quality
from flightloom.operators.star import with_flight_id
from flightloom.plans.load import read_landed_documents
from flightloom.plans.warehouse import Warehouse
from flightloom.schema import DIM_FLIGHT, DISRUPTIONS, OPERATIONS


def feed_profile(warehouse: Warehouse) -> DataFrame:
    """Profile every raw column for missing values, spelling variants and dominant default values."""
    return profile.profile_feeds(warehouse.raw_feeds())


def grain_check(warehouse: Warehouse) -> DataFrame:
    """Return flights with more than one row in the operations fact table."""
    read_table = warehouse.curated.snapshot().read
    duplicates = integrity.repeated_flights(read_table(OPERATIONS.name))
    duplicates_with_id = with_flight_id(duplicates, read_table(DIM_FLIGHT.name))
    return duplicates_with_id.select("flight_key", "flight_id", "row_count")


def orphan_check(warehouse: Warehouse) -> DataFrame:
    """Return disruption facts whose flight has no row in the operations fact table."""
    read_table = warehouse.curated.snapshot().read
    orphans = integrity.find_orphans(
        read_table(DISRUPTIONS.name), read_table(OPERATIONS.name)
    )
    return with_flight_id(orphans, read_table(DIM_FLIGHT.name))


def reconciliation(warehouse: Warehouse) -> DataFrame:
    """Reconcile each feed's raw row counts by outcome. Counts balance unless a clean table is stale."""
    return quality.reconcile(
        warehouse.raw_feeds(), warehouse.clean, warehouse.staging_year()
    )


def reject_reasons(warehouse: Warehouse) -> DataFrame:
    """Count the raw rows that fail each validation rule."""
    return quality.count_reject_reasons(warehouse.raw_feeds(), warehouse.staging_year())


def unmatched_references(warehouse: Warehouse) -> DataFrame:
    """Count the clean rows that reference an unknown flight or aircraft."""
    return quality.count_unmatched_references(warehouse.clean)


def unknown_json_keys(warehouse: Warehouse) -> DataFrame:
    """Return the JSON keys in landed documents that are not mapped to a column."""
    return deliveries.find_unknown_keys(read_landed_documents(warehouse.raw))


REPORTS = {
    report.__name__: report
    for report in (
        feed_profile,
        grain_check,
        orphan_check,
        reconciliation,
        reject_reasons,
        unmatched_references,
        unknown_json_keys,
    )
}
