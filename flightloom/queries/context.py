"""Shared inputs and setup helpers for the queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flightloom.operators.cleanse import CleanFeedProvider, make_clean_feed_provider
from flightloom.plans.curated import build_star
from flightloom.plans.load import CSV, JSON
from flightloom.plans.warehouse import SCRATCH_PREFIX, Warehouse
from flightloom.schema import CURATED_TABLES
from flightloom.sources.tables import (
    STAGED_CSV,
    STAGED_JSON,
    TableReader,
    read_feeds,
    read_table,
)

AS_OF = datetime(2026, 6, 1)
"""The reporting timestamp for all queries, fixed so that results are reproducible."""

STAGED_TABLES = {CSV: STAGED_CSV, JSON: STAGED_JSON}


def read_clean_feeds(spark: SparkSession, data_dir: str) -> CleanFeedProvider:
    """Return a provider that cleanses the data directory's feeds on read."""
    return make_clean_feed_provider(read_feeds(spark, data_dir), AS_OF.year)


def read_staged_deliveries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the data directory's delivered files, keyed by file format."""
    return {
        file_format: read_table(spark, data_dir, table)
        for file_format, table in STAGED_TABLES.items()
    }


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, catalog_prefix: str = SCRATCH_PREFIX
) -> Warehouse:
    """Create a scratch warehouse with the data directory's feeds attached as raw history."""
    warehouse = Warehouse.scratch(spark, catalog_prefix)
    warehouse.attach_history(data_dir)
    return warehouse


def materialize_star(spark: SparkSession, data_dir: str, *tables: str) -> TableReader:
    """Materialize the given curated tables (all by default) and return a reader for them."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    raw = warehouse.raw_feeds()
    return build_star(warehouse.curated, raw, AS_OF.year, tables or CURATED_TABLES).read
