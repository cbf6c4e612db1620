"""Batch pipelines that build and refresh the star schema and its views from source files."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Row

from flightloom.feeds import FEEDS, FLIGHTS
from flightloom.operators.frames import with_labels, row_count, union_all
from flightloom.operators.integrity import integrity_report
from flightloom.operators.kpis import KPI_VIEWS
from flightloom.plans.catalog import Catalog
from flightloom.plans.curated import build_star, refresh_star
from flightloom.plans.load import load_files
from flightloom.plans.staging import append_audit, build_staging
from flightloom.plans.warehouse import Warehouse
from flightloom.schema import (
    DEFAULT_CALENDAR,
    DISRUPTIONS,
    OPERATIONS,
    STAR_TABLES,
    Calendar,
)
from flightloom.session import concurrently, run_concurrently

logger = logging.getLogger(__name__)

RELATIONS = (
    *(("stg", name) for feed in FEEDS for name in (feed.clean_table, feed.reject_view)),
    *(("curated", name) for name in (*STAR_TABLES, *KPI_VIEWS)),
)


def build_warehouse(
    warehouse: Warehouse,
    deliveries: Mapping[str, DataFrame],
    as_of: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> Row:
    """Load new files, rebuild the staging and curated layers, and register them in the catalog.

    Rejected files are recorded in ``raw.load_history`` and rejected documents in
    ``raw.unreadable_documents``. Returns the result of ``check_star``. Each step is committed
    separately, so an interrupted job can safely be rerun.
    """
    load_files(warehouse.raw, deliveries)
    raw = warehouse.raw_feeds()
    build_staging(warehouse, raw, as_of.year, raw_commit=raw.loads.number)
    staged = warehouse.clean
    run_concurrently(
        warehouse.spark,
        lambda: build_star(
            warehouse.curated, raw, as_of.year, calendar=calendar, staged=staged
        ),
        lambda: append_audit(warehouse.audit, raw(FLIGHTS), as_of),
        lambda: Catalog.register(warehouse),
    )
    return check_star(warehouse)


def refresh_warehouse(warehouse: Warehouse, deliveries: Mapping[str, DataFrame]) -> Row:
    """Load new files and refresh the star schema, preserving existing surrogate keys.

    The staging layer is updated separately by streaming jobs.
    """
    load_files(warehouse.raw, deliveries)
    refresh_star(warehouse.curated, warehouse.raw_feeds())
    _, checks = run_concurrently(
        warehouse.spark,
        lambda: Catalog.register(warehouse),
        lambda: check_star(warehouse),
    )
    return checks


def check_star(warehouse: Warehouse) -> Row:
    """Run grain and orphan checks on the stored star schema. Violations are logged, not raised."""
    snapshot = warehouse.curated.snapshot()
    checks = integrity_report(
        snapshot.read(DISRUPTIONS.name), snapshot.read(OPERATIONS.name)
    ).first()
    if not checks.passed:
        logger.warning(
            "%d flights have several operations, and %d disruption facts have none.",
            checks.repeated_flights,
            checks.orphan_rows,
        )
    return checks


def count_relation_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each staging and curated table or view in a built warehouse."""

    def count_rows(relation: tuple[str, str]) -> DataFrame:
        layer, name = relation
        df = warehouse.spark.table(f"{warehouse.catalog_prefix}{layer}.{name}")
        return with_labels(row_count(df), layer=layer, relation=name)

    return union_all(concurrently(warehouse.spark, count_rows, RELATIONS).values())
