"""Queries that build, read and validate the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom import schema
from flightloom.feeds import CREW, EVENTS, FLIGHTS, GATES, TURNAROUNDS
from flightloom.operators import integrity
from flightloom.operators.frames import with_labels, row_count, sum_columns, union_all
from flightloom.operators.keys import add_surrogate_key
from flightloom.operators.star import StarBuilder, build_fact_rows, with_natural_ids
from flightloom.plans.build import build_warehouse, count_relation_rows
from flightloom.plans.catalog import Catalog
from flightloom.plans.curated import build_star, refresh_star
from flightloom.plans.load import load_files
from flightloom.plans.staging import build_staging
from flightloom.plans.warehouse import Warehouse
from flightloom.queries.context import (
    AS_OF,
    read_clean_feeds,
    create_scratch_warehouse,
    read_staged_deliveries,
    materialize_star,
)
from flightloom.schema import DIM_FLIGHT, DISRUPTIONS, OPERATIONS, STAR_TABLES, Fact
from flightloom.session import run_concurrently

# An analytical query across all three layers. ``{0}`` is the warehouse's catalog prefix.
DEPARTURES_BY_LAYER_SQL = """
    SELECT airport_code,
           coalesce(delivered.departures, 0) AS raw_departures,
           coalesce(kept.departures, 0) AS clean_departures,
           coalesce(delayed_flights, 0) AS delayed_flights
    FROM {0}curated.dim_airport
    LEFT JOIN (SELECT origin_airport, count(*) AS departures
               FROM {0}raw.flights_scheduled GROUP BY ALL) AS delivered
           ON airport_code <=> delivered.origin_airport
    LEFT JOIN (SELECT origin_airport, count(*) AS departures
               FROM {0}stg.clean_flights GROUP BY ALL) AS kept
           ON airport_code <=> kept.origin_airport
    LEFT JOIN {0}curated.kpi_airport_delay AS delays
           ON airport_code <=> delays.origin_airport"""


def surrogate_keys(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Add deterministic, consecutive surrogate keys to the clean crew assignments."""
    assignments = read_clean_feeds(spark, data_dir)(CREW)
    return add_surrogate_key(
        assignments, "assignment_key", order_by=CREW.columns, start=start
    )


def _materialize_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return materialize_star(spark, data_dir, name)(name)


def dim_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the flight dimension, with one key per clean flight."""
    return _materialize_dimension(spark, data_dir, DIM_FLIGHT.name)


def dim_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the aircraft dimension, with one key per clean aircraft record."""
    return _materialize_dimension(spark, data_dir, schema.DIM_AIRCRAFT.name)


def dim_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the crew dimension, with one key per clean assignment, not per crew member."""
    return _materialize_dimension(spark, data_dir, schema.DIM_CREW.name)


def dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the airport dimension from clean flights, gate allocations and turnarounds."""
    return _materialize_dimension(spark, data_dir, schema.DIM_AIRPORT)


def _materialize_fact(spark: SparkSession, data_dir: str, fact: Fact) -> DataFrame:
    """Materialize a fact table and its dimensions, and return the facts with their natural keys."""
    star = materialize_star(
        spark, data_dir, fact.name, *(table.name for table in fact.dimensions)
    )
    return with_natural_ids(fact, star)


def fact_flight_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the flight, aircraft and date keys of each clean flight."""
    return _materialize_fact(spark, data_dir, OPERATIONS)


def fact_crew_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each clean assignment with its flight key and all of the crew member's keys."""
    return _materialize_fact(spark, data_dir, schema.ASSIGNMENTS)


def fact_disruption_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each clean event of a known flight with its flight key."""
    return _materialize_fact(spark, data_dir, DISRUPTIONS)


def fact_maintenance_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each clean maintenance record of a known aircraft with its aircraft key."""
    return _materialize_fact(spark, data_dir, schema.CLEARANCES)


def _build_flight_star(spark: SparkSession, data_dir: str) -> StarBuilder:
    return StarBuilder(
        spark, read_clean_feeds(spark, data_dir), [OPERATIONS.name, DISRUPTIONS.name]
    )


def grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights whose key appears in more than one operation row."""
    return integrity.repeated_flights(
        _build_flight_star(spark, data_dir).facts(OPERATIONS), "flight_id"
    )


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disruption facts whose flight has no operation, without building the rest."""
    star = _build_flight_star(spark, data_dir)
    orphan_flights = integrity.find_orphans(
        star.keys(DIM_FLIGHT), star.facts(OPERATIONS)
    )
    return build_fact_rows(
        DISRUPTIONS,
        read_clean_feeds(spark, data_dir)(EVENTS),
        {DIM_FLIGHT: orphan_flights},
    )


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run row count, grain and orphan checks on one star schema build, and report pass or fail."""
    star = _build_flight_star(spark, data_dir)
    return integrity.integrity_report(star.facts(DISRUPTIONS), star.facts(OPERATIONS))


def fact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights with disruptions, disruption fact rows and operation fact rows."""
    report = star_integrity_report(spark, data_dir)
    return report.select("event_flights", "event_rows", "operation_rows")


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write disruptions clustered by flight and operations by date, and count rows per value."""
    tables = (DISRUPTIONS.name, OPERATIONS.name, DIM_FLIGHT.name, schema.DIM_DATE)
    star = materialize_star(spark, data_dir, *tables)

    def count_by_cluster(fact: Fact, dimension: str, label_column: str) -> DataFrame:
        key_counts = (
            star(fact.name)
            .groupBy(fact.cluster_by)
            .agg(F.count("*").alias("row_count"))
        )
        value_counts = (
            key_counts.join(star(dimension), fact.cluster_by)
            .groupBy(F.col(label_column).cast("string").alias("cluster_value"))
            .agg(*sum_columns("row_count"))
        )
        return with_labels(value_counts, relation=fact.name)

    by_flight = count_by_cluster(DISRUPTIONS, DIM_FLIGHT.name, "flight_id")
    return by_flight.unionByName(
        count_by_cluster(OPERATIONS, schema.DIM_DATE, "flight_date")
    )


def curated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the full star schema, and count each table's rows and distinct leading keys."""
    star = materialize_star(spark, data_dir, *STAR_TABLES)

    def profile_table(name: str) -> DataFrame:
        df = star(name)
        distinct_keys = F.count_distinct(df.columns[0]).alias("distinct_keys")
        return with_labels(
            df.agg(F.count("*").alias("row_count"), distinct_keys), relation=name
        )

    return union_all(map(profile_table, STAR_TABLES))


def curated_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, refresh it with delivered files, and count rows before and after."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    feeds_before_loading = warehouse.raw_feeds()
    before, _ = run_concurrently(
        spark,
        lambda: build_star(warehouse.curated, feeds_before_loading, AS_OF.year),
        lambda: load_files(warehouse.raw, read_staged_deliveries(spark, data_dir)),
    )
    after = refresh_star(warehouse.curated, warehouse.raw_feeds())
    counts = union_all(
        with_labels(row_count(star.read(name), column), relation=name)
        for name in STAR_TABLES
        for column, star in (("rows_before", before), ("rows_after", after))
    )
    return counts.groupBy("relation").agg(*sum_columns("rows_before", "rows_after"))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer from all feeds and delivered files, and count each relation's rows.

    The layers stay queryable under names such as ``scratch_curated.kpi_airport_delay``.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_warehouse(warehouse, read_staged_deliveries(spark, data_dir), AS_OF)
    return count_relation_rows(warehouse)


def layer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the layers in the catalog, and compare each airport's departures across all three.

    The namespaces are ``raw``, ``stg`` and ``curated``, with a prefix if the catalog is shared.
    They hold every table and view derived from flights, gates, turnarounds and events.
    """
    is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    warehouse = Warehouse.scratch(spark, "" if is_in_memory else "scratch_layers_")
    feeds = [FLIGHTS, GATES, TURNAROUNDS, EVENTS]
    warehouse.attach_history(data_dir, feeds)
    raw = warehouse.raw_feeds()
    tables = (DIM_FLIGHT.name, schema.DIM_AIRPORT, schema.DIM_DATE, DISRUPTIONS.name)
    run_concurrently(
        spark,
        lambda: build_staging(warehouse, raw, AS_OF.year, feeds),
        lambda: build_star(warehouse.curated, raw, AS_OF.year, tables),
    )
    return Catalog.register(warehouse).sql(
        DEPARTURES_BY_LAYER_SQL.format(warehouse.catalog_prefix)
    )


def table_scan(
    spark: SparkSession,
    data_dir: str,
    name: str = "raw.flat_events",
    preview: int | None = None,
) -> DataFrame:
    """Read a raw table or reject view by catalog name, optionally limited to ``preview`` rows."""
    catalog = Catalog.register(
        create_scratch_warehouse(spark, data_dir, "scratch_scan_")
    )
    return catalog.table(name, preview)
