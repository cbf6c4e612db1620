"""The five KPI views of the curated layer.

Views are defined in SQL so that one definition serves as both a catalog view and a DataFrame. Each
aggregates its fact table by key before joining a dimension, which also avoids skew from hot keys.
"""

from __future__ import annotations

from string import Formatter

from pyspark.sql import DataFrame

from flightloom.functions.punctuality import DELAY_THRESHOLD_MINUTES, ON_TIME_PERCENTAGE
from flightloom.sources.tables import TableReader

_IS_DELAYED = f"delay_minutes > {DELAY_THRESHOLD_MINUTES}"

KPI_VIEWS = {
    # "Flights" here are disruption fact rows, so an event is counted once per tag.
    "kpi_on_time_performance": f"""
        SELECT *, {ON_TIME_PERCENTAGE} AS on_time_percentage
        FROM (SELECT count(*) AS total_flights, sum(INT({_IS_DELAYED})) AS delayed_flights
              FROM {{fact_disruption_event}})""",
    "kpi_airport_delay": f"""
        SELECT origin_airport, sum(facts) AS delayed_flights
        FROM (SELECT flight_key, count(*) AS facts
              FROM {{fact_disruption_event}} WHERE {_IS_DELAYED} GROUP BY flight_key)
        JOIN {{dim_flight}} USING (flight_key)
        GROUP BY origin_airport
        ORDER BY delayed_flights DESC, origin_airport""",
    # Crew fact rows per crew member, read from the pre-aggregated counts.
    "kpi_crew_utilization": """
        SELECT crew_id, sum(fact_rows) AS flights_handled
        FROM {crew_fact_counts} JOIN {dim_crew} USING (crew_key)
        GROUP BY crew_id
        ORDER BY flights_handled DESC, crew_id""",
    "kpi_maintenance": """
        SELECT aircraft_id, sum(facts) AS total_events, sum(cleared) AS cleared_events
        FROM (SELECT aircraft_key, count(*) AS facts, count_if(status = 'CLEARED') AS cleared
              FROM {fact_maintenance_clearance} GROUP BY aircraft_key)
        JOIN {dim_aircraft} USING (aircraft_key)
        GROUP BY aircraft_id""",
    "kpi_flight_trend": """
        SELECT flight_date, total_flights
        FROM (SELECT date_key, count(*) AS total_flights
              FROM {fact_flight_operation} GROUP BY date_key)
        JOIN {dim_date} USING (date_key)
        ORDER BY flight_date""",
}


def kpi_sources(view_name: str) -> list[str]:
    """Return the names of the curated tables that a KPI view reads."""
    return [
        table for _, table, _, _ in Formatter().parse(KPI_VIEWS[view_name]) if table
    ]


def compute_kpi(view_name: str, read_table: TableReader) -> DataFrame:
    """Run a KPI view's query against the given curated tables."""
    sources = {table: read_table(table) for table in kpi_sources(view_name)}
    spark = next(iter(sources.values())).sparkSession
    return spark.sql(KPI_VIEWS[view_name], **sources)
