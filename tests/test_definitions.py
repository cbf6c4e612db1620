"""Test each query against its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from flightloom.queries.registry import QUERIES
from flightloom.schema import KEYED_DIMENSIONS
from flightloom.sources.tables import GLOSSARY, LEXICON, SCHEMAS, table_path
from tests.support import (
    NONDETERMINISTIC_KEYS,
    assert_matches_definition,
    write_data_dir,
)

# Maps query names to SQL definition names where the two differ.
DEFINITIONS = {
    "approx_impacted_flights": "impacted_flights_by_origin",
    "csv_scan": "delivered_crew",
    "table_append": "all_gates",
    "table_replace": "clean_turnarounds",
    "table_scan": "flat_events",
    "stream_warehouse": "streamed_punctuality",
    "stream_ingest": "delivered_flights",
    "stream_refresh_flights": "clean_flights",
    "stream_flight_status": "flight_status",
    "stream_delay_monitor": "hourly_delays",
    "stream_on_time_by_origin": "origin_punctuality",
    "stream_alert_confirmation": "alert_confirmations",
}

# Queries with no exact expected output. Other tests validate them using brute-force references,
# round trips or held-out accuracy.
NONDETERMINISTIC_OUTPUTS = {
    "airport_disruption_rank",
    "alert_severity_model",
    "approx_delay_percentiles",
    "delay_risk_model",
    "json_array_scan",
    "stream_audit",
}


@pytest.fixture(scope="module")
def mixed_dir(spark, tmp_path_factory, data_root, messy):
    """Return a data directory combining the smallest sample dataset with edge-case rows."""
    tables = {}
    for table in SCHEMAS:
        sample_rows = pq.read_table(
            table_path(data_root / "sf0.001", table)
        ).to_pylist()
        tables[table] = (
            sample_rows if table in (LEXICON, GLOSSARY) else sample_rows + messy[table]
        )
    return write_data_dir(tmp_path_factory.mktemp("mixed"), tables)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def comparisons(request, spark, mixed_dir, empty_dir):
    """Return a comparison future per selected query, run concurrently to keep CPU cores busy."""

    def compare_to_definition(name):
        for data_dir in (mixed_dir, empty_dir):
            actual_df = QUERIES[name](spark, data_dir)
            assert_matches_definition(actual_df, data_dir, DEFINITIONS.get(name, name))
            for key in set(actual_df.columns) & set(NONDETERMINISTIC_KEYS):
                assert actual_df.filter(f"{key} IS NULL").isEmpty()

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        query_names = (test.callspec.params["name"] for test in selected_tests)
        return {name: pool.submit(compare_to_definition, name) for name in query_names}


@pytest.mark.parametrize("name", sorted(NONDETERMINISTIC_OUTPUTS))
def test_nondeterministic_query_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", KEYED_DIMENSIONS)
def test_surrogate_keys_are_consecutive_from_one(spark, mixed_dir, name):
    keys = sorted(row[0] for row in QUERIES[name](spark, mixed_dir).collect())
    assert keys == list(range(1, len(keys) + 1))


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("kpi_airport_delay", "delayed_flights", True),
        ("kpi_crew_utilization", "flights_handled", True),
        ("kpi_flight_trend", "flight_date", False),
        ("route_delay_top", "avg_delay", True),
        ("high_risk_flights", "delay_minutes", True),
    ],
)
def test_rankings_are_sorted(spark, mixed_dir, name, column, descending):
    values = [row[column] for row in QUERIES[name](spark, mixed_dir).collect()]
    assert values == sorted(values, reverse=descending)
