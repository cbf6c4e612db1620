"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from flightloom.feeds import EVENTS
from flightloom.operators.skew import repartition_if_small
from flightloom.plans import warehouse
from flightloom.queries.registry import QUERIES
from flightloom.session import session_settings
from flightloom.sources import tables

SHUFFLE_FREE_OUTPUTS = [
    "clean_crew",
    "clean_events",
    "csv_scan",
    "delay_reason_sentiment",
    "maintenance_answers",
    "rejected_events",
    "typed_landing",
]

SHUFFLE_COUNTS = {
    "clean_flights": 1,
    "rejected_flights": 2,
    "monthly_punctuality": 4,
    "route_delay_top": 4,
}


@pytest.fixture
def plan_of(spark, messy_dir, no_broadcast, capsys):
    def explain(name):
        QUERIES[name](spark, messy_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(re.findall(r"(\w+):", schema) for schema in schemas)


@pytest.mark.parametrize("name", [*SHUFFLE_FREE_OUTPUTS, *SHUFFLE_COUNTS])
def test_plan_has_no_extra_shuffles_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert len(
        re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)
    ) == SHUFFLE_COUNTS.get(name, 0)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["crew_duty_hours", "clearance_at_departure", "aircraft_downtime"]
)
def test_windows_are_not_partitioned_by_key_alone(plan_of, name):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_stretch" in window for window in windows)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("fact_disruption_event", 2),
        ("event_type_sentiment", 1),
        ("delay_summaries", 1),
        ("high_risk_flights", 1),
    ],
)
def test_events_table_scan_count(
    spark, messy, messy_dir, no_broadcast, monkeypatch, name, scans
):
    rows_read = spark.sparkContext.accumulator(0)
    read_table = tables.read_table

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_read_table(spark, data_dir, table):
        df = read_table(spark, data_dir, table)
        return df.mapInArrow(count_rows, df.schema) if table == EVENTS.table else df

    for module in (tables, warehouse):
        monkeypatch.setattr(module, "read_table", spy_read_table)
    QUERIES[name](spark, messy_dir).collect()
    assert rows_read.value == scans * len(messy[EVENTS.table])


def test_validation_filters_are_pushed_down_to_scan(plan_of):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan_of("clean_gates"))
    assert (
        "StringStartsWith(flight_id,FL)" in pushed_filters
        and "In(allocation_status" in pushed_filters
    )


def test_reports_prune_unused_columns(plan_of):
    validation_columns = [
        "aircraft_id",
        "scheduled_departure_ts",
        "scheduled_arrival_ts",
    ]
    assert get_scanned_columns(plan_of("impacted_flights")) == [
        ["event_id", "flight_id", "status_code", "tags"],
        ["flight_id", *validation_columns],
    ]
    assert get_scanned_columns(plan_of("monthly_punctuality")) == [
        ["event_id", "flight_id", "status_code", "delay_minutes", "tags"],
        ["flight_id", "flight_number", "origin_airport", *validation_columns],
    ]


def test_repartitions_only_inputs_with_too_few_scan_tasks(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(200_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS value"
    ).write.parquet(path)
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    assert repartition_if_small(df).rdd.getNumPartitions() == min(parallelism, 12)
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "10000"}):
        assert repartition_if_small(df) is df
