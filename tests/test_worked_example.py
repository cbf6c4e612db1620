"""Tests on a small synthetic airline dataset with hand-computed results."""

import csv
from datetime import date

import pytest

from flightloom import feeds
from flightloom.feeds import TIMESTAMP
from flightloom.operators.star import build_date_dimension
from flightloom.plans.dashboard import overview_tiles, refresh_dashboard
from flightloom.plans.warehouse import Warehouse
from flightloom.queries.context import read_clean_feeds, materialize_star
from flightloom.queries.registry import QUERIES
from flightloom.sources.tables import LEXICON, read_table
from tests.support import (
    NONDETERMINISTIC_KEYS,
    assert_same_rows,
    parse_ts,
    write_data_dir,
)

CSV_BY_FEED = {
    # AC3's manufacture year is too recent. AC4's is null, so it is neither clean nor rejected.
    feeds.AIRCRAFT: """aircraft_id,aircraft_type,maintenance_status,manufacture_year
 ac1 ,A320,active,2015
AC2,B777,ACTIVE,2020
AC3,A320,ACTIVE,2026
AC4,A320,ACTIVE,
,A320,ACTIVE,2010""",
    # The first FL2 row is both clean and rejected, fl5 collides with FL5 after normalization,
    # and FL4 is outside the date dimension's range.
    feeds.FLIGHTS: """flight_id,origin_airport,destination_airport,aircraft_id,\
scheduled_departure_ts,scheduled_arrival_ts
FL1,aaa,BBB,ac1,2024-03-01 08:00,2024-03-01 10:00
FL1,aaa,BBB,ac1,2024-03-01 09:00,2024-03-01 11:00
FL2,BBB,CCC,AC2,2024-03-02 08:00,2024-03-02 10:00
FL2,BBB,CCC,AC2,2024-03-02 12:00,2024-03-02 12:00
FL3,AAA,BBB,AC3,2024-03-02 09:00,2024-03-02 11:00
FL4,CCC,AAA,AC1,2026-09-27 08:00,2026-09-27 09:00
FL5,AAA,CCC,AC2,2026-09-26 08:00,2026-09-26 09:00
fl5,AAA,CCC,AC2,2026-09-26 10:00,2026-09-26 11:00
FL6,AAA,BBB,AC1,2024-03-03 08:00,
FL7,AAA,BBB,AC1,,2024-03-03 10:00""",
    # C1 has three assignments, two of them on known flights.
    feeds.CREW: """assignment_id,flight_id,crew_id,crew_role,duty_start_ts,duty_end_ts
AS1,fl1,c1,pilot,2024-03-01 07:00,2024-03-01 12:00
AS2,FL2,C1,PILOT,2024-03-02 07:00,2024-03-02 12:00
AS3,FL9,C1,PILOT,2024-03-03 07:00,2024-03-03 12:00
AS4,FL1,C2,CABIN,2024-03-01 07:00,2024-03-01 12:00
AS5,FL2,C3,,2024-03-02 07:00,2024-03-02 12:00
AS6,FL2,,CABIN,2024-03-02 07:00,2024-03-02 12:00""",
    # The lowercase status "ready" is rejected. The fl1 row is clean but its join key has no match.
    feeds.TURNAROUNDS: """turnaround_id,flight_id,airport_code,turnaround_start_ts,\
turnaround_end_ts,readiness_status
TA1,FL1,aaa,2024-03-01 07:00,2024-03-01 08:00,READY
TA2,FL2,BBB,2024-03-02 07:00,2024-03-02 08:00,AT_RISK
TA3,FL3,AAA,2024-03-02 07:00,2024-03-02 08:00,ready
TA4,FL3,AAA,2024-03-02 07:00,2024-03-02 08:00,
TA5,fl1,AAA,2024-03-01 07:00,2024-03-01 08:00,AT_RISK""",
    feeds.GATES: """gate_allocation_id,flight_id,airport_code,allocation_status
GA1,FL1,ddd,ALLOCATED
GA2,fl2,BBB,CHANGED
GA3,FL2,BBB,RELEASED
GA4,FL3,EEE,""",
    # M3 counts as neither cleared nor an issue, and the join key ac2 has no match.
    feeds.MAINTENANCE: """maintenance_event_id,aircraft_id,status,issue_category
M1,AC1,cleared,engine
M2,AC1,PENDING,
M3,AC1,,CABIN
M4,ac2,CLEARED,CABIN
M5,,CLEARED,CABIN""",
    # Each letter is a tag, so exploding the tags yields two rows for E1 and none for E5.
    # E2 and E4 are boundary cases for the delay thresholds.
    feeds.EVENTS: """event_id,flight_id,event_type,status_code,delay_minutes,tags
E1,FL1,delay,LATE,45,ab
E2,FL1,delay,LATE,15,a
E3,FL2,boarding,OK,,a
E4,FL3,delay,unknown_status,30,a
E5,FL2,delay,LATE,99,
E6,FL2,,UNKNOWN_STATUS,,a
E7,FL2,,,,a
E8,FL9,delay,LATE,60,a""",
    feeds.ALERTS: """alert_id,flight_id,severity,impacted_airport
AL1,FL1,high,AAA
AL2,FL2,HIGH,BBB
AL3,FL2,low,""",
}

EXPECTED = {
    "staging_build": [
        ("aircraft", 5, 2, 2, 0, 1),
        ("flights", 10, 6, 3, 1, 2),
        ("crew", 6, 5, 1, 0, 0),
        ("turnarounds", 5, 3, 1, 0, 1),
        ("gates", 4, 1, 2, 0, 1),
        ("maintenance", 5, 4, 1, 0, 0),
        ("events", 8, 6, 1, 0, 1),
        ("alerts", 3, 2, 1, 0, 0),
    ],
    "load_audit": [("FLIGHTS_SCHEDULED", parse_ts("2026-06-01"), 10, 6, 3)],
    "dim_airport": [("AAA",), ("BBB",), ("CCC",), ("DDD",)],
    "grain_check": [("FL5", 2), ("FL5", 2)],
    "orphan_check": [("E4", None, "DELAY", 30, "FL3")],
    "star_integrity_report": [(3, 5, 6, 2, 1, False)],
    "crew_distinct_flights": [("C1", 2)] * 3 + [("C2", 1)],
    "flight_readiness": [("FL1", "READY"), ("FL2", "AT_RISK")],
}

EXPECTED_KPIS = {
    "kpi_on_time_performance": [(5, 3, 40.0)],
    "kpi_airport_delay": [("AAA", 3)],
    "kpi_crew_utilization": [("C1", 6), ("C2", 1)],
    "kpi_maintenance": [("AC1", 3, 1)],
    "kpi_flight_trend": [
        (date(2024, 3, 1), 1),
        (date(2024, 3, 2), 1),
        (date(2026, 9, 26), 4),
    ],
    "average_delay": [(27.0,)],
    "impacted_flights": [(3,)],
    "readiness_breaches": [(2,)],
    "alerts_by_severity": [("HIGH", 2)],
    "route_delay_top": [("AAA-BBB", 33.75), ("BBB-CCC", 0.0)],
    "airport_disruptions": [("AAA", 4), ("BBB", 1)],
    "aircraft_type_delay": [("A320", 35.0), ("B777", 0.0)],
    "turnaround_efficiency": [("AAA", 2, 1), ("BBB", 1, 0)],
    "high_risk_flights": [("FL1", 45, "DELAY")] * 2,
    "repeated_disruption_routes": [("AAA", "BBB", 4)],
    "aircraft_readiness_issues": [("AC1", 1)],
    "delay_summaries": [
        ("FL1", "Flight delay of 45 minutes due to DELAY"),
        ("FL1", "Flight delay of 45 minutes due to DELAY"),
        ("FL1", "Flight delay of 15 minutes due to DELAY"),
        ("FL2", "Flight delay of 0 minutes due to BOARDING"),
        ("FL3", "Flight delay of 30 minutes due to DELAY"),
    ],
    "event_type_sentiment": [("DELAY", -0.4)] * 4 + [("BOARDING", -0.1)],
}


def parse(feed, csv_text):
    converters = {
        field.name: (
            list
            if field.repeated
            else {"string": str, TIMESTAMP: parse_ts}.get(field.type, int)
        )
        for field in feed.fields
    }
    return [
        {column: converters[column](value) for column, value in row.items() if value}
        for row in csv.DictReader(csv_text.splitlines())
    ]


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    tables = {
        feed.table: parse(feed, csv_text) for feed, csv_text in CSV_BY_FEED.items()
    }
    tables[LEXICON] = [
        {"term": "delay", "weight": -2},
        {"term": "boarding", "weight": 1},
    ]
    return write_data_dir(tmp_path_factory.mktemp("example"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query(spark, example_dir, name):
    assert_same_rows(
        QUERIES[name](spark, example_dir).drop(*NONDETERMINISTIC_KEYS), EXPECTED[name]
    )


def test_dashboard_refresh_overwrites_all_result_sets(spark, example_dir):
    target = Warehouse.scratch(spark).dashboard()
    with target.commit() as commit:
        commit.replace("average_delay", spark.range(3))
    dashboard = refresh_dashboard(
        target,
        materialize_star(spark, example_dir),
        read_clean_feeds(spark, example_dir),
        read_table(spark, example_dir, LEXICON),
    )
    assert dashboard.tables.keys() == EXPECTED_KPIS.keys() and len(EXPECTED_KPIS) == 18
    for name, expected in EXPECTED_KPIS.items():
        assert_same_rows(dashboard.read(name), expected)
    assert_same_rows(overview_tiles(dashboard), [(5, 3, 27.0, 3, 2)])


def test_date_dimension_has_1000_days(spark):
    days = build_date_dimension(spark).collect()
    assert len(days) == 1000
    assert days[0] == (1, date(2024, 1, 1), 2024, 1, 1)
    assert days[-1] == (1000, date(2026, 9, 26), 2026, 9, 26)
