"""Test flight deduplication against a brute-force reference, exercising every tie-breaker."""

import random

import pytest

from flightloom.feeds import FLIGHTS, TIMESTAMP
from flightloom.operators import cleanse
from tests.support import assert_same_rows, parse_ts, create_input_df

DEPARTURE = "scheduled_departure_ts"
ARRIVAL = "scheduled_arrival_ts"


@pytest.fixture(scope="module")
def versions():
    rng = random.Random(7)
    timestamps = [
        parse_ts("2025-01-01"),
        parse_ts("2025-01-02"),
        parse_ts("2025-01-03"),
    ]

    def generate_value(field):
        if field.name == "flight_id":
            return rng.choice([None, *(f"FL{number}" for number in range(60))])
        if field.name == DEPARTURE:
            return rng.choice([None, timestamps[1], *[timestamps[0]] * 80])
        return rng.choice(
            [None, *timestamps] if field.type == TIMESTAMP else [None, "A", "A", "É"]
        )

    return [
        {field.name: generate_value(field) for field in FLIGHTS.fields}
        for _ in range(3000)
    ]


def deduplicate_flights(rows):
    def sort_key(row):
        departure_desc = (
            -row[DEPARTURE].toordinal() if row[DEPARTURE] else float("-inf")
        )
        return departure_desc, [(value is None, str(value)) for value in row.values()]

    return list(
        {
            row["flight_id"]: row for row in sorted(rows, key=sort_key, reverse=True)
        }.values()
    )


def is_invalid_flight(row):
    has_invalid_schedule = (
        row[DEPARTURE] and row[ARRIVAL] and row[DEPARTURE] >= row[ARRIVAL]
    )
    return (
        row["flight_id"] is None or row["aircraft_id"] is None or has_invalid_schedule
    )


@pytest.mark.parametrize(
    "columns", [*([name] for name in FLIGHTS.columns), FLIGHTS.columns[1:]]
)
def test_column_pruning_does_not_change_deduplicated_values(spark, versions, columns):
    valid_rows = [
        row
        for row in versions
        if row[DEPARTURE] and row[ARRIVAL] and not is_invalid_flight(row)
    ]
    expected = [
        (row["flight_id"], *map(row.get, columns))
        for row in deduplicate_flights(valid_rows)
    ]
    raw_df = create_input_df(spark, FLIGHTS.table, versions)
    assert_same_rows(
        cleanse.clean(raw_df, FLIGHTS, columns=["raw_flight_id", *columns]), expected
    )


def test_rejects_all_but_valid_top_ranked_versions(spark, versions):
    accepted_row_ids = {
        id(row) for row in deduplicate_flights(versions) if not is_invalid_flight(row)
    }
    expected = [
        tuple(row.values()) for row in versions if id(row) not in accepted_row_ids
    ]
    assert 0 < len(accepted_row_ids) < 60
    assert_same_rows(
        cleanse.get_rejected_rows(
            create_input_df(spark, FLIGHTS.table, versions), FLIGHTS
        ),
        expected,
    )
