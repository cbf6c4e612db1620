"""Frequent itemset mining over the attributes of delayed flights."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.feeds import AIRCRAFT, EVENTS, FLIGHTS, TURNAROUNDS
from flightloom.functions.punctuality import is_delayed
from flightloom.operators.cleanse import CleanFeedProvider
from flightloom.operators.frames import sum_columns
from flightloom.operators.insights import worst_delays
from flightloom.operators.skew import salted_join
from flightloom.sources.scratch import materialize

_FLAG_COLUMNS = [
    column for column in TURNAROUNDS.columns if column.endswith("_complete_flag")
]
_ROUTE_COLUMNS = ["origin_airport", "destination_airport"]
ATTRIBUTE_COLUMNS = sorted(
    [*_ROUTE_COLUMNS, "month", "hour", "aircraft_type", *_FLAG_COLUMNS]
)

_COUNT_COLUMNS = ("flights", "delayed_flights")


def build_flight_attributes(read_clean: CleanFeedProvider) -> DataFrame:
    """Return the nullable ``ATTRIBUTE_COLUMNS`` and a ``delayed`` flag for flights with events."""
    departure_col = "scheduled_departure_ts"
    flights = read_clean(
        FLIGHTS, "flight_id", "aircraft_id", departure_col, *_ROUTE_COLUMNS
    )
    incomplete_flags = (
        F.max(F.when(F.col(flag).isin("N", "NO"), "N")).alias(flag)
        for flag in _FLAG_COLUMNS
    )
    turnaround_flags = (
        read_clean(TURNAROUNDS).groupBy("flight_id").agg(*incomplete_flags)
    )
    min_aircraft_type = F.min("aircraft_type").alias("aircraft_type")
    aircraft_types = read_clean(AIRCRAFT).groupBy("aircraft_id").agg(min_aircraft_type)
    reported_flights = flights.join(worst_delays(read_clean(EVENTS)), "flight_id")
    return (
        salted_join(
            reported_flights.join(turnaround_flags, "flight_id", "left"),
            aircraft_types,
            "aircraft_id",
            "left",
        )
        .withColumns({"month": F.month(departure_col), "hour": F.hour(departure_col)})
        .select(*ATTRIBUTE_COLUMNS, is_delayed("max_delay").alias("delayed"))
    )


def mine_frequent_patterns(
    flights: DataFrame, min_support: float = 0.01, min_flights: int = 5
) -> DataFrame:
    """Find itemsets that meet both ``min_support`` and ``min_flights`` among delayed flights.

    Each itemset is returned with its flight count, delayed flight count and ``lift`` over the
    overall delay rate. By the Apriori property, a frequent itemset has no infrequent items, so
    those are set to null and identical rows are aggregated before subsets are counted.
    """
    attributes = [column for column in flights.columns if column != "delayed"]
    item_columns = (
        F.concat(F.lit(f"{name}="), name).alias(name) for name in attributes
    )
    counts = F.count("*").alias("flights"), F.count_if("delayed").alias(
        "delayed_flights"
    )
    profiles = materialize(
        flights.groupBy(*item_columns).agg(*counts), "flight-profiles"
    )
    total_count, delayed_count = profiles.agg(*sum_columns(*_COUNT_COLUMNS)).first()
    min_count = max(
        math.ceil(Fraction(str(min_support)) * delayed_count), min_flights, 1
    )
    is_frequent = F.col("delayed_flights") >= min_count

    # The collect is bounded: at most 1 / min_support values per attribute can be frequent.
    items = profiles.select(
        F.explode(F.array(*attributes)).alias("trait"), *_COUNT_COLUMNS
    ).dropna()
    frequent_rows = (
        items.groupBy("trait")
        .agg(*sum_columns(*_COUNT_COLUMNS))
        .filter(is_frequent)
        .collect()
    )
    frequent_items = [F.lit(row.trait) for row in frequent_rows]
    pruned_columns = (
        F.when(F.col(name).isin(frequent_items), F.col(name)).alias(name)
        for name in attributes
    )
    subsets = profiles.groupBy(*pruned_columns).agg(*sum_columns(*_COUNT_COLUMNS))
    for name in attributes:
        subsets = subsets.withColumn(
            name, F.explode(F.array_distinct(F.array(name, F.lit(None))))
        )

    pattern = F.array_join(F.sort_array(F.array(*attributes)), " & ").alias("pattern")
    lift = (
        F.col("delayed_flights")
        / F.col("flights")
        * (total_count / max(delayed_count, 1))
    )
    return (
        subsets.groupBy(pattern)
        .agg(*sum_columns(*_COUNT_COLUMNS))
        .filter(is_frequent & (F.col("pattern") != ""))
        .withColumn("lift", lift)
    )
