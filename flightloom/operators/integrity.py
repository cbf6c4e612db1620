"""Integrity checks for the star schema. They report violations without modifying the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.operators.frames import sum_columns, union_all
from flightloom.operators.skew import salted_join


def repeated_flights(operations: DataFrame, *label_columns: str) -> DataFrame:
    """Return flight keys with multiple operations (grain violations) and their label columns."""
    counts = operations.groupBy("flight_key", *label_columns).agg(
        F.count("*").alias("row_count")
    )
    return counts.filter("row_count > 1")


def find_orphans(df: DataFrame, operations: DataFrame) -> DataFrame:
    """Return rows whose ``flight_key`` has no match in ``operations``."""
    return salted_join(
        df, operations.select("flight_key").distinct(), "flight_key", "left_anti"
    )


def integrity_report(disruptions: DataFrame, operations: DataFrame) -> DataFrame:
    """Summarise fact row counts, grain violations and orphans in one row, using one shuffle."""
    fact_keys = union_all(
        [
            disruptions.select("flight_key", F.lit(1).alias("event_rows")),
            operations.select("flight_key", F.lit(1).alias("operation_rows")),
        ]
    )
    event_rows = F.col("event_rows")
    operation_rows = F.col("operation_rows")
    per_flight = (
        fact_keys.groupBy("flight_key")
        .agg(*sum_columns("event_rows", "operation_rows"))
        .select(
            F.when(event_rows > 0, 1).alias("event_flights"),
            event_rows,
            operation_rows,
            F.when(operation_rows > 1, 1).alias("repeated_flights"),
            F.when(operation_rows == 0, event_rows).alias("orphan_rows"),
        )
    )
    report = per_flight.agg(*sum_columns(*per_flight.columns))
    return report.withColumn(
        "passed", F.expr("repeated_flights = 0 AND orphan_rows = 0")
    )
