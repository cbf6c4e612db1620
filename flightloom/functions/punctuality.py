"""Delay thresholds and on-time performance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A flight counts as delayed or high risk when its delay exceeds the corresponding threshold.
DELAY_THRESHOLD_MINUTES = 15
HIGH_RISK_THRESHOLD_MINUTES = 30

ON_TIME_PERCENTAGE = """
    ((20000 * (total_flights - delayed_flights) + total_flights)
     DIV (2 * nullif(total_flights, 0))) / 100D"""
"""SQL for the on-time percentage, rounded half up to two decimals, or null if there are no flights.
Integer arithmetic avoids floating-point rounding errors on exact ties."""


def delay_or_zero() -> Column:
    """Return an event's delay in minutes, treating null as zero (on time)."""
    return F.coalesce("delay_minutes", F.lit(0))


def is_delayed(minutes_col: str = "delay_minutes") -> Column:
    """Return whether the delay exceeds the threshold, or null if the delay is null."""
    return F.col(minutes_col) > DELAY_THRESHOLD_MINUTES
