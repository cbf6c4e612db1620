"""Flight delay and alert severity prediction from historical data.

Both models train only on rows before a cutoff date and score the rest, so the scored rows also
serve as a holdout test set.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.clock import minutes_between, timestamp_ntz_literal
from flightloom.functions.punctuality import is_delayed
from flightloom.functions.text import normalise_code
from flightloom.operators.classifier import Classifier, Features
from flightloom.operators.insights import worst_delays
from flightloom.operators.skew import salted_join
from flightloom.sources.scratch import materialize

_GROUND_TASKS = ("fueling", "catering", "cleaning", "baggage_load")


def _clamp(value: Column, low: int, high: int) -> Column:
    """Clamp a value to ``[low, high]`` so outliers cannot dominate a model. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _flight_features() -> Features:
    departure = F.col("scheduled_departure_ts")
    return Features(
        numbers=[
            F.col("at_risk"),
            *(F.col(f"{task}_open") for task in _GROUND_TASKS),
            _clamp(F.col("ground_minutes"), 0, 240),
            _clamp(minutes_between(F.col("ground_end_ts"), departure), -30, 30),
            _clamp(minutes_between(departure, F.col("scheduled_arrival_ts")), 0, 1200),
            _clamp(F.year(departure) - F.col("manufacture_year").cast("bigint"), 0, 50),
        ],
        categories=[
            F.col("origin_airport"),
            F.col("service_type"),
            F.col("aircraft_type"),
            F.floor(F.hour(departure) / 3),
            F.month(departure),
        ],
    )


def _alert_features() -> Features:
    estimate = F.col("delay_estimate")
    threshold = F.col("sla_threshold")
    return Features(
        numbers=[
            F.log1p(_clamp(estimate, 0, 10_000)),
            F.log1p(_clamp(threshold, 0, 10_000)),
            F.log1p(_clamp(F.try_divide(estimate, threshold), 0, 100)),
            F.log1p(F.length("recommendation")),
        ],
        categories=[normalise_code("alert_type")],
    )


def _with_turnaround_and_aircraft(
    flights: DataFrame, turnarounds: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Left join turnaround and aircraft features to each flight."""
    duration = minutes_between(F.col("turnaround_start_ts"), F.col("turnaround_end_ts"))
    turnaround_features = turnarounds.groupBy("flight_id").agg(
        F.bool_or(F.col("readiness_status") == "AT_RISK").alias("at_risk"),
        *(
            F.bool_or(F.trim(f"{task}_complete_flag").startswith("N")).alias(
                f"{task}_open"
            )
            for task in _GROUND_TASKS
        ),
        F.max(duration).alias("ground_minutes"),
        F.max("turnaround_end_ts").alias("ground_end_ts"),
    )
    aircraft_features = aircraft.groupBy("aircraft_id").agg(
        F.min("aircraft_type").alias("aircraft_type"),
        F.min("manufacture_year").alias("manufacture_year"),
    )
    return salted_join(flights, aircraft_features, "aircraft_id", "left").join(
        turnaround_features, "flight_id", "left"
    )


def predict_delay_risk(
    flights: DataFrame,
    events: DataFrame,
    turnarounds: DataFrame,
    aircraft: DataFrame,
    cutoff_date: date,
) -> DataFrame:
    """Predict ``delay_probability`` for flights departing on or after ``cutoff_date``.

    Events supply only the label, which is included in the output when known. Earlier flights that
    share an id with a scored flight are excluded from training to prevent label leakage.
    """
    labels = worst_delays(events).select(
        "flight_id", is_delayed("max_delay").alias("delayed")
    )
    enriched_flights = _with_turnaround_and_aircraft(flights, turnarounds, aircraft)
    dataset = materialize(
        enriched_flights.join(labels, "flight_id", "left"), "flight-features"
    )
    scoring_set = dataset.filter(
        F.col("scheduled_departure_ts") >= timestamp_ntz_literal(cutoff_date)
    )
    training_set = dataset.dropna(subset="delayed").join(
        scoring_set, "flight_id", "left_anti"
    )
    model = Classifier.fit(training_set, "delayed", _flight_features(), penalty=0.02)
    return model.probability(scoring_set, "true", "delay_probability").select(
        "flight_id", "scheduled_departure_ts", "delayed", "delay_probability"
    )


def predict_alert_severity(alerts: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict severity for alerts that are unlabelled, undated, or on or after ``cutoff_date``."""
    normalised = alerts.withColumn(
        "severity", F.nullif(normalise_code("severity"), F.lit(""))
    )
    is_training_row = F.isnotnull("severity") & (
        F.col("alert_ts") < timestamp_ntz_literal(cutoff_date)
    )
    model = Classifier.fit(
        normalised.filter(is_training_row), "severity", _alert_features(), penalty=0.001
    )
    return model.predict(
        normalised.filter(~is_training_row.eqNullSafe(True)), "predicted_severity"
    ).select("alert_id", "alert_ts", "severity", "predicted_severity")
