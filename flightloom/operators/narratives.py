"""Templated descriptions of alerts, delays, schedules and maintenance, and NLP jobs over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.clock import format_timestamp
from flightloom.functions.text import render_template
from flightloom.operators import text
from flightloom.operators.frames import repeat_rows, sum_columns
from flightloom.operators.skew import salted_join
from flightloom.operators.star import with_flight_id
from flightloom.sources.scratch import materialize

SOURCE_TEXT_COLUMN = "source_text"
ROUTE_COLUMNS = ("flight_id", "flight_number", "origin_airport", "destination_airport")

# Description templates for each record type, and the default maintenance question.
ALERT_TEMPLATE = (
    "Alert ID: {alert_id}. Flight: {flight_number} ({flight_id}). "
    "Route: {origin_airport} to {destination_airport}. Type: {alert_type}, Severity: {severity}. "
    "Delay: {delay_estimate} minutes. Impacted Airport: {impacted_airport}. "
    "Recommendation: {recommendation}."
)
DELAY_REASON_TEMPLATE = (
    "Flight {flight_id} delay reason: {delay_reason}. Delay minutes: {delay_minutes}"
)
SCHEDULE_TEMPLATE = (
    "Flight {flight_number} from {origin_airport} to {destination_airport}. "
    "Departure: {departure}, Arrival: {arrival}"
)
MAINTENANCE_TEMPLATE = (
    "Aircraft {aircraft_id} status: {status}. Issue category: {issue_category}"
)
DISRUPTION_TEMPLATE = "Flight delay of {delay_minutes} minutes due to {event_type}"
CAUSE_TEMPLATE = "Delay caused by {event_type}"
ISSUE_QUESTION = "What is the issue category?"


def describe_alerts(alerts: DataFrame, flights: DataFrame) -> DataFrame:
    """Describe alerts that match a flight. Any null field except the recommendation yields null text."""
    description = render_template(
        ALERT_TEMPLATE, recommendation=F.coalesce("recommendation", F.lit("NONE"))
    )
    return salted_join(alerts, flights.select(*ROUTE_COLUMNS), "flight_id").select(
        "alert_id",
        "flight_id",
        "alert_type",
        "severity",
        "delay_estimate",
        description.alias(SOURCE_TEXT_COLUMN),
    )


def describe_delay_reasons(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Render a description for each event with a non-null delay reason."""
    return (
        events.filter("delay_reason IS NOT NULL")
        .select(
            "event_id",
            "flight_id",
            "event_type",
            "delay_reason",
            "delay_minutes",
            *extra_columns,
        )
        .withColumn(SOURCE_TEXT_COLUMN, render_template(DELAY_REASON_TEMPLATE))
    )


def describe_schedules(flights: DataFrame) -> DataFrame:
    """Render a description of each flight's route and scheduled times."""
    times = {
        movement: format_timestamp(F.col(f"scheduled_{movement}_ts"))
        for movement in ("departure", "arrival")
    }
    return flights.withColumn(
        SOURCE_TEXT_COLUMN, render_template(SCHEDULE_TEMPLATE, **times)
    ).select(*ROUTE_COLUMNS, SOURCE_TEXT_COLUMN)


def describe_maintenance(maintenance: DataFrame) -> DataFrame:
    """Render a description for each maintenance record."""
    description = render_template(
        MAINTENANCE_TEMPLATE,
        issue_category=F.coalesce("issue_category", F.lit("UNKNOWN")),
    )
    return maintenance.select(
        "maintenance_event_id",
        "aircraft_id",
        "status",
        "issue_category",
        description.alias(SOURCE_TEXT_COLUMN),
    )


def alert_summaries(alerts: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each alert's description with a summary of its three most distinctive sentences."""
    descriptions = materialize(describe_alerts(alerts, flights), "alert-texts")
    return text.summarise(descriptions, SOURCE_TEXT_COLUMN, "ai_summary")


def delay_reason_sentiment(events: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score delay reason sentiment, one row per tag. Expects ``cleanse.clean_unflattened`` output."""
    descriptions = describe_delay_reasons(events.filter(F.size("tags") > 0), "tags")
    scored = text.score_sentiment(
        descriptions, SOURCE_TEXT_COLUMN, lexicon, "sentiment_score"
    )
    return scored.withColumn("tags", F.explode("tags")).drop("tags")


def schedule_translation(flights: DataFrame, glossary: DataFrame) -> DataFrame:
    """Translate each schedule description into French."""
    descriptions = describe_schedules(flights)
    return text.translate(
        descriptions, SOURCE_TEXT_COLUMN, glossary, "en", "fr", "french_translation"
    )


def maintenance_answers(
    maintenance: DataFrame, question: str = ISSUE_QUESTION
) -> DataFrame:
    """Extract the answer to ``question`` from each maintenance record's description."""
    return text.extract_answer(
        describe_maintenance(maintenance), SOURCE_TEXT_COLUMN, question, "ai_answer"
    )


def delay_summaries(disruptions: DataFrame, dim_flight: DataFrame) -> DataFrame:
    """Return a short summary for each disruption fact row."""
    facts = disruptions.select("flight_key", "delay_minutes", "event_type")
    description = render_template(DISRUPTION_TEMPLATE).alias(SOURCE_TEXT_COLUMN)
    descriptions = with_flight_id(facts, dim_flight).select("flight_id", description)
    return text.summarise(
        materialize(descriptions, "delay-texts"), SOURCE_TEXT_COLUMN, "summary"
    ).drop(SOURCE_TEXT_COLUMN)


def event_type_sentiment(
    disruptions: DataFrame, lexicon: DataFrame, dim_flight: DataFrame | None = None
) -> DataFrame:
    """Score the sentiment of each event type once, then replicate it per disruption fact row.

    If ``dim_flight`` is given, each fact row is counted once per dimension row matching its key.
    """
    if dim_flight is None:
        type_counts = disruptions.groupBy("event_type").count()
    else:
        per_flight = disruptions.groupBy("flight_key", "event_type").count()
        matched = salted_join(per_flight, dim_flight.select("flight_key"), "flight_key")
        type_counts = matched.groupBy("event_type").agg(*sum_columns("count"))
    descriptions = type_counts.withColumn(
        SOURCE_TEXT_COLUMN, render_template(CAUSE_TEMPLATE)
    )
    scores = text.score_sentiment(
        descriptions, SOURCE_TEXT_COLUMN, lexicon, "sentiment"
    )
    return repeat_rows(scores.drop(SOURCE_TEXT_COLUMN), "count")
