"""Summarization, sentiment analysis, translation and question answering over feed descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightloom.feeds import ALERTS, EVENTS, FLIGHTS, MAINTENANCE
from flightloom.operators import cleanse, narratives
from flightloom.operators.star import build_natural_key_star
from flightloom.queries.context import read_clean_feeds
from flightloom.schema import DIM_FLIGHT, DISRUPTIONS
from flightloom.sources.tables import GLOSSARY, LEXICON, read_table


def alert_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each alert and its flight using the three most distinctive sentences."""
    read_clean = read_clean_feeds(spark, data_dir)
    return narratives.alert_summaries(
        read_clean(ALERTS), read_clean(FLIGHTS, *narratives.ROUTE_COLUMNS)
    )


def delay_reason_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each reported delay reason from -1 to 1."""
    events = cleanse.clean_unflattened(
        read_table(spark, data_dir, EVENTS.table), EVENTS
    )
    return narratives.delay_reason_sentiment(
        events, read_table(spark, data_dir, LEXICON)
    )


def schedule_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each clean flight's schedule line into French, word for word."""
    flights = read_clean_feeds(spark, data_dir)(FLIGHTS)
    return narratives.schedule_translation(
        flights, read_table(spark, data_dir, GLOSSARY)
    )


def maintenance_answers(
    spark: SparkSession, data_dir: str, question: str = narratives.ISSUE_QUESTION
) -> DataFrame:
    """Extract the answer to a question from each clean maintenance record's description."""
    return narratives.maintenance_answers(
        read_clean_feeds(spark, data_dir)(MAINTENANCE), question
    )


def delay_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each disruption fact in at most three sentences."""
    read_star = build_natural_key_star(read_clean_feeds(spark, data_dir))
    return narratives.delay_summaries(
        read_star(DISRUPTIONS.name), read_star(DIM_FLIGHT.name)
    )


def event_type_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each disruption fact's event type from -1 to 1."""
    read_star = build_natural_key_star(read_clean_feeds(spark, data_dir))
    lexicon = read_table(spark, data_dir, LEXICON)
    return narratives.event_type_sentiment(
        read_star(DISRUPTIONS.name), lexicon, read_star(DIM_FLIGHT.name)
    )
