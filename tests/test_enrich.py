"""Tests for the LLM enrichment job, using a stub model that echoes and logs its prompts."""

import json
import uuid

from flightloom.feeds import EVENTS
from flightloom.plans.enrich import INSTRUCTIONS, LanguageModel, enrich
from flightloom.queries.context import read_clean_feeds
from flightloom.queries.definitions import get_definition_sql
from tests.support import assert_same_rows, run_sql

ENRICHMENTS = {
    "summary": ("alert_id", "alert_summaries"),
    "sentiment": ("event_id", "delay_reason_sentiment"),
    "translation": ("flight_id", "schedule_translation"),
    "answer": ("maintenance_event_id", "maintenance_answers"),
}


def create_echo_model(model_name, log_dir):
    def echo_prompts(prompts):
        (log_dir / uuid.uuid4().hex).write_text(json.dumps(prompts))
        return [f"{model_name}: {prompt}" for prompt in prompts]

    log_dir.mkdir()
    return LanguageModel(model_name, lambda: echo_prompts, batch_size=7)


def read_logged_prompts(log_dir):
    return [
        prompt for file in log_dir.iterdir() for prompt in json.loads(file.read_text())
    ]


def get_expected_rows(data_dir, model_name):
    rows = []
    for task, (id_column, definition) in ENRICHMENTS.items():
        sql = f"SELECT {id_column}, source_text FROM ({get_definition_sql(definition)})"
        for subject_id, text in run_sql(data_dir, sql).fetchall():
            response = text and f"{model_name}: {INSTRUCTIONS[task]}\n\n{text}"
            rows.append((task, subject_id, text, response))
    return rows


def test_each_prompt_is_sent_once_per_model(spark, store, messy_dir, tmp_path):
    read_feed = read_clean_feeds(spark, messy_dir)

    def read_feed_without_events(feed):
        return read_feed(feed).limit(0) if feed is EVENTS else read_feed(feed)

    first_model = create_echo_model("first", tmp_path / "first")
    enrich(store, read_feed_without_events, first_model)
    for _ in range(2):
        actual_df = enrich(store, read_feed, first_model)
    expected = get_expected_rows(messy_dir, "first")
    assert_same_rows(actual_df, expected)
    num_distinct_prompts = len({row[3] for row in expected} - {None})
    assert (
        len(read_logged_prompts(tmp_path / "first"))
        == num_distinct_prompts
        < len(expected)
    )

    second_model = create_echo_model("second", tmp_path / "second")
    assert_same_rows(
        enrich(store, read_feed, second_model), get_expected_rows(messy_dir, "second")
    )
