"""Tests for approximate results: held-out accuracy of models and error bounds of sketches."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightloom.feeds import AIRCRAFT, ALERTS, EVENTS, FLIGHTS, TURNAROUNDS
from flightloom.operators import predictions, reports
from flightloom.operators.classifier import Classifier, Features
from flightloom.queries.context import read_clean_feeds
from flightloom.queries.dashboard import approx_delay_percentiles
from flightloom.queries.definitions import get_definition_sql
from flightloom.queries.insights import (
    TRAINING_CUT_OFF,
    alert_severity_model,
    delay_risk_model,
)
from tests.support import assert_same_rows, create_df, run_sql


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def risks(spark, sample_dir):
    return delay_risk_model(spark, sample_dir).collect()


@pytest.fixture(scope="module")
def grades(spark, sample_dir):
    return alert_severity_model(spark, sample_dir).collect()


def test_delay_risk_scores_all_held_out_flights_and_meets_auc_threshold(
    risks, sample_dir
):
    held_out_sql = f"""SELECT flight_id, scheduled_departure_ts, max_delay > 15
                FROM ({get_definition_sql("clean_flights")})
                LEFT JOIN ({get_definition_sql("worst_delays")}) USING (flight_id)
                WHERE scheduled_departure_ts >= '{TRAINING_CUT_OFF}'"""
    assert_same_rows(
        [row[:3] for row in risks], run_sql(sample_dir, held_out_sql).fetchall()
    )
    assert all(0 <= row.delay_probability <= 1 for row in risks)
    delayed_scores, on_time_scores = (
        np.array([row.delay_probability for row in risks if row.delayed is label])
        for label in (True, False)
    )
    roc_auc = np.greater.outer(delayed_scores, on_time_scores).mean()
    assert roc_auc > 0.72


def test_delay_risk_is_independent_of_held_out_events_and_partitioning(
    spark, risks, sample_dir
):
    read_feed = read_clean_feeds(spark, sample_dir)
    held_out_ids_df = create_df(spark, "flight_id string", [row[:1] for row in risks])
    rescored_df = predictions.predict_delay_risk(
        read_feed(FLIGHTS).repartition(5),
        read_feed(EVENTS).join(held_out_ids_df, "flight_id", "left_anti"),
        read_feed(TURNAROUNDS),
        read_feed(AIRCRAFT),
        TRAINING_CUT_OFF,
    )
    scores = Counter(rescored_df.drop("delayed").collect())
    assert scores == Counter((*row[:2], row.delay_probability) for row in risks)


def test_severity_model_beats_majority_class_baseline(grades):
    labelled_rows = [row for row in grades if row.severity]
    accuracy = np.mean(
        [row.predicted_severity == row.severity for row in labelled_rows]
    )
    baseline_accuracy = max(
        Counter(row.severity for row in labelled_rows).values()
    ) / len(labelled_rows)
    assert accuracy > baseline_accuracy + 0.2


def test_held_out_labels_do_not_leak_into_severity_predictions(
    spark, grades, sample_dir
):
    masked_severity = F.expr(
        f"IF(alert_ts < TIMESTAMP_NTZ '{TRAINING_CUT_OFF}', severity, 'OTHER')"
    )
    alerts_df = read_clean_feeds(spark, sample_dir)(ALERTS).withColumn(
        "severity", masked_severity
    )
    rescored_df = predictions.predict_alert_severity(alerts_df, TRAINING_CUT_OFF).drop(
        "severity"
    )
    assert_same_rows(
        rescored_df, [(*row[:2], row.predicted_severity) for row in grades]
    )


def test_models_score_all_edge_case_rows(spark, messy_dir):
    risk_rows = delay_risk_model(spark, messy_dir, date(2024, 3, 11)).collect()
    assert risk_rows and all(0 <= row.delay_probability <= 1 for row in risk_rows)

    severity_rows = alert_severity_model(spark, messy_dir).collect()
    non_training_sql = f"""SELECT alert_id, alert_ts, nullif(trim(severity, ' '), '') AS grade
                 FROM ({get_definition_sql("clean_alerts")})
                 WHERE grade IS NULL OR alert_ts IS NULL OR alert_ts >= '{TRAINING_CUT_OFF}'"""
    assert_same_rows(
        [row[:3] for row in severity_rows],
        run_sql(messy_dir, non_training_sql).fetchall(),
    )
    assert all(row.predicted_severity for row in severity_rows)


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], None),
        ([("only", 1, "x")], "only"),
        ([("it's", 1, "o'\\é"), ("other", None, None)] * 5, "it's"),
        ([("small", 1, None), ("large", 9, None)] * 5, "small"),
        ([("small", 1, ""), ("large", 9, "__unknown")] * 5, "small"),
    ],
)
def test_classifier_handles_minimal_training_data(spark, examples, expected):
    schema = "grade string, size int, kind string"
    features = Features(numbers=[F.col("size")], categories=[F.col("kind")])
    model = Classifier.fit(
        create_df(spark, schema, examples), "grade", features, penalty=0.1
    )
    predictions_df = model.predict(
        create_df(spark, schema, [(None, 1, "o'\\é")]), "guess"
    )
    assert predictions_df.first().guess == expected


@pytest.mark.parametrize(("kinds", "grades"), [(60, 2), (50, 50)])
def test_classifier_fits_high_cardinality_features_and_labels(spark, kinds, grades):
    columns = f"id % {kinds} AS kind", f"STRING(id % {grades}) AS grade"
    train_df = spark.range(10 * kinds).selectExpr(*columns)
    model = Classifier.fit(
        train_df, "grade", Features([], [F.col("kind")]), penalty=0.001
    )
    assert len(model.classes) == grades
    assert (
        model.predict(train_df, "guess").filter("guess = grade").count() == 10 * kinds
    )


def assert_percentiles(actual, delays_by_origin):
    assert {row.origin_airport for row in actual} == delays_by_origin.keys()
    for origin, event_count, *percentiles in actual:
        delays = np.array(delays_by_origin[origin])
        assert event_count == len(delays) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in delays
            assert (
                (delays < value).mean() - 0.005
                <= quantile
                <= (delays <= value).mean() + 0.005
            )


def test_delay_percentiles_for_small_groups(spark, messy_dir, sample_dir):
    sql = f"""SELECT origin_airport, list(delay_minutes)
              FROM ({get_definition_sql("disruptions")}) GROUP BY origin_airport"""
    for data_dir in (messy_dir, sample_dir):
        actual = approx_delay_percentiles(spark, data_dir).collect()
        assert_percentiles(actual, dict(run_sql(data_dir, sql).fetchall()))


def test_delay_percentiles_for_group_exceeding_sketch_size(spark):
    facts_df = spark.range(400_000).selectExpr(
        "1 AS flight_key", "id * id % 99991 AS delay_minutes"
    )
    flights_df = create_df(spark, "flight_key int, origin_airport string", [(1, "AAA")])
    delays = np.arange(400_000) ** 2 % 99991
    assert_percentiles(
        reports.delay_percentiles(facts_df, flights_df).collect(), {"AAA": delays}
    )
