"""Tests for how work is coordinated across the warehouse's streaming queries."""

import time

from flightloom.plans import origins
from flightloom.plans.load import LOAD_HISTORY
from flightloom.queries.streams import stream_warehouse
from flightloom.streaming import service
from tests.support import assert_matches_definition


def test_large_backlog_loads_during_initial_build_and_is_aggregated_in_one_pass(
    spark, messy_dir, no_broadcast, monkeypatch
):
    build_star = service.build_star
    origin_totals = origins._origin_totals
    aggregated_versions = []

    def build_star_after_load(curated, raw, year):
        deadline = time.monotonic() + 180
        while LOAD_HISTORY not in raw.loads.store.snapshot():
            assert (
                time.monotonic() < deadline
            ), "No file was loaded while the star was being built."
            time.sleep(0.5)
        return build_star(curated, raw, year)

    def spy_origin_totals(star, *args):
        aggregated_versions.append(star.number)
        return origin_totals(star, *args)

    monkeypatch.setattr(service, "build_star", build_star_after_load)
    monkeypatch.setattr(origins, "_origin_totals", spy_origin_totals)
    metrics_df = stream_warehouse(spark, messy_dir)
    assert aggregated_versions == [1, 2]
    assert_matches_definition(metrics_df, messy_dir, "streamed_punctuality")
    assert not spark.streams.active
