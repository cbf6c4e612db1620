"""Tests for incremental star schema refreshes when the new data is too large to broadcast."""

import re

from flightloom.operators.skew import salted_join
from flightloom.operators.star import build_incremental_assignments, with_natural_ids
from flightloom.plans.curated import build_star, refresh_star
from flightloom.plans.load import load_files
from flightloom.queries.context import (
    AS_OF,
    create_scratch_warehouse,
    read_staged_deliveries,
)
from flightloom.schema import ASSIGNMENTS, FACTS
from flightloom.session import hash_joins
from flightloom.sources.store import Commit
from tests.support import NONDETERMINISTIC_KEYS, assert_same_rows


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_refresh_joins_crew_facts_once_per_dimension_and_matches_full_rebuild(
    spark, store, messy_dir, no_broadcast, monkeypatch
):
    plans, original_append = {}, Commit.append

    def spy_append(commit, name, df, *args):
        plans[name] = get_executed_plan(df)
        return original_append(commit, name, df, *args)

    warehouse = create_scratch_warehouse(spark, messy_dir)
    build_star(warehouse.curated, warehouse.raw_feeds(), AS_OF.year)
    load_files(warehouse.raw, read_staged_deliveries(spark, messy_dir))
    monkeypatch.setattr(Commit, "append", spy_append)
    refreshed = refresh_star(warehouse.curated, warehouse.raw_feeds())
    assert len(re.findall(r"Join\b", plans[ASSIGNMENTS.name])) == len(
        ASSIGNMENTS.dimensions
    )

    rebuilt = build_star(store, warehouse.raw_feeds(), AS_OF.year)
    for fact in FACTS.values():
        actual_df, expected_df = (
            with_natural_ids(fact, star.read) for star in (refreshed, rebuilt)
        )
        assert_same_rows(
            actual_df.drop(*NONDETERMINISTIC_KEYS),
            expected_df.drop(*NONDETERMINISTIC_KEYS),
        )


def test_existing_facts_for_hot_crew_id_are_not_recomputed(spark, no_broadcast):
    num_existing = 100_000
    duties_df = spark.range(num_existing + 1).selectExpr(
        "id AS flight_key",
        "STRING(id) AS flight_id",
        "id AS crew_key",
        "'CR1' AS crew_id",
        "TIMESTAMP_NTZ '2025-01-01 08:00' AS duty_start_ts",
        "TIMESTAMP_NTZ '2025-01-01 09:00' AS duty_end_ts",
    )
    existing_df, new_df = (
        duties_df.filter(f"crew_key {op} {num_existing}") for op in "<="
    )
    existing_dims, new_dims = (
        dict.fromkeys(ASSIGNMENTS.dimensions, df) for df in (existing_df, new_df)
    )
    assert (
        build_incremental_assignments(
            existing_df, new_df, existing_dims, new_dims
        ).count()
        == 2 * num_existing + 1
    )


def test_shuffle_join_sorts_by_join_key_hash_first(spark, no_broadcast):
    ids_df = spark.range(100).selectExpr("STRING(id) AS name")
    leading_sort_keys = re.findall(
        r"Sort \[(\w+)", get_executed_plan(salted_join(ids_df, ids_df, "name"))
    )
    assert leading_sort_keys == ["_hash", "_hash"]


def test_small_partition_join_skips_sort_only_inside_hash_joins_context(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.unset("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold")

    def join_uses_sort() -> bool:
        ids_df = session.range(100).selectExpr("STRING(id) AS name")
        joined_df = salted_join(ids_df, ids_df, "name")
        assert len(joined_df.collect()) == 100
        return "Sort" in get_executed_plan(joined_df)

    with hash_joins(session):
        assert not join_uses_sort()
    assert join_uses_sort()
