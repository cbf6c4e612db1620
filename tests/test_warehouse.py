"""End-to-end tests on a persistent warehouse: builds, refreshes, merges, catalog and publishing."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flightloom.cli import main
from flightloom.feeds import (
    AIRCRAFT,
    CREW,
    EVENTS,
    FEEDS,
    FLIGHTS,
    GATES,
    MAINTENANCE,
    TURNAROUNDS,
)
from flightloom.operators import masking, star
from flightloom.operators.kpis import KPI_VIEWS, compute_kpi
from flightloom.plans.catalog import Catalog
from flightloom.plans.curated import build_star, refresh_star
from flightloom.plans.diagnose import REPORTS
from flightloom.plans.load import load_csv, load_json
from flightloom.plans.origins import update_origin_punctuality
from flightloom.plans.publish import publish
from flightloom.plans.staging import build_staging, merge_flights
from flightloom.plans.warehouse import Warehouse
from flightloom.queries.context import AS_OF, create_scratch_warehouse
from flightloom.queries.curated import layer_views
from flightloom.schema import FACTS, KEYED_DIMENSIONS, ORIGIN_PUNCTUALITY, STAR_TABLES
from flightloom.sources.csv_files import parse_valid_files
from flightloom.sources.tables import STAGED_CSV, STAGED_JSON, read_table, table_path
from tests.support import (
    NONDETERMINISTIC_KEYS,
    assert_matches_definition,
    assert_same_rows,
    parse_ts,
    to_multiset,
    create_df,
    create_input_df,
)


@pytest.fixture(scope="module")
def built_root(spark, tmp_path_factory, messy_dir):
    root = tmp_path_factory.mktemp("built")
    warehouse = Warehouse(spark, str(root))
    warehouse.attach_history(messy_dir)
    raw_feeds = warehouse.raw_feeds()
    build_staging(warehouse, raw_feeds, AS_OF.year)
    build_star(warehouse.curated, raw_feeds, AS_OF.year, staged=warehouse.clean)
    return root


@pytest.fixture
def warehouse(spark, tmp_path, built_root):
    """Return a per-test copy of the warehouse built from the edge-case feeds."""
    return Warehouse(spark, str(shutil.copytree(built_root, tmp_path / "warehouse")))


def resolve_surrogate_keys(snapshot, name):
    """Return a star schema table with each surrogate key replaced by its dimension attributes."""
    df = snapshot.read(name)
    for dimension in FACTS[name].dimensions if name in FACTS else ():
        df = df.join(snapshot.read(dimension.name), dimension.key, "left")
    return df.drop(*NONDETERMINISTIC_KEYS)


def append_raw(warehouse, feed, *rows):
    with warehouse.raw.commit() as commit:
        commit.append(
            feed.table, create_input_df(warehouse.spark, feed.table, list(rows))
        )


def test_refresh_matches_rebuild_and_preserves_keys(
    spark, warehouse, store, messy, messy_dir
):
    initial = warehouse.curated.snapshot()
    update_origin_punctuality(warehouse)
    for offset in (0, 1):
        load_csv(
            warehouse.raw,
            create_input_df(spark, STAGED_CSV, messy[STAGED_CSV][offset::2]),
        )
        load_json(
            warehouse.raw,
            create_input_df(spark, STAGED_JSON, messy[STAGED_JSON][offset::2]),
        )
        refreshed = refresh_star(warehouse.curated, warehouse.raw_feeds())
        update_origin_punctuality(warehouse)
    metrics_df = warehouse.live(ORIGIN_PUNCTUALITY).read(ORIGIN_PUNCTUALITY)
    assert_matches_definition(metrics_df, messy_dir, "streamed_punctuality")
    assert (
        refresh_star(warehouse.curated, warehouse.raw_feeds()).number
        == refreshed.number
    )

    rebuilt = build_star(store, warehouse.raw_feeds(), AS_OF.year)
    for name in STAR_TABLES:
        assert_same_rows(
            resolve_surrogate_keys(refreshed, name),
            resolve_surrogate_keys(rebuilt, name),
        )
    for name in KPI_VIEWS:
        assert_same_rows(
            compute_kpi(name, refreshed.read), compute_kpi(name, rebuilt.read)
        )
    crew_counts_df = (
        resolve_surrogate_keys(refreshed, "fact_crew_assignment")
        .groupBy("crew_id")
        .count()
    )
    assert_same_rows(
        compute_kpi("kpi_crew_utilization", refreshed.read), crew_counts_df
    )

    for name, dimension in KEYED_DIMENSIONS.items():
        stable_cols = (
            dimension.columns[:2] if name == "dim_flight" else dimension.columns
        )
        before, after = (
            to_multiset(snapshot.read(name).select(*stable_cols))
            for snapshot in (initial, refreshed)
        )
        assert before < after
        assert sorted(row[0] for row in after.elements()) == list(
            range(1, after.total() + 1)
        )


def test_rescheduling_outside_date_dimension_removes_fact_and_old_airport(
    spark, tmp_path
):
    def make_flight(day, origin):
        return {
            "flight_id": "FL1",
            "aircraft_id": "AC1",
            "origin_airport": origin,
            "scheduled_departure_ts": parse_ts(f"{day} 08:00"),
            "scheduled_arrival_ts": parse_ts(f"{day} 09:00"),
        }

    warehouse = Warehouse(spark, str(tmp_path))
    aircraft = {
        "aircraft_id": "AC1",
        "maintenance_status": "OK",
        "manufacture_year": 2000,
    }
    append_raw(warehouse, AIRCRAFT, aircraft)
    append_raw(warehouse, FLIGHTS, make_flight("2026-09-26", "OLD"))
    before = build_star(warehouse.curated, warehouse.raw_feeds(), AS_OF.year)
    append_raw(warehouse, FLIGHTS, make_flight("2026-09-27", "NEW"))
    after = refresh_star(warehouse.curated, warehouse.raw_feeds())
    assert [
        snapshot.read("fact_flight_operation").count() for snapshot in (before, after)
    ] == [1, 0]
    assert_same_rows(after.read("dim_airport"), [("NEW",), (None,)])
    assert_same_rows(
        after.read("dim_flight").select("flight_key", "origin_airport"), [(1, "NEW")]
    )


def test_refresh_links_early_arriving_events_without_rereading_feed(spark, tmp_path):
    def make_flight(flight_id, origin, hour):
        schedule = {"scheduled_departure_ts": parse_ts(f"2025-01-01 {hour}:00")}
        schedule["scheduled_arrival_ts"] = parse_ts("2025-01-02")
        return {
            "flight_id": flight_id,
            "aircraft_id": "AC1",
            "origin_airport": origin,
        } | schedule

    def append_and_refresh(feed, row):
        append_raw(warehouse, feed, row)
        facts_df = refresh_star(warehouse.curated, warehouse.raw_feeds()).read(
            "fact_disruption_event"
        )
        update_origin_punctuality(warehouse)
        metrics_df = warehouse.live(ORIGIN_PUNCTUALITY).read(ORIGIN_PUNCTUALITY)
        counts_by_origin = dict(
            metrics_df.select("origin_airport", "total_flights").collect()
        )
        assert facts_df.count() == sum(counts_by_origin.values())
        return counts_by_origin

    warehouse = Warehouse(spark, str(tmp_path))
    event = {
        "event_id": "E1",
        "flight_id": "FL1",
        "status_code": "LATE",
        "tags": ["a", "b"],
    }
    for feed, row in ((EVENTS, event), (MAINTENANCE, {}), (GATES, {})):
        append_raw(warehouse, feed, row)
    build_star(warehouse.curated, warehouse.raw_feeds(), AS_OF.year)
    assert append_and_refresh(FLIGHTS, make_flight("FL2", "AAA", 10)) == {"AAA": 0}

    # Corrupt the already processed files so that any attempt to reread them fails.
    for file in tmp_path.glob("raw/0000000[123]/*/*.parquet"):
        file.write_bytes(b"unreadable")
    assert append_and_refresh(FLIGHTS, make_flight("FL1", "BBB", 10)) == {
        "AAA": 0,
        "BBB": 2,
    }
    append_raw(warehouse, FLIGHTS, make_flight("FL1", "CCC", 11))
    assert append_and_refresh(FLIGHTS, make_flight("fl1", "AAA", 10)) == {
        "AAA": 2,
        "CCC": 2,
    }


def test_failed_rebuild_preserves_existing_star_schema(warehouse, monkeypatch):
    before = warehouse.curated.snapshot()
    monkeypatch.setattr(star, "crew_fact_counts", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        build_star(warehouse.curated, warehouse.raw_feeds(), AS_OF.year)
    assert warehouse.curated.snapshot().tables == before.tables


def test_refresh_requires_complete_star_schema(warehouse, store):
    with pytest.raises(ValueError, match="complete star"):
        refresh_star(store, warehouse.raw_feeds())


def test_attach_history_rejects_different_source(warehouse, messy_dir, tmp_path):
    warehouse.attach_history(messy_dir)
    with pytest.raises(ValueError, match="already starts from"):
        warehouse.attach_history(str(tmp_path))


def test_merge_flights_is_idempotent(spark, warehouse, messy_dir):
    updates_df = parse_valid_files(read_table(spark, messy_dir, STAGED_CSV), FLIGHTS)
    first_df, second_df = (
        merge_flights(warehouse.staging(FLIGHTS), updates_df) for _ in range(2)
    )
    assert {row.change for row in first_df.collect()} == {
        "INSERTED",
        "UPDATED",
        "UNCHANGED",
    }
    assert_same_rows(second_df, first_df.withColumn("change", F.lit("UNCHANGED")))


def test_schedule_history_on_persistent_warehouse(spark, warehouse, messy_dir):
    load_csv(warehouse.raw, read_table(spark, messy_dir, STAGED_CSV))
    assert main(["history", warehouse.root]) == main(["history", warehouse.root]) == 0
    history_df = spark.table("stg.flight_schedule_history")
    assert_matches_definition(history_df, messy_dir, "flight_schedule_history")


def test_catalog_views_reflect_table_changes(spark, warehouse, messy_dir):
    catalog = Catalog.register(warehouse)
    for name in (*(f"curated.{view}" for view in KPI_VIEWS), "stg.rejected_flights"):
        assert_matches_definition(spark.table(name), messy_dir, name.partition(".")[2])
    assert catalog.table("stg.clean_flights").columns == FLIGHTS.columns
    assert catalog.table("curated.dim_crew", preview=5).count() == 5

    rejected_count = spark.table("stg.rejected_gates").count()
    append_raw(warehouse, GATES, {})
    assert spark.table("stg.rejected_gates").count() == rejected_count + 1
    append_raw(Warehouse(spark, f"{warehouse.root}/", "another_prefix_"), GATES, {})
    assert (
        spark.sql("SELECT count(*) FROM stg.rejected_gates").first()[0]
        == rejected_count + 2
    )

    Catalog.register(create_scratch_warehouse(spark, messy_dir, catalog_prefix=""))
    assert not spark.catalog.tableExists("curated.kpi_maintenance")
    append_raw(warehouse, GATES, {})
    assert spark.table("stg.rejected_gates").count() == rejected_count


def test_sql_enforces_role_based_masking_and_access_control(spark, warehouse):
    catalog = Catalog.register(warehouse)
    crew_file = warehouse.curated.read("dim_crew").inputFiles()[0]
    spark.table("curated.dim_crew").createOrReplaceTempView("side_door")
    for query in (
        "SELECT crew_id FROM curated.kpi_crew_utilization",
        "SELECT DISTINCT curated.dim_crew.crew_id /* it's hidden */ FROM `CURATED` . Dim_Crew",
        "WITH c AS (TABLE curated.dim_crew) SELECT (SELECT max(crew_id) FROM c)",
        "SELECT min(crew_id) FROM curated.fact_crew_assignment NATURAL JOIN curated.dim_crew",
    ):
        assert_same_rows(catalog.sql(query, masking.READ_ONLY_ROLE), [(masking.MASK,)])
        assert (masking.MASK,) not in catalog.sql(
            query, masking.ENGINEER_ROLE
        ).collect()
    assert (
        catalog.sql("SELECT 'curated.dim_crew'", "GUEST").first()[0]
        == "curated.dim_crew"
    )

    for query in (
        "SELECT 1 FROM curated.dim_flight JOIN stg.clean_crew USING (flight_id)",
        "SELECT 1 FROM curated.dim_date WHERE EXISTS (FROM raw.crew_assignments SELECT 1)",
        "WITH hidden AS (TABLE stg.rejected_crew) SELECT 1 FROM range(1), LATERAL (TABLE hidden)",
        "SELECT crew_id FROM IDENTIFIER('curated.' || 'dim_crew')",
        f"SELECT crew_id FROM parquet.`{crew_file}`",
        "TABLE side_door",
        "TABLE curated.crew_fact_counts",
        "SELECT (SELECT try_reflect('java.lang.System', 'lineSeparator'))",
        "DROP VIEW curated.dim_date",
    ):
        with pytest.raises(PermissionError):
            catalog.sql(query, masking.READ_ONLY_ROLE)
    with pytest.raises(PermissionError):
        catalog.table("curated.dim_date", role="GUEST")


@pytest.mark.parametrize("report", REPORTS)
def test_reports_on_persistent_warehouse(spark, warehouse, messy_dir, tmp_path, report):
    if report == "unknown_json_keys":
        load_json(warehouse.raw, read_table(spark, messy_dir, STAGED_JSON))
    output = str(tmp_path / "report")
    assert main(["diagnose", warehouse.root, report, "--output", output]) == 0
    definition = "staging_build" if report == "reconciliation" else report
    assert_matches_definition(spark.read.parquet(output), messy_dir, definition)


@pytest.mark.parametrize(
    ("command", "definition"), [("faults", "typed_landing"), ("resent", "resent_files")]
)
def test_reports_on_staged_files(spark, data_root, tmp_path, command, definition):
    staged_dir = str(data_root / "sf0.01")
    output = str(tmp_path / "report")
    assert main([command, "--staged", staged_dir, "--output", output]) == 0
    assert not spark.read.parquet(output).isEmpty()
    assert_matches_definition(spark.read.parquet(output), staged_dir, definition)


def test_cross_layer_query_requires_only_four_feeds(spark, tmp_path, messy_dir):
    required_feeds = (FLIGHTS, GATES, TURNAROUNDS, EVENTS)
    for feed in required_feeds:
        shutil.copy(table_path(messy_dir, feed.table), tmp_path)
    assert_matches_definition(
        layer_views(spark, str(tmp_path)), messy_dir, "layer_views"
    )
    for feed in FEEDS:
        for name in (
            f"raw.{feed.table}",
            f"stg.{feed.clean_table}",
            f"stg.{feed.reject_view}",
        ):
            assert spark.catalog.tableExists(name) == (feed in required_feeds)


@pytest.mark.parametrize("role", [masking.READ_ONLY_ROLE, "sysadmin", "crew_id", None])
def test_masks_all_values_including_null_for_untrusted_roles(spark, role):
    crew_df = create_df(
        spark, "crew_id string, crew_role string", [("SYSADMIN", "PILOT"), (None, None)]
    )
    assert_same_rows(
        masking.mask_column(crew_df, role),
        [(masking.MASK, "PILOT"), (masking.MASK, None)],
    )
    for trusted_role in masking.TRUSTED_ROLES:
        assert_same_rows(masking.mask_column(crew_df, trusted_role), crew_df)


def test_read_only_published_files_contain_no_crew_ids(warehouse):
    for _ in range(2):
        published = publish(warehouse, masking.READ_ONLY_ROLE)
    assert published.tables.keys() == {
        f"curated.{name}" for name in (*STAR_TABLES, *KPI_VIEWS)
    }
    dim_crew = warehouse.curated.read("dim_crew")
    assert published.read("curated.dim_crew").count() == dim_crew.count()
    fact_count = published.read("curated.fact_crew_assignment").count()
    assert_same_rows(
        published.read("curated.kpi_crew_utilization"), [(masking.MASK, fact_count)]
    )

    unmasked_ids = {row.crew_id for row in dim_crew.collect()} - {None}
    for file in (Path(warehouse.root) / "published").rglob("*.parquet"):
        for column in pq.read_table(file).to_pydict().values():
            assert unmasked_ids.isdisjoint(column)


def test_republish_updates_catalog_and_retires_previous_version(spark, warehouse):
    previous = publish(warehouse, masking.READ_ONLY_ROLE)
    assert warehouse.unused_folders() == []
    Catalog.register(warehouse)
    publish(warehouse, masking.READ_ONLY_ROLE)
    assert len(warehouse.unused_folders()) == len(previous.tables)
    assert len(list(Path(warehouse.root, "published").rglob("curated.dim_crew"))) == 1
    crew_df = spark.table("read_only_role_curated.dim_crew")
    assert all("/00000002-" in file for file in crew_df.inputFiles())
    assert_same_rows(crew_df.select("crew_id").distinct(), [(masking.MASK,)])


def test_published_layers_are_consistent_with_star_schema_snapshot(
    spark, warehouse, messy_dir
):
    load_csv(warehouse.raw, read_table(spark, messy_dir, STAGED_CSV))
    raw_feeds = warehouse.raw_feeds()
    build_staging(warehouse, raw_feeds, AS_OF.year, [CREW], raw_feeds.loads.number)
    published = publish(warehouse, masking.ENGINEER_ROLE)
    for name in (
        "stg.clean_crew",
        "stg.rejected_crew",
        "stg.clean_flights",
        "curated.dim_crew",
    ):
        assert_matches_definition(
            published.read(name), messy_dir, name.partition(".")[2]
        )


def test_publish_rejects_unknown_role(warehouse):
    with pytest.raises(ValueError, match="Unknown role"):
        publish(warehouse, "GUEST")


def test_cli_writes_query_result(spark, tmp_path, messy_dir):
    output = str(tmp_path / "result")
    assert main(["query", "alerts_by_severity", messy_dir, "--output", output]) == 0
    assert_matches_definition(
        spark.read.parquet(output), messy_dir, "alerts_by_severity"
    )


def test_cli_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "The ten routes with the highest mean delay." in capsys.readouterr().out
