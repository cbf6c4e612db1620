"""Test that publishing the flight tables avoids unnecessary work."""

import re

from flightloom.feeds import FEEDS, FLIGHTS
from flightloom.operators import cleanse
from flightloom.operators.masking import ENGINEER_ROLE
from flightloom.plans.curated import build_star
from flightloom.plans.publish import publish
from flightloom.queries.context import AS_OF, create_scratch_warehouse
from flightloom.sources.tables import read_table
from tests.support import assert_matches_definition


def test_publish_reuses_deduplicated_flights_from_star_schema(
    spark, messy_dir, monkeypatch
):
    cleaned_feeds = set()
    original_clean = cleanse.clean

    def spy_clean(raw_df, feed, *args):
        cleaned_feeds.add(feed)
        return original_clean(raw_df, feed, *args)

    warehouse = create_scratch_warehouse(spark, messy_dir)
    build_star(warehouse.curated, warehouse.raw_feeds(), AS_OF.year)
    monkeypatch.setattr(cleanse, "clean", spy_clean)
    published = publish(warehouse, ENGINEER_ROLE)
    assert cleaned_feeds == set(FEEDS) - {FLIGHTS}
    for name in (FLIGHTS.clean_table, FLIGHTS.reject_view):
        assert_matches_definition(published.read(f"stg.{name}"), messy_dir, name)


def test_rejected_flights_are_sorted_by_id_hash_first(spark, messy_dir, capsys):
    cleanse.get_rejected_rows(
        read_table(spark, messy_dir, FLIGHTS.table), FLIGHTS
    ).explain()
    assert re.findall(r"Sort \[(\w+)", capsys.readouterr().out) == [
        "id_hash",
        "id_hash",
    ]
