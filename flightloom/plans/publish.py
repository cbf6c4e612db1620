"""Publish the data that each role is allowed to read.

Spark does not enforce grants on files, so each role gets its own copy and access is controlled by
the storage permissions on that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.feeds import FEEDS, FLIGHTS, Feed
from flightloom.operators import cleanse
from flightloom.operators.frames import with_labels, union_all
from flightloom.operators.kpis import KPI_VIEWS, compute_kpi
from flightloom.operators.masking import (
    MASK,
    READABLE_LAYERS,
    TRUSTED_ROLES,
    mask_star_schema,
)
from flightloom.plans.warehouse import RETIRED, RawFeeds, Warehouse
from flightloom.schema import KEYED_FLIGHTS, STAR_TABLES
from flightloom.session import concurrently
from flightloom.sources.files import Folder
from flightloom.sources.store import Snapshot


def _get_clean_table(
    warehouse: Warehouse, raw: RawFeeds, feed: Feed, star: Snapshot
) -> DataFrame:
    """Return the stored clean rows if they match the star snapshot, otherwise recompute them."""
    if feed is FLIGHTS and KEYED_FLIGHTS in star:
        return star.read(KEYED_FLIGHTS).select(*feed.columns)
    staged = warehouse.staging(feed).snapshot()
    year = star.notes["current_year"]
    staged_version = [
        staged.notes.get(key) for key in ("raw_commit", "current_year", "generation")
    ]
    if staged_version == [raw.loads.number, year, staged.number]:
        return staged.read(feed.clean_table).select(*feed.columns)
    return cleanse.clean(raw(feed), feed, year)


def _get_readable_relations(warehouse: Warehouse, role: str) -> dict[str, DataFrame]:
    """Return the relations a role may read, keyed by ``layer.name``, as of the star snapshot."""
    layers = READABLE_LAYERS[role]
    star = warehouse.curated.snapshot()
    raw = warehouse.raw_feeds(star.notes["raw_commit"])
    read_masked = mask_star_schema(star.read, role)
    relations = {f"curated.{table}": read_masked(table) for table in STAR_TABLES}
    relations |= {
        f"curated.{view}": compute_kpi(view, read_masked) for view in KPI_VIEWS
    }
    year = star.notes["current_year"]
    for feed in FEEDS:
        if "stg" in layers:
            relations[f"stg.{feed.clean_table}"] = _get_clean_table(
                warehouse, raw, feed, star
            )
            relations[f"stg.{feed.reject_view}"] = cleanse.get_rejected_rows(
                raw(feed), feed, year
            )
        if "raw" in layers:
            relations[f"raw.{feed.table}"] = raw(feed)
    return relations


def _archive_copy(warehouse: Warehouse, role: str, snapshot: Snapshot) -> None:
    """Archive a superseded copy where its role cannot read it. The retention policy deletes it."""
    root = Folder(warehouse.spark, warehouse.root)
    relative_path = snapshot.store.path.removeprefix(f"{root.path}/")
    for folder in {
        table.whole.rpartition("/")[0] for table in snapshot.tables.values()
    }:
        root.rename(
            f"{relative_path}/{folder}", f"{RETIRED}/{role}/{folder.rpartition('/')[2]}"
        )


def publish(warehouse: Warehouse, role: str) -> Snapshot:
    """Replace a role's copy of the warehouse.

    Fact keys are derived from real crew ids, but facts do not store those ids. The crew dimension
    is masked before any write or KPI aggregation, so an untrusted role's copy has no real crew ids.
    """
    if role not in READABLE_LAYERS:
        raise ValueError(
            f"Unknown role {role!r}. Choose from {', '.join(READABLE_LAYERS)}."
        )
    target = warehouse.published(role)
    relations = _get_readable_relations(warehouse, role)
    with target.commit() as commit:
        commit.tables.clear()
        concurrently(
            target.spark, lambda name: commit.replace(name, relations[name]), relations
        )
    _archive_copy(warehouse, role, commit.base)
    return target.snapshot()


def build_inventory(snapshot: Snapshot, role: str) -> DataFrame:
    """Return the total and masked row counts for each relation in a published copy."""

    def count_rows(name: str) -> DataFrame:
        layer, relation = name.split(".")
        has_mask = (
            role not in TRUSTED_ROLES and "crew_id" in snapshot.tables[name].columns
        )
        is_masked = F.col("crew_id") == MASK if has_mask else F.lit(False)
        counts = snapshot.read(name).agg(
            F.count("*").alias("row_count"), F.count_if(is_masked).alias("masked_rows")
        )
        return with_labels(counts, role=role, layer=layer, relation=relation)

    return union_all(map(count_rows, sorted(snapshot.tables)))
