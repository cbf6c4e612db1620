"""Build the staging layer in batch and merge incoming data into it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from flightloom.feeds import FEEDS, FLIGHTS, Feed
from flightloom.operators import audit, cleanse, periods
from flightloom.operators.frames import union_all
from flightloom.operators.skew import salted_join
from flightloom.plans.load import get_arrival_times
from flightloom.plans.warehouse import RawFeeds, Warehouse
from flightloom.schema import AUDIT_TABLE, SCHEDULE_HISTORY
from flightloom.session import concurrently
from flightloom.sources.scratch import materialize
from flightloom.sources.store import Store
from flightloom.sources.tables import FeedReader, read_table


def build_staging(
    warehouse: Warehouse,
    raw: FeedReader,
    current_year: int,
    feeds: Sequence[Feed] = FEEDS,
    raw_commit: int | None = None,
) -> None:
    """Create or replace the clean tables that ``warehouse.clean`` reads.

    Run this when the year changes, because streams do not reprocess aircraft previously rejected
    as too new. Streams that maintain these tables get new checkpoints. If ``raw_commit`` identifies
    the raw-layer commit that ``raw`` reads, they can resume from it instead of starting over.
    """

    def build_clean_table(feed: Feed) -> None:
        rows = cleanse.clean(
            raw(feed), feed, current_year, cleanse.stored_columns(feed)
        )
        with warehouse.staging(feed).commit() as commit:
            commit.replace(feed.clean_table, rows)
            commit.notes = {
                "current_year": current_year,
                "raw_commit": raw_commit,
                "generation": commit.number,
            }

    concurrently(warehouse.spark, build_clean_table, feeds)


def merge_flights(target: Store, incoming: DataFrame) -> DataFrame:
    """Upsert incoming flights and return all flights with their ``change`` label.

    Only inserted and updated rows are written, in one atomic commit. The higher-precedence version
    is kept regardless of arrival order, so the merge is idempotent.
    """
    with target.commit() as commit:
        existing = commit.read(FLIGHTS.clean_table)
        upserts = cleanse.flight_changes(
            existing, materialize(incoming, "arrived-flights")
        )
        changes = materialize(upserts, "flight-changes")
        commit.upsert(FLIGHTS.clean_table, changes, ["raw_flight_id"])
    return cleanse.label_changes(existing, changes)


def append_audit(audit_log: Store, raw_flights: DataFrame, load_ts: datetime) -> None:
    """Append the current counts of raw, clean and rejected flights to the audit log."""
    with audit_log.commit() as commit:
        commit.append(AUDIT_TABLE, audit.audit_flights(raw_flights, load_ts))


def get_flight_versions(raw: RawFeeds) -> DataFrame:
    """Return all raw flights with their file's ``arrived_ts`` (null for history and backfills)."""
    loaded = raw.loads.read(FLIGHTS.table, f"file_name string, {FLIGHTS.schema}")
    parts = [salted_join(loaded, get_arrival_times(raw.loads), "file_name", "left")]
    if data_dir := raw.history.get(FLIGHTS.table):
        parts.append(read_table(loaded.sparkSession, data_dir, FLIGHTS.table))
    return union_all(parts)


def rebuild_schedule_history(target: Store, versions: DataFrame) -> DataFrame:
    """Rebuild the schedule history from raw flight rows and their ``arrived_ts``.

    A late-arriving file can change any earlier period, so the history is fully recomputed. This
    also makes reruns idempotent.
    """
    with target.commit() as commit:
        commit.replace(SCHEDULE_HISTORY, periods.schedule_history(versions))
    return target.read(SCHEDULE_HISTORY)
