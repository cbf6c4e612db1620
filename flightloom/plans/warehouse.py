"""Storage layout of the warehouse layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightloom.feeds import FEEDS, Feed
from flightloom.operators.frames import union_all
from flightloom.operators.masking import ENGINEER_ROLE, READABLE_LAYERS
from flightloom.plans.catalog import Catalog
from flightloom.schema import AUDIT_TABLE, LIVE_TABLES, SCHEDULE_HISTORY
from flightloom.sources.files import Folder
from flightloom.sources.scratch import scratch_path
from flightloom.sources.store import Snapshot, Store
from flightloom.sources.tables import FeedReader, read_table, stream_table

SCRATCH_PREFIX = "scratch_"

RETIRED = "retired"
"""Archive folder for superseded published copies. No role can read it."""


class RawFeeds:
    """A point-in-time view of the raw feeds: attached history plus the rows loaded so far.

    ``history`` maps each raw table to the data directory that holds its historical rows.
    """

    def __init__(self, loads: Snapshot):
        self.loads = loads
        self.history: dict[str, str] = loads.notes.get("history", {})
        self._spark = loads.store.spark

    def __call__(self, feed: Feed) -> DataFrame:
        data_dir = self.history.get(feed.table)
        parts = [read_table(self._spark, data_dir, feed.table)] if data_dir else []
        if feed.table in self.loads or not parts:
            parts.append(self.loads.read(feed.table, feed.schema).drop("file_name"))
        return union_all(parts)

    def loaded_since(self, commit_number: int) -> FeedReader:
        """Return a reader for the rows loaded after the given raw-layer commit."""
        return lambda feed: self.loads.appended_since(
            feed.table, commit_number, feed.schema
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Stream a feed's existing rows and all rows loaded later."""
        data_dir = self.history.get(feed.table)
        parts = [stream_table(self._spark, data_dir, feed.table)] if data_dir else []
        return union_all([*parts, self.loads.store.stream(feed.table, feed.schema)])


class Warehouse:
    """A directory holding the ``raw``, ``stg`` and ``curated`` layers and their derived outputs.

    Tables that must be updated atomically share a store. Each commit updates the store's entries
    in the Spark catalog. ``catalog_prefix`` is prepended to the layer names there, so that several
    warehouses can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = root
        self.catalog_prefix = catalog_prefix
        self.raw = self._store("raw")
        self.audit = self._store(f"stg/{AUDIT_TABLE}")
        self.schedule_history = self._store(f"stg/{SCHEDULE_HISTORY}")
        self.curated = self._store("curated")
        self.replies = self._store("replies")

    @classmethod
    def scratch(
        cls, spark: SparkSession, catalog_prefix: str = SCRATCH_PREFIX
    ) -> Warehouse:
        """Create a scratch warehouse. Its prefix avoids catalog name collisions with a real one."""
        return cls(spark, scratch_path(spark, "warehouse"), catalog_prefix)

    def _store(self, name: str) -> Store:
        area = name.partition("/")[0]
        return Store(
            self.spark, f"{self.root}/{name}", lambda: Catalog.follow(self, area)
        )

    def staging(self, feed: Feed) -> Store:
        """Return a clean table's store. Each table has its own because a separate stream writes it."""
        return self._store(f"stg/{feed.clean_table}")

    def published(self, role: str) -> Store:
        """Return the store for a role's published copy. Storage permissions control access to it."""
        return self._store(f"published/{role}")

    def dashboard(self, role: str = ENGINEER_ROLE) -> Store:
        """Return the store for a role's dashboard results, inside that role's published folder."""
        return self._store(f"published/{role}/dashboard")

    def live(self, monitor: str) -> Store:
        """Return the store for a streaming monitor's tables."""
        return self._store(f"live/{monitor}")

    def unused_folders(self) -> list[str]:
        """List folders a retention policy may delete once all earlier jobs and readers finish."""
        stores = [
            self.raw,
            self.audit,
            self.schedule_history,
            self.curated,
            self.replies,
        ]
        stores += map(self.staging, FEEDS)
        stores += map(self.published, READABLE_LAYERS)
        stores += map(self.dashboard, READABLE_LAYERS)
        stores += map(self.live, LIVE_TABLES)
        root = Folder(self.spark, self.root)
        retired = [f"{root.path}/{folder}" for folder in root.find(f"{RETIRED}/*/*/*")]
        return [
            folder for store in stores for folder in store.unused_folders()
        ] + retired

    def attach_history(self, data_dir: str, feeds: Sequence[Feed] = FEEDS) -> None:
        """Register a data directory's feed tables as historical raw data, without copying them.

        The attached tables must not change afterwards. New rows are loaded from delivered files.
        """
        location = Folder(self.spark, data_dir).path
        with self.raw.commit() as commit:
            history = commit.notes.setdefault("history", {})
            for feed in feeds:
                if history.setdefault(feed.table, location) != location:
                    raise ValueError(
                        f"{feed.table} already starts from {history[feed.table]}."
                    )

    def raw_feeds(self, commit_number: int | None = None) -> RawFeeds:
        """Return the raw feeds as of the latest or the given commit, isolated from later loads."""
        return RawFeeds(self.raw.snapshot(commit_number))

    def staging_year(self) -> int | None:
        """Return the year that the clean tables were built for, or ``None`` if there are none."""
        years = (
            self.staging(feed).snapshot().notes.get("current_year") for feed in FEEDS
        )
        return next(filter(None, years), None)

    def clean(self, feed: Feed, *columns: str) -> DataFrame:
        """Read the given columns of a stored clean table, defaulting to the feed's columns."""
        return (
            self.staging(feed).read(feed.clean_table).select(*(columns or feed.columns))
        )
