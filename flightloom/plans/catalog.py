"""Register warehouse layers in the Spark catalog as ``raw.*``, ``stg.*`` and ``curated.*``.

Once they exist, monitoring tables are registered as ``live.*``, and each role's published copy and
dashboard under names such as ``read_only_role_curated.*`` and ``read_only_role_dashboard.*``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from threading import RLock
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from flightloom.feeds import FEEDS, JSON_FEEDS, Feed
from flightloom.operators.cleanse import rejected_sql
from flightloom.operators.kpis import KPI_VIEWS, kpi_sources
from flightloom.operators.masking import MASK, READABLE_LAYERS, TRUSTED_ROLES
from flightloom.plans.grants import authorize_query
from flightloom.plans.load import DOCUMENT_TABLES, LOAD_HISTORY, UNREADABLE_DOCUMENTS
from flightloom.schema import (
    AUDIT_TABLE,
    CURATED_TABLES,
    DIM_CREW,
    LAYERS,
    LIVE_TABLES,
    SCHEDULE_HISTORY,
    STAR_TABLES,
)
from flightloom.session import concurrently
from flightloom.sources.files import Folder
from flightloom.sources.store import Snapshot
from flightloom.sources.tables import table_path

if TYPE_CHECKING:
    from flightloom.plans.warehouse import RawFeeds, Warehouse

AREAS = (*LAYERS, "live", "published")
"""Warehouse folders whose tables are registered in the catalog."""

# Curated relations that expose crew ids have masked versions in this namespace for untrusted roles.
_MASKED = "masked"
_CREW_ID_RELATIONS = (
    DIM_CREW.name,
    *(view for view in KPI_VIEWS if DIM_CREW.name in kpi_sources(view)),
)

_STRING_LITERAL_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_NAMESPACES = "namespaces"

_Views = dict[str, str | None]
"""Maps each ``layer.name`` to its view SQL, or ``None`` if the warehouse has no data for it."""

_catalog_lock = RLock()


def _table_views(layer: str, snapshot: Snapshot, names: Iterable[str]) -> _Views:
    return {
        f"{layer}.{n}": snapshot.view_sql(n) if n in snapshot else None for n in names
    }


def _raw_feed_view(raw: RawFeeds, feed: Feed) -> str | None:
    """Return SQL that unions a feed's attached history and loaded rows, or ``None`` if it has neither."""
    sources = []
    if feed.table in raw.history:
        sources.append(f"parquet.`{table_path(raw.history[feed.table], feed.table)}`")
    if feed.table in raw.loads:
        sources.append(f"({raw.loads.view_sql(feed.table)})")
    columns = ", ".join(field.name for field in feed.fields)
    return (
        " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources)
        or None
    )


def _clean_view(staged: Snapshot, feed: Feed) -> str | None:
    if feed.clean_table not in staged:
        return None
    return (
        f"SELECT {', '.join(feed.columns)} FROM ({staged.view_sql(feed.clean_table)})"
    )


def _hash_query(query: str | None) -> str | None:
    return query and hashlib.sha256(query.encode()).hexdigest()


class Catalog:
    """Maintains a Spark catalog view for every warehouse table and view. Create with ``register``.

    Stored tables are also exposed as views, since replacing a view is atomic and touches no files.
    All state lives in the Spark catalog, so a commit updates its views regardless of which object
    made it. A process with a separate catalog must call ``refresh`` to see other processes' commits.
    """

    def __init__(self, warehouse: Warehouse, prefix: str):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._prefix = prefix
        self._folder = Folder(warehouse.spark, f"{warehouse.root}/{_NAMESPACES}")

    @classmethod
    def register(cls, warehouse: Warehouse) -> Catalog:
        """Create the namespaces and views, and keep them in sync with future commits."""
        catalog = cls(warehouse, warehouse.catalog_prefix)
        with _catalog_lock:
            for layer in LAYERS:
                catalog._create_namespace(layer)
            set_owner_sql = (
                f"COMMENT ON NAMESPACE {catalog._prefix}raw IS '{catalog._signature()}'"
            )
            warehouse.spark.sql(set_owner_sql)
            if not catalog._folder.exists(marker_file := f"prefix={catalog._prefix}"):
                catalog._folder.write_text(marker_file, "")
            catalog.refresh()
        return catalog

    @classmethod
    def follow(cls, warehouse: Warehouse, area: str) -> None:
        """Refresh the views that the warehouse still owns after a commit to one of ``AREAS``."""
        for marker_file in Folder(warehouse.spark, warehouse.root).find(
            f"{_NAMESPACES}/prefix=*"
        ):
            catalog = cls(warehouse, marker_file.partition("=")[2])
            with _catalog_lock:
                if area in AREAS and catalog._owns_its_names():
                    catalog.refresh([area])

    def sql(self, query: str, role: str | None = None) -> DataFrame:
        """Run SQL against the current warehouse data as ``role``, or as the owner by default.

        With a role, raises ``PermissionError`` unless the statement is a query that reads only views
        in that role's layers. For untrusted roles, crew ids are masked on read, before any filter,
        join or aggregation, including inside views.
        """
        if role is None:
            return self._spark.sql(query)
        if role in TRUSTED_ROLES:
            allowed_prefixes = tuple(
                f"{self._prefix}{layer}.".lower() for layer in (*LAYERS, "live")
            )
            return authorize_query(
                self._spark, query, lambda name: name.startswith(allowed_prefixes)
            )
        curated_names = (*STAR_TABLES, *KPI_VIEWS) if role in READABLE_LAYERS else ()
        allowed_views = {
            self._name_for_untrusted(name).lower() for name in curated_names
        }
        return authorize_query(
            self._spark, self._with_masked_names(query), allowed_views.__contains__
        )

    def table(
        self, name: str, preview: int | None = None, role: str | None = None
    ) -> DataFrame:
        """Read ``layer.name``, limited to ``preview`` rows if given."""
        df = self.sql(f"TABLE {self._prefix}{name}", role)
        return df if preview is None else df.limit(preview)

    def refresh(self, areas: Iterable[str] = AREAS) -> None:
        """Point the views at the latest commit, skipping those whose definition is unchanged."""
        view_builders = {
            "raw": self._raw_views,
            "stg": self._staging_views,
            "curated": self._curated_views,
            "live": self._live_views,
            "published": self._published_views,
        }
        with _catalog_lock:
            base_views, derived_views = {}, {}
            for area in areas:
                base, derived = view_builders[area]()
                base_views |= base
                derived_views |= derived
            self._define(base_views, derived_views)

    def _signature(self) -> str:
        return f"Warehouse {_hash_query(self._folder.path)}"

    def _owns_its_names(self) -> bool:
        spark_catalog = self._spark.catalog
        namespace = f"{self._prefix}raw"
        if not spark_catalog.databaseExists(namespace):
            return False
        return spark_catalog.getDatabase(namespace).description == self._signature()

    def _name_for_untrusted(self, table: str) -> str:
        return f"{self._prefix}{_MASKED if table in _CREW_ID_RELATIONS else 'curated'}.{table}"

    def _with_masked_names(self, query: str) -> str:
        """Rewrite references to relations that expose crew ids to use their masked versions.

        Any reference that evades the rewrite is rejected during authorization.
        """
        pattern = rf"`?\b{re.escape(self._prefix)}curated`?\s*\.\s*`?({'|'.join(_CREW_ID_RELATIONS)})\b`?"

        def rewrite_reference(match: re.Match) -> str:
            return self._name_for_untrusted(match[1].lower()) if match[1] else match[0]

        return re.sub(
            rf"(?is)--[^\n]*|/\*.*?\*/|{_STRING_LITERAL_PATTERN}|{pattern}",
            rewrite_reference,
            query,
        )

    def _create_namespace(self, layer: str) -> None:
        # The location holds no data, so dropping the namespace cannot delete any.
        location = f"{self._folder.path}/{layer}".replace("'", r"\'")
        namespace = self._prefix + layer
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'"
        )

    def _defined(self, layer: str) -> dict[str, str]:
        """Map each view in a namespace to the ``_hash_query`` value stored in its comment."""
        views = self._spark.sql(
            f"SHOW TABLE EXTENDED IN {self._prefix}{layer} LIKE '*'"
        ).collect()
        comment_pattern = re.compile(r"(?<=Comment: )\w+|$")
        return {
            f"{layer}.{view.tableName}": comment_pattern.search(view.information)[0]
            for view in views
        }

    def _define(self, *batches: _Views) -> None:
        """Create, replace and drop views in batch order, so later batches can depend on earlier ones."""
        views = {name: query for batch in batches for name, query in batch.items()}
        required_layers = {
            name.partition(".")[0] for name, query in views.items() if query
        }
        existing_hashes = {}
        for layer in {name.partition(".")[0] for name in views}:
            if self._spark.catalog.databaseExists(self._prefix + layer):
                existing_hashes |= self._defined(layer)
            elif layer in required_layers:
                self._create_namespace(layer)

        def sync_view(name: str) -> None:
            view, query = self._prefix + name, views[name]
            if query:
                comment = f"COMMENT '{_hash_query(query)}'"
                self._spark.sql(f"CREATE OR REPLACE VIEW {view} {comment} AS {query}")
            else:
                self._spark.sql(f"DROP VIEW IF EXISTS {view}")

        for batch in batches:
            changed = [
                name
                for name in batch
                if existing_hashes.get(name) != _hash_query(views[name])
            ]
            concurrently(self._spark, sync_view, changed)

    def _views_over_raw(self, raw: RawFeeds) -> _Views:
        """Return views for the flattened JSON feeds and for rows rejected as of the staging year."""
        views, year = {}, self._warehouse.staging_year()
        for feed in FEEDS:
            source = _raw_feed_view(raw, feed) and f"{self._prefix}raw.{feed.table}"
            views[f"stg.{feed.reject_view}"] = source and rejected_sql(
                feed, source, year
            )
            if feed in JSON_FEEDS:
                columns = ", ".join(feed.flattening)
                views[f"raw.flat_{feed.name}"] = (
                    source and f"SELECT {columns} FROM {source}"
                )
        return views

    def _raw_views(self) -> tuple[_Views, _Views]:
        raw = self._warehouse.raw_feeds()
        base = {f"raw.{feed.table}": _raw_feed_view(raw, feed) for feed in FEEDS}
        base |= _table_views(
            "raw", raw.loads, (LOAD_HISTORY, UNREADABLE_DOCUMENTS, *DOCUMENT_TABLES)
        )
        return base, self._views_over_raw(raw)

    def _staging_views(self) -> tuple[_Views, _Views]:
        warehouse = self._warehouse
        base = _table_views("stg", warehouse.audit.snapshot(), [AUDIT_TABLE])
        base |= _table_views(
            "stg", warehouse.schedule_history.snapshot(), [SCHEDULE_HISTORY]
        )
        for feed in FEEDS:
            staged = warehouse.staging(feed).snapshot()
            base[f"stg.{feed.clean_table}"] = _clean_view(staged, feed)
        return base, self._views_over_raw(warehouse.raw_feeds())

    def _curated_views(self) -> tuple[_Views, _Views]:
        snapshot = self._warehouse.curated.snapshot()
        base = _table_views("curated", snapshot, CURATED_TABLES)
        derived = {}
        masked_columns = (
            f"'{MASK}' AS {c}" if c == DIM_CREW.natural_id else c
            for c in DIM_CREW.columns
        )
        crew_sql = base[f"curated.{DIM_CREW.name}"]
        base[f"{_MASKED}.{DIM_CREW.name}"] = (
            crew_sql and f"SELECT {', '.join(masked_columns)} FROM ({crew_sql})"
        )
        for view, query in KPI_VIEWS.items():
            sources = kpi_sources(view)
            tables_by_layer = {
                "curated": {
                    table: f"{self._prefix}curated.{table}" for table in sources
                }
            }
            if view in _CREW_ID_RELATIONS:
                tables_by_layer[_MASKED] = {
                    table: self._name_for_untrusted(table) for table in sources
                }
            for layer, tables in tables_by_layer.items():
                sources_exist = all(table in snapshot for table in sources)
                derived[f"{layer}.{view}"] = (
                    query.format(**tables) if sources_exist else None
                )
        return base, derived

    def _live_views(self) -> tuple[_Views, _Views]:
        views = {}
        for table in LIVE_TABLES:
            views |= _table_views(
                "live", self._warehouse.live(table).snapshot(), [table]
            )
        return views, {}

    def _published_views(self) -> tuple[_Views, _Views]:
        views = {}
        for role in READABLE_LAYERS:
            published = self._warehouse.published(role).snapshot()
            views |= {
                f"{role.lower()}_{name}": published.view_sql(name)
                for name in published.tables
            }
            dashboard = self._warehouse.dashboard(role).snapshot()
            views |= _table_views(
                f"{role.lower()}_dashboard", dashboard, dashboard.tables
            )
        return views, {}
