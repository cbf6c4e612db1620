"""Publish a job's Parquet output atomically.

Overwriting a Parquet folder is not atomic, and neither is writing two of them. A job therefore
writes its tables to new folders, then publishes a manifest of them under the next commit number::

    curated/tables/00000001-<id>/dim_flight/          a full table
    curated/tables/00000002-<id>/dim_flight.changed/  upserted rows
    curated/00000002/_tables.json                     the folders of each table at this commit
    curated/00000002/dim_crew.added/                  appended rows

Full tables are written directly to their final location. Only the manifest's folder is renamed. It
also holds appended rows, because file streams must not see them before the commit. Readers use the
highest commit number, so an interrupted job has no visible effect. Committed files are never
modified or deleted. Spark reads, writes and joins all rows; this module only manages folder names.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.operators.skew import range_partition_and_sort
from flightloom.sources.files import TEMP_PREFIX, Folder
from flightloom.sources.tables import stream_files

logger = logging.getLogger(__name__)

MAX_OPEN_UPSERTS = 96
"""Maximum number of upsert and delete folders to merge on read before a table is compacted."""

_COMMIT_GLOB = "[0-9]*"
_MANIFEST_FILE = "_tables.json"
_IN_PLACE = "tables"


@dataclass
class Table:
    """A table's schema, its data folders, and the folders whose keys supersede older rows."""

    columns: dict[str, str]
    whole: str | None = None
    additions: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    superseding: list[str] = field(default_factory=list)

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def row_folders(self) -> list[str]:
        return ([self.whole] if self.whole else []) + self.additions

    @property
    def is_superseded(self) -> str:
        """The join condition that matches a ``stored`` row to its key in a ``newer`` commit."""
        key_conditions = [
            f"stored.`{column}` <=> newer.`{column}`" for column in self.key
        ]
        return " AND ".join(
            [*key_conditions, "coalesce(stored._commit, 0) < newer._commit"]
        )


class Snapshot:
    """The tables of a store at one commit. ``notes`` holds metadata that jobs use to resume."""

    def __init__(
        self, store: Store, number: int, tables: dict[str, Table], notes: dict
    ):
        self.store = store
        self.number = number
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def _path(self, folder: str) -> str:
        return f"{self.store.path}/{folder}"

    def _scan(self, schema: str, folders: Sequence[str]) -> DataFrame:
        return self.store.spark.read.schema(schema).parquet(*map(self._path, folders))

    def read(
        self,
        name: str,
        schema: str | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read a table. If ``schema`` is given, a missing table returns an empty DataFrame.

        ``prefilter`` can drop rows early, before the anti join that removes superseded rows.
        """
        if name not in self:
            if schema is None:
                raise LookupError(f"There is no table {name} in {self.store.path}.")
            return self._scan(schema, [])
        table = self.tables[name]
        if not table.superseding:
            return prefilter(self._scan(table.schema, table.row_folders))
        versioned_schema = f"{table.schema}, _commit int"
        stored_df = prefilter(self._scan(versioned_schema, table.row_folders)).alias(
            "stored"
        )
        newer_df = self._scan(versioned_schema, table.superseding).alias("newer")
        return stored_df.join(newer_df, F.expr(table.is_superseded), "left_anti").drop(
            "_commit"
        )

    def appended_since(self, name: str, number: int, schema: str) -> DataFrame:
        """Return the rows appended to a table after commit ``number``."""
        commits = ",".join(map(_commit_folder_name, range(number + 1, self.number + 1)))
        folders = (
            self.store.folder.find(f"{{{commits}}}/{name}.added") if commits else []
        )
        return self._scan(schema, folders)

    def view_sql(self, name: str) -> str:
        """Return the SQL equivalent of ``read``, for use in a catalog view."""
        table = self.tables[name]
        columns = ", ".join(f"`{column}`" for column in table.columns)

        def build_source_sql(folders: Sequence[str]) -> str:
            pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
            return f"parquet.`{self._path(pattern)}`"

        selects = []
        if table.whole:
            selects.append(
                f"SELECT {columns}, 0 AS _commit FROM {build_source_sql([table.whole])}"
            )
        if table.additions:
            selects.append(
                f"SELECT {columns}, _commit FROM {build_source_sql(table.additions)}"
            )
        sql = f"SELECT {columns} FROM ({' UNION ALL '.join(selects)}) AS stored"
        if table.superseding:
            sql += f" ANTI JOIN {build_source_sql(table.superseding)} AS newer ON {table.is_superseded}"
        return sql


class Commit(Snapshot):
    """The next snapshot while it is being written. Different tables may be written concurrently.

    Each write returns its rows read back from storage. They remain readable until the commit ends.
    """

    def __init__(self, base: Snapshot, pending_folder: str, data_folder: str):
        super().__init__(
            base.store, base.number + 1, deepcopy(base.tables), deepcopy(base.notes)
        )
        self.base = base
        self._final = _commit_folder_name(self.number)
        self._pending = pending_folder
        self._in_place = data_folder

    def _path(self, folder: str) -> str:
        return super()._path(folder.replace(f"{self._final}/", f"{self._pending}/"))

    def _write(self, folder: str, df: DataFrame, cluster_by: str | None = None) -> str:
        (range_partition_and_sort(df, cluster_by) if cluster_by else df).write.parquet(
            self._path(folder)
        )
        return folder

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_commit", F.lit(self.number))

    def _add(
        self, name: str, folder: str, df: DataFrame, cluster_by: str | None
    ) -> DataFrame:
        table = self.tables.setdefault(name, Table(dict(df.dtypes)))
        if set(df.columns) != set(table.columns):
            raise ValueError(
                f"{name} has the columns {list(table.columns)}, not {df.columns}."
            )
        cast_exprs = (
            f"CAST(`{c}` AS {dtype}) AS `{c}`" for c, dtype in table.columns.items()
        )
        versioned_df = self._numbered(df.selectExpr(*cast_exprs))
        table.additions.append(self._write(folder, versioned_df, cluster_by))
        return self._scan(table.schema, table.additions[-1:])

    def replace(
        self, name: str, df: DataFrame, cluster_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table."""
        folder = self._write(f"{self._in_place}/{name}", df, cluster_by)
        self.tables[name] = Table(dict(df.dtypes), folder)
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, cluster_by: str | None = None
    ) -> DataFrame:
        """Append rows, casting them to the table's schema. Columns must match by name."""
        return self._add(name, f"{self._final}/{name}.added", df, cluster_by)

    def append_each(self, df: DataFrame, to: str) -> dict[str, DataFrame]:
        """Append each row to the table named in the column given by ``to``, in a single pass."""
        self._numbered(df).write.parquet(
            self._path(f"{self._final}/_split"), partitionBy=to
        )
        written_by_table = {}
        for partition in self.store.folder.find(f"{self._pending}/_split/{to}=*"):
            name = partition.rpartition("=")[2]
            self.store.folder.rename(partition, f"{self._pending}/{name}.added")
            table = self.tables.setdefault(name, Table(dict(df.drop(to).dtypes)))
            table.additions.append(f"{self._final}/{name}.added")
            written_by_table[name] = self._scan(table.schema, table.additions[-1:])
        return written_by_table

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        cluster_by: str | None = None,
        also_remove: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with a matching key but writing only new rows.

        ``also_remove`` holds keys to delete even if ``df`` has no replacement rows for them.
        """
        if name not in self:
            return self.replace(name, df, cluster_by)
        written_df = self._add(name, f"{self._in_place}/{name}.changed", df, cluster_by)
        table = self.tables[name]
        table.key = list(key)
        table.superseding.append(table.additions[-1])
        if also_remove is not None:
            tombstones_df = self._numbered(also_remove.select(*key))
            table.superseding.append(
                self._write(f"{self._in_place}/{name}.removed", tombstones_df)
            )
        if len(table.superseding) > MAX_OPEN_UPSERTS:
            self.replace(name, self.read(name), cluster_by)
        return written_df

    def _publish(self) -> None:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest_json = json.dumps({"tables": tables, "notes": self.notes})
        self.store.folder.write_text(f"{self._pending}/{_MANIFEST_FILE}", manifest_json)
        self.store.folder.rename(self._pending, self._final)
        changed = [
            name
            for name in self.tables
            if self.tables[name] != self.base.tables.get(name)
        ]
        logger.info(
            "Committed %s/%s: %s",
            self.store.path,
            self._final,
            ", ".join(sorted(changed)),
        )


class Store:
    """A folder of numbered commits. If two jobs write concurrently, the second to commit fails."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_commit: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self._on_commit = on_commit

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return the snapshot at the given commit (default: latest), isolated from later commits."""
        commit_folder = (
            self.folder.last(_COMMIT_GLOB)
            if number is None
            else _commit_folder_name(number)
        )
        if commit_folder is None or number == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(
            self.folder.read_text(f"{commit_folder}/{_MANIFEST_FILE}")
        )
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Snapshot(self, int(commit_folder), tables, manifest["notes"])

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table at the latest commit."""
        return self.snapshot().read(name, schema)

    def stream(self, name: str, schema: str, after: int = 0) -> DataFrame:
        """Stream existing and future rows appended to a table in commits later than ``after``."""
        pattern = f"{self.path}/{_COMMIT_GLOB}/{name}.added"
        appended_df = stream_files(self.spark, pattern, f"{schema}, _commit int")
        return appended_df.filter(F.col("_commit") > after).drop("_commit")

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage writes, and publish them atomically if the block exits without an error."""
        base = self.snapshot()
        with self.folder.temporary_subfolder() as pending_folder:
            # A publish that raises may still have succeeded, so keep the data once it has started.
            with self.folder.new_subfolder(
                f"{_IN_PLACE}/{_commit_folder_name(base.number + 1)}-"
            ) as data_folder:
                commit = Commit(base, pending_folder, data_folder)
                yield commit
            if (commit.tables, commit.notes) == (base.tables, base.notes):
                return
            commit._publish()
        if self._on_commit:
            self._on_commit()

    def unused_folders(self) -> list[str]:
        """List folders used only by older snapshots or killed jobs, for retention cleanup.

        Appended rows are never listed, because streams and incremental jobs replay them.
        """
        data_folders = self.folder.find(f"{_IN_PLACE}/*/*")
        tables = self.snapshot().tables.values()
        used = {
            folder
            for table in tables
            for folder in table.row_folders + table.superseding
        }
        unused = [folder for folder in data_folders if folder not in used]
        return [
            f"{self.path}/{folder}"
            for folder in unused + self.folder.find(f"{TEMP_PREFIX}*")
        ]


def _commit_folder_name(number: int) -> str:
    return f"{number:08d}"
