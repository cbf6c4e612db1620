"""Tests for atomic table commits and job-scoped scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from flightloom.session import concurrently
from flightloom.sources import store as store_module
from flightloom.sources.catalog_tables import append_by_position, replace_table
from flightloom.sources.files import Folder
from flightloom.sources.scratch import job_scratch, materialize, scratch_path
from tests.support import assert_same_rows, create_df

SCHEMA = "id string, amount bigint"


def write(store, mode, rows, *args, **kwargs):
    with store.commit() as commit:
        getattr(commit, mode)(
            "fares", create_df(store.spark, SCHEMA, rows), *args, **kwargs
        )


def assert_table_rows(store, expected):
    """Assert that the table has the expected rows, both as a DataFrame and as a catalog view."""
    assert_same_rows(store.read("fares"), expected)
    assert_same_rows(store.spark.sql(store.snapshot().view_sql("fares")), expected)


def test_replace_and_append(store):
    write(store, "append", [("gone", 0)])
    write(store, "replace", [("a", 1)])
    write(store, "append", [("a", 1), ("b", 2)])
    assert_table_rows(store, [("a", 1), ("a", 1), ("b", 2)])


def test_append_matches_columns_by_name_and_rejects_mismatches(spark, store):
    write(store, "replace", [])
    with store.commit() as commit:
        commit.append("fares", create_df(spark, "amount int, id string", [(1, "a")]))
    with pytest.raises(ValueError, match="has the columns"), store.commit() as commit:
        commit.append("fares", create_df(spark, "id string, amuont int", [("b", 2)]))
    assert_table_rows(store, [("a", 1)])


def test_replace_does_not_move_files_on_commit(spark, store):
    with store.commit() as commit:
        written_files = commit.replace(
            "fares", create_df(spark, SCHEMA, [("a", 1)])
        ).inputFiles()
    assert store.read("fares").inputFiles() == written_files


def test_catalog_table_replace_and_append_by_position(spark, tmp_path):
    replace_table(spark.range(3), "fares", str(tmp_path / "first"))
    replace_table(
        create_df(spark, SCHEMA, [("a", 1)]), "fares", str(tmp_path / "second")
    )
    result = append_by_position(
        create_df(spark, "x string, y int", [("b", 2)]), "fares"
    )
    assert_same_rows(result, [("a", 1), ("b", 2)])
    assert spark.read.parquet(str(tmp_path / "first")).count() == 3


def test_append_each_writes_to_multiple_tables(spark, store):
    write(store, "replace", [("a", 1)])
    df = create_df(
        spark, f"{SCHEMA}, table string", [("b", 2, "fares"), ("c", 3, "refunds")]
    )
    with store.commit() as commit:
        assert commit.append_each(df, "table").keys() == {"fares", "refunds"}
    assert_table_rows(store, [("a", 1), ("b", 2)])
    assert_same_rows(store.read("refunds"), [("c", 3)])
    assert_same_rows(store.snapshot().appended_since("fares", 1, SCHEMA), [("b", 2)])


def test_upsert_replaces_all_rows_for_key_including_null(spark, store):
    write(store, "upsert", [("a", 1), ("a", 2), (None, 3), ("b", 4), ("c", 5)], ["id"])
    write(store, "upsert", [("a", 6), (None, 7), ("d", 8)], ["id"])
    write(
        store,
        "upsert",
        [("a", 9)],
        ["id"],
        also_remove=create_df(spark, "id string", [("c",)]),
    )
    write(store, "append", [("c", 10)])
    assert_table_rows(store, [("a", 9), (None, 7), ("b", 4), ("d", 8), ("c", 10)])


def test_upserts_are_compacted_periodically(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_OPEN_UPSERTS", 2)
    for amount in range(4):
        write(store, "upsert", [("a", amount), (f"b{amount}", 0)], ["id"])
    (folder,) = store.snapshot().tables["fares"].row_folders
    assert folder.startswith("tables/00000004-")
    assert_table_rows(store, [("a", 3), ("b0", 0), ("b1", 0), ("b2", 0), ("b3", 0)])
    assert len(store.unused_folders()) == 4


def test_interrupted_commit_is_rolled_back(spark, store):
    write(store, "replace", [("a", 1)])
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.append("fares", create_df(spark, SCHEMA, [("b", 2)]))
        commit.replace("other", spark.range(1))
        raise KeyboardInterrupt
    assert_table_rows(store, [("a", 1)])
    assert "other" not in store.snapshot()
    assert (
        store.folder.find("*") == ["00000001", "tables"]
        and store.unused_folders() == []
    )


def test_snapshot_is_isolated_from_later_commits(store):
    write(store, "append", [("a", 1)])
    write(store, "append", [("b", 2)])
    snapshot = store.snapshot()
    write(store, "append", [("c", 3)])
    write(store, "replace", [])
    assert_same_rows(snapshot.read("fares"), [("a", 1), ("b", 2)])
    assert_same_rows(snapshot.appended_since("fares", 1, SCHEMA), [("b", 2)])
    assert_same_rows(snapshot.appended_since("fares", 2, SCHEMA), [])


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.append("fares", create_df(spark, SCHEMA, [("slow", 1)]))
        write(store, "append", [("quick", 2)])
    assert_table_rows(store, [("quick", 2)])


def test_rename_is_rolled_back_on_race_condition(spark, tmp_path, monkeypatch):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("mine/note", "mine")
    folder.write_text("taken/note", "theirs")
    original_exists = folder.exists
    monkeypatch.setattr(
        folder, "exists", lambda name: name != "taken" and original_exists(name)
    )
    with pytest.raises(FileExistsError):
        folder.rename("mine", "taken")
    assert folder.find("*/*") == ["mine/note", "taken/note"]
    assert folder.read_text("taken/note") == "theirs"


def test_reading_missing_table_raises_unless_schema_is_given(store):
    with pytest.raises(LookupError):
        store.read("fares")
    assert store.read("fares", SCHEMA).collect() == []


def test_job_cleans_up_only_its_own_scratch_tables(spark):
    external_df = materialize(spark.range(3), "kept")
    with job_scratch(spark):
        job_dfs = concurrently(
            spark, lambda label: materialize(spark.range(3), label), ["a", "b"]
        )
        files = [
            Path(urlparse(uri).path)
            for df in job_dfs.values()
            for uri in df.inputFiles()
        ]
    assert files and not any(file.exists() for file in files)
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
    assert external_df.count() == 3


def test_retained_result_is_readable_after_scratch_cleanup(spark):
    with job_scratch(spark) as retain:
        result = retain(materialize(spark.range(3), "step"))
    assert result.count() == 3


def test_scratch_path_falls_back_to_warehouse_dir_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:/wh/"}, sparkContext=context
    )
    assert scratch_path(session, "table").startswith("hdfs:/wh/scratch/")
