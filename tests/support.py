"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightloom.queries.definitions import get_definition_sql
from flightloom.sources.tables import SCHEMAS, table_path

parse_ts = datetime.fromisoformat


def create_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the given input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def create_input_df(spark, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), SCHEMAS[table])


def create_df(spark, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_data_dir(data_dir, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for table in SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            table_path(data_dir, table),
        )
    return str(data_dir)


def to_multiset(rows) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"


def run_sql(data_dir, sql: str):
    """Run DuckDB SQL against the tables in a data directory."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
        )
    return connection.sql(sql)


_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
NONDETERMINISTIC_KEYS = ("flight_key", "aircraft_key", "crew_key")


def assert_matches_definition(actual_df: DataFrame, data_dir, definition: str) -> None:
    """Assert that schema and rows match the SQL definition, ignoring nondeterministic keys."""
    expected = run_sql(data_dir, get_definition_sql(definition))
    actual_df = actual_df.drop(*NONDETERMINISTIC_KEYS)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual_df, expected.fetchall())
