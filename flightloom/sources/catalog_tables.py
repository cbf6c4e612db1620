"""Publish DataFrames as Spark catalog tables for use by other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, table_name: str, path: str) -> DataFrame:
    """Create or replace the external Parquet table ``table_name`` in the new directory ``path``.

    The catalog is updated only after the write completes. A replaced table's files are not deleted.
    """
    spark = df.sparkSession
    df.write.parquet(path)
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} is a view or owns its files, and is not replaced."
            )
        spark.sql("DROP TABLE IDENTIFIER(?)", [table_name])
    return spark.catalog.createTable(
        table_name, path, "parquet", df.schema.toNullable()
    )


def append_by_position(df: DataFrame, table_name: str) -> DataFrame:
    """Append rows, matching columns by position like SQL ``INSERT``, and return the table."""
    df.write.insertInto(table_name)
    return df.sparkSession.table(table_name)
