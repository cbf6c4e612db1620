"""Role-based masking of crew ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.schema import DIM_CREW, LAYERS
from flightloom.sources.tables import TableReader

# Trusted roles see unmasked crew ids; all other roles see MASK.
ENGINEER_ROLE = "DATA_ENGINEER_ROLE"
READ_ONLY_ROLE = "READ_ONLY_ROLE"
TRUSTED_ROLES = (ENGINEER_ROLE, "ACCOUNTADMIN", "SYSADMIN")
MASK = "***MASKED***"

READABLE_LAYERS = {READ_ONLY_ROLE: ("curated",), **dict.fromkeys(TRUSTED_ROLES, LAYERS)}


def mask_column(
    df: DataFrame, role: Column | str | None, column: str = "crew_id"
) -> DataFrame:
    """Mask a column, including nulls, unless the role is trusted. A null role is untrusted."""
    is_trusted = F.lit(role).isin(*TRUSTED_ROLES)
    return df.withColumn(column, F.when(is_trusted, F.col(column)).otherwise(MASK))


def mask_star_schema(read_table: TableReader, role: str | None) -> TableReader:
    """Return a table reader that applies a role's masking. Only the crew dimension has crew ids."""
    return lambda name: (
        mask_column(read_table(name), role)
        if name == DIM_CREW.name
        else read_table(name)
    )


def replicate_per_role(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Replicate each row once per role, prepending a ``role`` column."""
    return df.select(F.explode(F.lit(list(roles))).alias("role"), "*")


def mask_per_role(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Replicate each row once per role and apply that role's masking."""
    return mask_column(replicate_per_role(df, roles), F.col("role"))
