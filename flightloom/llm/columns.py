"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_as_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")


def doc_id() -> Column:
    """Cast the ``doc_id`` column from any integer type to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a non-null key that distinguishes different texts with the same ``doc_id``.

    Keys sort by id, with null ids last. The type matches that of a materialized key, because a
    join would otherwise add a cast that hides its output partitioning from the planner.
    """
    key = F.struct(doc_id().isNull(), doc_id(), F.hash("text"))
    return key.cast("struct<unnamed: boolean, doc_id: long, checksum: int>")


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
