"""Conditional expressions based on a row's feed."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightloom.feeds import Feed


def value_by_feed(
    feeds: Iterable[Feed], value_fn: Callable[[Feed], Column | str | int]
) -> Column:
    """Return ``value_fn(feed)`` for the feed in the ``feed`` column, or null if none matches."""
    feed_col = F.col("feed")
    return F.coalesce(
        *(F.when(feed_col == feed.table, value_fn(feed)) for feed in feeds)
    )
