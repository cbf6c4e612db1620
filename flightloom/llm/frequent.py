"""Select the most frequent entries of a count table to bound the size of a broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def commonest(entries: DataFrame, max_rows: int) -> DataFrame:
    """Return the rows above the lowest ``count`` cutoff that keeps at most ``max_rows`` rows.

    The cutoff comes from a histogram of counts, so the table is never sorted. N occurrences produce
    at most about sqrt(2N) distinct counts, so the histogram is small enough to collect.
    """
    histogram = entries.groupBy(F.col("count").alias("occurrences")).count().collect()
    for count, n_rows in sorted(histogram, reverse=True):
        max_rows -= n_rows
        if max_rows < 0:
            return entries.filter(F.col("count") > count)
    return entries
