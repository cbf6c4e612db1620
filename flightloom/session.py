"""Helpers for creating and configuring a SparkSession and running concurrent jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

_HASH_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join if all partitions of one side fit this limit.
    _HASH_JOIN_LIMIT: "64m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("flightloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bytes_setting(spark: SparkSession, config_key: str) -> int:
    """Read a size setting such as ``10m`` and convert it to bytes."""
    size = spark.conf.get(config_key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which PySpark's ``explain("cost")`` can only print."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins when one side's partitions are small enough.

    The threshold defaults to the advisory partition size unless the session already sets one.
    """
    overrides = {
        _HASH_JOIN_LIMIT: spark.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
    }
    return session_settings(
        spark, {} if spark.conf.get(_HASH_JOIN_LIMIT, None) else overrides
    )


def concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one independent Spark job per item concurrently, so small tables do not idle the cluster.

    The jobs inherit the caller's job group and scheduler pool. The first failure is raised once
    all jobs have finished.
    """
    items = list(items)
    if len(items) == 1:
        return {items[0]: job(items[0])}
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps ``concurrently`` and return their results in order."""
    return list(concurrently(spark, lambda step: step(), steps).values())
