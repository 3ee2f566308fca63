"""Helpers for building a Spark session and sharing it across threads."""

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterations and micro-batches generate the same code; these settings let Spark compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Let AQE use a shuffled hash join when every lookup partition is this small, to avoid sorting the plays.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Spark falls back to sort-based aggregation past this many sketches per task. The default is below the genre count.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Capturing the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the jobs. Results do not depend on the tuning, so any session can be used."""
    builder = SparkSession.builder.appName("playtally").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver JVM's memory and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for session settings that are not already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item in a thread pool, so that concurrent Spark jobs fully utilize the cluster.

    Returns the results keyed by item, in input order. An exception is raised only after every call has
    finished, so no write is still in progress when the caller sees it.
    """
    spark = SparkSession.active()
    futures = {}
    with ThreadPoolExecutor() as pool:
        for item in items:
            # Each thread gets its own copy of the caller's job properties and context variables.
            futures[item] = pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(*funcs: Callable[[], Result]) -> list[Result]:
    """Run distinct callables through ``map_concurrently`` and return their results in order."""
    return list(map_concurrently(operator.call, funcs).values())
