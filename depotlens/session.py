"""SparkSession setup and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6

_SETTINGS = {
    # Capturing the Python call site costs about a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A full load or ranking run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a task write accepted and quarantined rows concurrently, without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "depotlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with project defaults. Jobs also run in any classic session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently, so straggler tasks don't leave cores idle."""

    def run_in_session(item: Item) -> Result:
        # New threads have no active session, and column functions rely on one.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap once per item, because each thread needs its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), i)
            for i in items
        ]
        return [future.result() for future in futures]
