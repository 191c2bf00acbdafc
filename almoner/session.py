"""Spark session configuration and helpers for running independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance: every job returns the same result in any session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

_SETTINGS_LOCK = RLock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings; the deployment supplies the master."""
    conf = RECOMMENDED_SETTINGS | dict(settings or {})
    return SparkSession.builder.appName("almoner").config(map=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, a proxy for the expected data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    Contexts may overlap across threads. Each setting is reference-counted and unset when the last
    context that uses it exits.
    """
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        acquired_keys = [
            key
            for key in settings
            if key in unset_keys or _SETTING_REF_COUNTS[spark, key]
        ]
        _SETTING_REF_COUNTS.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in acquired_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def map_concurrently[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[R]:
    """Apply ``action`` to each item in a thread pool so that its Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
