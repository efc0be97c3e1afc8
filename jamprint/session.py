"""Spark session setup for the CLI, and helpers for running concurrent jobs on any session."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Snapshots are a few KB each. The default open cost of 4 MB would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "256k",
}

_active_overrides: Counter = Counter()
_settings_lock = Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; resource sizing is left to ``spark-submit`` or ``options``."""
    builder = SparkSession.builder.appName("jamprint").config(
        map={**_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config to ``value``, unless the session already sets it.

    Overrides are reference-counted so that contexts can overlap across threads; the last one to
    exit unsets the config.
    """
    key = spark, name
    with _settings_lock:
        is_managed = key in _active_overrides or spark.conf.get(name, None) is None
        if is_managed:
            spark.conf.set(name, value)
            _active_overrides[key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _settings_lock:
                _active_overrides[key] -= 1
                if not _active_overrides[key]:
                    del _active_overrides[key]
                    spark.conf.unset(name)


def map_concurrently(func: Callable, items: Iterable, max_workers: int = 4) -> list:
    """Apply ``func`` to each item in a thread pool, for jobs too small to saturate a cluster.

    Jobs inherit the caller's job group, tags and scheduler pool, so they are cancelled with it.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
