"""Spark session creation and temporary configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# None of these settings affects results, so the library also works with an externally created session.
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The log is highly compressed, so even a few megabytes justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Iterative jobs and streaming micro-batches reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with traffic, so store it on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to (original value, active override values in the order they were applied).
_overrides: dict[tuple[SparkSession, str], tuple[str | None, list[str]]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("footfall").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block.

    Overrides are visible to all threads sharing the session, so use this only for tuning that doesn't
    affect results. Blocks may overlap in any order; the original value is restored when the last one exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_setting(spark, key, str(value)))
        yield


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _overrides_lock:
        current_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        original_value, active_values = _overrides.setdefault(
            (spark, key), (current_value, [])
        )
        active_values.append(value)
    try:
        yield
    finally:
        with _overrides_lock:
            active_values.remove(value)
            if not active_values:
                del _overrides[spark, key]
            restored_value = active_values[-1] if active_values else original_value
            if restored_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, restored_value)
