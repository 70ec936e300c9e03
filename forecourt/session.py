"""SparkSession setup and recommended configuration for these jobs."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkContext, cloudpickle
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A row can hold an entire page or feed file, so default-sized batches can reach gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    The recommended settings do not affect results, so the jobs also run on an externally created session.
    """
    builder = SparkSession.builder.appName("forecourt")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def task_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return a partition count for work whose cost is not reflected in its data size.

    Spark coalesces small partitions unless it is given an explicit count.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        per_core * spark.sparkContext.defaultParallelism,
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def broadcast_function(sc: SparkContext, function: Callable) -> Callable:
    """Broadcast a function and return a wrapper that calls it, so it is not pickled again for every job."""
    broadcast_var = sc.broadcast(_PickledPayload(cloudpickle.dumps(function)))
    return lambda *args: broadcast_var.value(*args)


class _PickledPayload(bytes):
    """Pickled bytes that unpickle to the original object. A plain broadcast pickles functions by reference only."""

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (bytes(self),)
