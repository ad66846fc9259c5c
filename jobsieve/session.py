"""Spark session configuration and helpers for running actions."""

import signal
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot job or candidate key rely on adaptive execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON allows duplicate keys in an object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording a Python call site for every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, the one given to spark-submit is used."""
    builder = SparkSession.builder.appName("jobsieve").config(
        map=DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so straggler tasks don't leave executors idle.

    Returns their results. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def interruptible(spark: SparkSession) -> Iterator[None]:
    """Cancel running jobs and raise `KeyboardInterrupt` on SIGINT or SIGTERM within the block.

    PySpark's own handler calls the JVM over the connection that it has just interrupted, which
    turns the interrupt into a connection error. This handler uses another thread's connection.
    """

    def handle_signal(*_: object) -> None:
        with ThreadPoolExecutor(1) as pool:
            pool.submit(spark.sparkContext.cancelAllJobs)
        raise KeyboardInterrupt

    previous_handlers = {
        signum: signal.signal(signum, handle_signal)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
