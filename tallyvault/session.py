"""Helpers for SparkSession creation, configuration and job timing."""

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def get_session(job_name: str) -> SparkSession:
    """Get or create a session, leaving the master, resources and shared folders to `spark-submit` and the cluster."""
    return (
        SparkSession.builder.appName(f"tallyvault {job_name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, but at least one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to the config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def timed(job_name: str) -> Iterator[None]:
    """Log the elapsed time of the block, even if it raises."""
    start_time = time.monotonic()
    try:
        yield
    finally:
        log.info("%s: elapsed time %.3f s", job_name, time.monotonic() - start_time)
