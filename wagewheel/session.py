"""SparkSession setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(app_name: str = "wagewheel") -> SparkSession:
    return with_recommended_settings(
        SparkSession.builder.appName(app_name).getOrCreate()
    )


def with_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings without overriding any that are already configured."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently, wait for all, then return the results or raise the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
