"""Run a job's independent Spark actions concurrently."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")


def run_all(
    spark: SparkSession, step: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run ``step`` for every name and return the results. Raise if any step fails."""
    return {
        name: future.result()
        for name, future in _run_concurrently(spark, step, names).items()
    }


def try_run_all(
    spark: SparkSession, step: Callable[[str], Result], names: Iterable[str]
) -> tuple[dict[str, Result], dict[str, str]]:
    """Run ``step`` for every name. Return the results of successful steps and the error messages of failed ones."""
    results, failures = {}, {}
    for name, future in _run_concurrently(spark, step, names).items():
        if error := future.exception():
            failures[name] = f"{type(error).__name__}: " + " ".join(
                str(error).splitlines()[:2]
            )
            log.error("%s failed: %s", name, failures[name])
        else:
            results[name] = future.result()
    return results, failures


def _run_concurrently(
    spark: SparkSession, step: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Future[Result]]:
    # Wrapping per call gives each thread its own copy of the caller's job group and other local properties.
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(step), name)
            for name in names
        }
