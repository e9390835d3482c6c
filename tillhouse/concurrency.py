"""Submit independent Spark jobs concurrently so that straggler tasks do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run the steps concurrently and return their results in input order.

    If one fails, the others still finish before its error is raised, so nothing is left running.
    """
    steps = list(steps)
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
