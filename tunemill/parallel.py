"""Run independent Spark jobs concurrently so that small tables don't leave the cluster idle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 10


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map `func` over `items` in threads that inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Each wrapper copies the caller's local properties; threads must not share a copy.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def memoize(func: Callable[..., Result]) -> Callable[..., Result]:
    """Cache results by arguments. Concurrent calls with the same arguments wait for the first."""
    cached_func, locks = cache(func), {}

    def wrapper(*args) -> Result:
        with locks.setdefault(args, threading.Lock()):
            return cached_func(*args)

    return wrapper
