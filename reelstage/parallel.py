"""Submit independent Spark jobs concurrently to improve cluster utilization."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run all callables to completion, then return results in order or raise the first error."""
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(func)
            )
            for func in funcs
        ]
    return [future.result() for future in futures]
