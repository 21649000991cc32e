"""Submit independent Spark actions concurrently to make use of idle cores."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in the caller's job group and return their results.

    All actions finish before the first failure is raised. No two may write to the same table.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(lambda action=action: action()),
            )
            for action in actions
        ]
    return [future.result() for future in futures]
