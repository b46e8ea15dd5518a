"""Run independent writes concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps concurrently, so that straggler tasks don't leave the cluster idle.

    All steps finish before the first failure, if any, is raised. Steps inherit the caller's scratch
    scope and job group, so stopping a stream cancels them too.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
    return [future.result() for future in futures]
