"""Submit independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Step = TypeVar("Step", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12


def run_in_dependency_order(
    spark: SparkSession,
    dependencies: Mapping[Step, Collection[Step]],
    action: Callable[[Step, dict[Step, Result]], Result],
) -> dict[Step, Result]:
    """Call `action(step, upstream_results)` for each step as soon as its dependencies complete.

    Dependencies that are not keys of `dependencies` are treated as satisfied. If a step fails, its
    downstream steps are skipped and the exception is raised once the remaining steps have finished.
    """
    futures: dict[Step, Future[Result]] = {}

    def run_step(step: Step) -> Result:
        return action(
            step,
            {
                dep: futures[dep].result()
                for dep in dependencies[step]
                if dep in dependencies
            },
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        for step in TopologicalSorter(dependencies).static_order():
            if step in dependencies:
                futures[step] = pool.submit(
                    inheritable_thread_target(spark)(run_step), step
                )
    return {step: futures[step].result() for step in dependencies}


def run_concurrently(
    spark: SparkSession, steps: Iterable[Step], action: Callable[[Step], Result]
) -> dict[Step, Result]:
    """Call `action(step)` for all steps concurrently."""
    return run_in_dependency_order(
        spark, dict.fromkeys(steps, ()), lambda step, _: action(step)
    )
