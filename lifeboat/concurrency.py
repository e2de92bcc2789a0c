"""Running independent Spark jobs side by side.

Spark schedules jobs submitted from separate threads of one application
concurrently, so several small jobs over the same written data (report tables,
model saves) share the cluster instead of running one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(tasks: Iterable[Callable[[], T]], max_jobs: int = MAX_CONCURRENT_JOBS) -> list[T]:
    """Run each zero-argument task in its own thread; return results in task order.

    The first failure is raised after all tasks have finished.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
