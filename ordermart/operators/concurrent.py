"""Run independent Spark actions at the same time.

Spark schedules jobs submitted from several driver threads side by side, so
small independent jobs (two dimensions, 28 checks, five staging loads) share
the executors instead of queueing one after another.  Each callable must be
independent of the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_all(tasks: Sequence[Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> list[T]:
    """Results of ``tasks`` in order; the first exception is raised after all finish."""
    if len(tasks) <= 1 or max_workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
