"""Submitting independent Spark actions from several threads.

Many steps begin with small eager jobs (size checks, key numbering, model
fits) that use few executor cores each.  Spark runs jobs from different
threads side by side, so independent steps finish sooner together.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

MAX_THREADS = 4


def run_all(tasks: dict[str, Callable[[], object]], threads: int = MAX_THREADS) -> dict[str, object]:
    """Run each task in its own thread; results by name, the first failure re-raised."""
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
