"""Run slow, independent checks concurrently, since small Spark jobs leave most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

WORKERS = 4


@contextmanager
def started(steps: Mapping[Hashable, Callable]) -> Iterator[Callable]:
    """Submit ``steps`` to a thread pool and yield a function that returns a step's result by key.

    A step that is still queued when requested runs in the calling thread, so one test does not wait for the rest.
    """
    pool = ThreadPoolExecutor(WORKERS)
    futures = {key: pool.submit(step) for key, step in steps.items()}
    try:
        yield cache(
            lambda key: steps[key]() if futures[key].cancel() else futures[key].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)
