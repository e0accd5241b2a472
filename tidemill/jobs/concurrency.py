"""Submit independent Spark actions concurrently so that small ones aren't blocked by others."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_together(spark: SparkSession, actions: Sequence[Callable[[], object]]) -> None:
    """Run ``actions`` concurrently in the caller's job group, await all and raise the first error."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


@contextmanager
def meanwhile(
    spark: SparkSession, action: Callable[[], object]
) -> Iterator[Callable[[], object]]:
    """Run ``action`` in the background, yielding a callable that awaits it or raises its error."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future.result
    future.result()
