"""Concurrent submission of independent Spark jobs from one driver.

Writing many small reports one after another leaves most of a cluster idle between jobs. Submitting them
from a few driver threads lets the scheduler run their stages side by side; each job still runs on the
executors. Errors are raised after every job has finished, naming the first failing task.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkContext

DEFAULT_WORKERS = 8


# Thread-local Spark properties a worker thread takes over from the caller, so jobs stay in the caller's
# job group (and can be cancelled with it), description and scheduler pool.
INHERITED_PROPERTIES = ("spark.jobGroup.id", "spark.job.description", "spark.job.interruptOnCancel",
                        "spark.scheduler.pool")


def run_all(tasks: list[tuple[str, Callable[[], object]]], workers: int = DEFAULT_WORKERS) -> dict[str, object]:
    """Run each (name, thunk) and return {name: result}, in the order given."""
    if not tasks:
        return {}
    sc = SparkContext._active_spark_context
    inherited = {k: sc.getLocalProperty(k) for k in INHERITED_PROPERTIES} if sc is not None else {}

    def call(fn):
        for k, v in inherited.items():
            if v is not None:
                sc.setLocalProperty(k, v)
        return fn()

    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [(name, pool.submit(call, fn)) for name, fn in tasks]
        results, failure = {}, None
        for name, fut in futures:
            try:
                results[name] = fut.result()
            except Exception as exc:
                failure = failure or (name, exc)
    if failure:
        raise RuntimeError(f"{failure[0]} failed: {failure[1]}") from failure[1]
    return results
