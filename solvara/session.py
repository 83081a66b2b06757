"""Helpers for creating a SparkSession and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A study reuses a few hundred generated classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    app_name: str = "solvara", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for this library's jobs. Master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def local_session(cores: int, driver_memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    return create_session(
        settings={
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": driver_memory,
            # Cap the young generation so that short-lived objects from parsing do not fill the whole heap.
            "spark.driver.extraJavaOptions": "-Xmn1g",
            "spark.sql.shuffle.partitions": str(cores),
            # The default page size suits large partitions; every small task would allocate tens of megabytes.
            "spark.buffer.pageSize": "2m",
        }
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for jobs started within the block, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to every item in a thread pool and return the results in input order.

    Model fitting is a long sequence of short Spark jobs; running several fits concurrently keeps executors
    busy between jobs. After a failure, items that have not started yet are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
