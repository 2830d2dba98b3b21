"""SparkSession setup and session-level helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Recommended performance settings. They do not affect job results.
SESSION_DEFAULTS = {
    # The feature matrix generates about 300 classes, so the default cache size of 100 causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, and wide aggregations can exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Spark's default sizes suit narrow rows. Steps that handle hundreds of columns apply these with :func:`tuned`.
WIDE_TABLE_SETTINGS = {
    # Use smaller partitions to avoid straggler tasks that leave most cores idle.
    "spark.sql.files.maxPartitionBytes": "32m",
    # A batch of thousands of wide rows takes tens of megabytes and does not fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
}


def build_session(
    app_name: str = "creditloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with ``SESSION_DEFAULTS``, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Affects all threads sharing the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a small list, such as per-column metadata."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, overlapping independent Spark actions to use idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> list[Any]:
    """Run the actions with :func:`map_concurrently` and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions, len(actions))
