"""Streaming sinks with exactly-once semantics across query restarts.

By default a query processes the available data and stops; with a ``trigger_interval`` it keeps running.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditloom.functions.names import Sql
from creditloom.sources.keyed_table import KeyedTable
from creditloom.storage import join_path, is_committed

# Late data is never dropped, so there is no watermark and state grows with the key count. RocksDB keeps it on disk.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the key count for progress metrics would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def upsert_stream(
    changes_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    delete_where: Sql | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting the rows that each micro-batch updates.

    The rows hold totals, not increments, so replaying a micro-batch after a restart is idempotent.
    """
    writer = changes_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, delete_where)
    )
    with _use_state_store_config(changes_df.sparkSession):
        return _configure_stream_writer(
            writer, checkpoint_dir, trigger_interval
        ).start()


def append_stream(
    stream_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table; Spark's commit log ensures readers see each micro-batch exactly once."""
    return _configure_stream_writer(
        stream_df.writeStream.format("parquet"), checkpoint_dir, trigger_interval
    ).start(path)


def append_micro_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and append the result, for operations unsupported on streams.

    Each micro-batch is written to its own partition, so replaying it after a restart adds no duplicates.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_path = join_path(path, f"batch={batch_id}")
        if not is_committed(batch_df.sparkSession, partition_path):
            transform(batch_df).write.mode("overwrite").parquet(partition_path)

    return _configure_stream_writer(
        stream_df.writeStream.foreachBatch(write_batch),
        checkpoint_dir,
        trigger_interval,
    ).start()


def _configure_stream_writer(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    trigger_options = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return writer.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger_options
    )


@contextmanager
def _use_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults while a query starts, without overriding session settings."""
    missing_config = {
        key: value
        for key, value in _STATE_STORE_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_config:
            spark.conf.unset(key)
