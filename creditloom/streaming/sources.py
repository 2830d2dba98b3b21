"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.schemas import SCHEMAS

FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from ``input_dir``, using the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )
