"""File system and Parquet helpers for storage shared by all executors."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# A Parquet writer buffers a dictionary and a page per column, plus a row group, outside Spark-managed
# memory. With the default sizes, several hundred columns use half a gigabyte per task.
_WIDE_TABLE_COLUMN_THRESHOLD = 100
_WIDE_TABLE_OPTIONS = {
    "parquet.dictionary.page.size": 16 * 2**10,
    "parquet.page.size": 32 * 2**10,
    "parquet.block.size": 32 * 2**20,
}
# With many sum and mean columns, dictionary encoding saves little space and statistics prune no rows,
# but updating them for every value doubles the write time. String columns stay dictionary-encoded.
_MEASURE_COLUMN_THRESHOLD = 30
_PLAIN_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must survive executor loss.

    It must be configured on a cluster. Only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="creditloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def join_path(base_dir: str, *parts: str) -> str:
    """Join path parts with forward slashes, which works for every URI scheme."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir is not None:
        return str(output_dir)
    return join_path(
        get_shared_dir(spark), "creditloom", f"{prefix}-{uuid.uuid4().hex}"
    )


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a shared scratch directory that is deleted when the Spark application exits."""
    scratch_dir = resolve_output_dir(spark, None, prefix)
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def write_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write ``df`` to ``<base_dir>/<name>.parquet``, overwriting any existing table, and read it back."""
    path = table_path(base_dir, name)
    df.write.mode("overwrite").options(**_get_write_options(df.schema)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_result(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a job's single result table to the directory returned by :func:`resolve_output_dir`."""
    return write_table(df, resolve_output_dir(df.sparkSession, output_dir, name), name)


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``base_dir``."""
    return join_path(base_dir, f"{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table to truncate its lineage, so a lost executor costs only a re-read."""
    return write_table(df, create_scratch_dir(df.sparkSession, name), name)


@dataclass(frozen=True)
class StageCache:
    """A cache of intermediate tables in ``folder``, each keyed by the ``versions`` of its inputs."""

    spark: SparkSession
    folder: str
    versions: Mapping[str, Any]

    def table(
        self, name: str, inputs: Sequence[str], build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the cached table if it is committed for these input versions; otherwise build and write it."""
        versioned_name = (
            f"{name}-{compute_cache_key([self.versions[source] for source in inputs])}"
        )
        if is_committed(self.spark, table_path(self.folder, versioned_name)):
            return self.spark.read.parquet(table_path(self.folder, versioned_name))
        return write_table(build(), self.folder, versioned_name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark uses for a path, so other libraries resolve the same location."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(path, "_SUCCESS"))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, such as a model's manifest."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(content, indent=1).encode()))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`, or return ``None`` if it is missing or truncated."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def get_path_fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the size in bytes, file count and modification time of a file or directory, for change detection."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return [
        summary.getLength(),
        summary.getFileCount(),
        file_system.getFileStatus(hadoop_path).getModificationTime(),
    ]


def compute_cache_key(*key_parts: Any) -> str:
    """Hash JSON-serialisable values into a short, deterministic cache key."""
    return hashlib.sha256(json.dumps(key_parts, sort_keys=True).encode()).hexdigest()[
        :16
    ]


def _get_write_options(schema: StructType) -> dict[str, Any]:
    options = (
        dict(_WIDE_TABLE_OPTIONS) if len(schema) > _WIDE_TABLE_COLUMN_THRESHOLD else {}
    )
    if (
        sum(isinstance(field.dataType, DoubleType | FloatType) for field in schema)
        > _MEASURE_COLUMN_THRESHOLD
    ):
        string_columns = [
            field.name for field in schema if isinstance(field.dataType, StringType)
        ]
        options |= _PLAIN_ENCODING_OPTIONS | {
            f"parquet.enable.dictionary#{name}": True for name in string_columns
        }
    return options


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
