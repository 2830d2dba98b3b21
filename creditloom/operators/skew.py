"""Hot key detection and data skew handling.

Plain aggregations tolerate skew because Spark partially aggregates before the shuffle. Windows and
per-group functions do not: they process a whole group in one task. Operators that use them therefore
check group sizes first and route oversized groups (hot keys) to a plan that distributes each across
tasks. Both plans read all their rows and return the same results; the check only selects the plan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.names import quote
from creditloom.operators.columns import prefix_columns, select_columns
from creditloom.session import create_local_dataframe

MAX_GROUP_ROWS_SETTING = "spark.creditloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
MAX_COLLECTED_HOT_KEYS = 10_000
SLICE = "_slice"

# Expected number of sampled rows for a group at the size limit. With 200, the probability of
# missing a group twice that size is below 1e-25.
_SAMPLE_ROWS_PER_HOT_KEY = 200

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is considered too large for a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``ordinary`` to the groups that fit in a task and ``hot`` to the rest, then union the results.

    Triggers one job over the key columns. If the hot keys cover most rows, or there are too many to
    broadcast, ``hot`` is applied to all rows, so it must be correct for groups of any size.
    """
    hot_keys, hot_fraction = _detect_hot_keys(df, keys)
    if not hot_keys:
        return ordinary(df)
    if hot_fraction > 0.75 or len(hot_keys) > MAX_COLLECTED_HOT_KEYS:
        return hot(df)
    ordinary_df, hot_df = (
        _join_hot_keys(df, keys, hot_keys, how) for how in ("left_anti", "left_semi")
    )
    return ordinary(ordinary_df).unionByName(hot(hot_df))


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], salt_column: str, source_df: DataFrame
) -> DataFrame:
    """Repartition by ``keys``, salting hot keys with ``salt_column``.

    Intended for aggregations with hundreds of outputs over rows that are not co-located by key, where partial
    aggregation merges few rows and expands each narrow row to kilobytes. Group sizes are estimated
    from ``source_df``, the table that ``df`` was derived from, because it is cheaper to scan.
    """
    hot_keys, _ = _detect_hot_keys(source_df, keys)
    if not hot_keys:
        return df.repartition(*map(quote, keys))
    if len(hot_keys) > MAX_COLLECTED_HOT_KEYS:
        return df
    flagged_df = _join_hot_keys(df, keys, hot_keys, "left")
    return select_columns(
        flagged_df.repartition(
            *map(quote, keys), F.expr(f"if(_is_hot, {quote(salt_column)}, NULL)")
        ),
        df.columns,
    )


def range_partition_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Range-partition groups into contiguous slices by ``order``, storing the partition ID in ``SLICE``.

    The source partition ID breaks ties, so even heavily duplicated rows are spread across partitions.
    Range boundaries are nondeterministic: materialize the result before reusing it.
    """
    return (
        df.withColumn(SLICE, F.spark_partition_id())
        .repartitionByRange(*map(quote, keys), *order, SLICE)
        .withColumn(SLICE, F.spark_partition_id())
    )


def _detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[list[tuple], float]:
    """Estimate the hot keys and their fraction of all rows by sampling. Stops collecting just past ``MAX_COLLECTED_HOT_KEYS``."""
    max_rows = max_group_rows(df.sparkSession)
    sample_rate = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / max_rows)
    sample_df = (
        select_columns(df, keys)
        .sample(sample_rate, seed=0)
        .selectExpr(f"struct({', '.join(map(quote, keys))}) AS _group")
    )
    key_counts = dict(
        sample_df.rollup("_group")
        .count()
        .where(f"count > {max_rows * sample_rate}")
        .take(MAX_COLLECTED_HOT_KEYS + 2)
    )
    sample_size = key_counts.pop(None, None)
    return [tuple(key) for key in key_counts], (
        sum(key_counts.values()) / sample_size if sample_size else 0.0
    )


def _join_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: Sequence[tuple], how: str
) -> DataFrame:
    hot_keys_df = prefix_columns(
        create_local_dataframe(
            df.sparkSession, hot_keys, select_columns(df, keys).schema
        ),
        "_hot_",
    )
    join_condition = F.expr(
        " AND ".join(f"{quote(key)} <=> {quote('_hot_' + key)}" for key in keys)
    )
    return df.join(
        F.broadcast(hot_keys_df.withColumn("_is_hot", F.lit(True))), join_condition, how
    )
