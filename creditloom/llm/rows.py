"""Helpers for transforming documents while preserving their other columns and avoiding name collisions."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.names import Sql, quote
from creditloom.operators.columns import alias_expressions

ROW_STRUCT = "_row"
# An id may be null or duplicated, so results are keyed by both the id and a hash of the text.
DOCUMENT_KEY = {"doc_id": "doc_id", "text_hash": "xxhash64(text)"}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def nest_columns(df: DataFrame, working_columns: Mapping[str, Sql]) -> DataFrame:
    """Nest all columns under ``ROW_STRUCT``, so that ``working_columns`` can be added without name collisions."""
    return df.selectExpr(
        f"struct(*) AS {ROW_STRUCT}", *alias_expressions(working_columns)
    )


def unnest_columns(
    df: DataFrame, result_columns: Mapping[str, Sql] | None = None
) -> DataFrame:
    """Restore the nested columns and add ``result_columns``, replacing any column of the same name in place."""
    result_exprs = {
        name.lower(): f"{sql} AS {quote(name)}"
        for name, sql in (result_columns or {}).items()
    }
    column_exprs = [
        result_exprs.pop(name.lower(), f"{ROW_STRUCT}.{quote(name)}")
        for name in df.schema[ROW_STRUCT].dataType.names
    ]
    return df.selectExpr(*column_exprs, *result_exprs.values())


def let(body: Sql, /, **values: Sql) -> Sql:
    """Bind named values for use in the SQL expression ``body``. Each value may reference earlier ones.

    Each value is evaluated once per row. A projected column does not guarantee this: Catalyst may
    inline it into a lambda, which then recomputes a whole array for every element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def expand_struct_once(df: DataFrame, struct_expr: Sql) -> DataFrame:
    """Expand an expensive struct expression into columns that downstream filters can read without recomputing it."""
    return df.selectExpr("*", f"inline(array({struct_expr}))")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that has one row per key, using null-safe equality.

    ``df`` may be heavily skewed. Adaptive query execution splits skewed partitions only if both sides
    come directly from a shuffle, so ``greatest(key, key)`` hides the lookup's existing partitioning.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    aliased_df = lookup_df.withColumns(
        {alias: F.greatest(key, key) for key, alias in aliases.items()}
    ).drop(*join_keys)
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(aliased_df, F.expr(join_condition), how).drop(*aliases.values())


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
