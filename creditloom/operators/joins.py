"""Many-to-one joins and semi-join filters."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditloom.functions.names import Sql, quote
from creditloom.operators.columns import (
    derive_columns,
    find_columns,
    alias_expressions,
    select_columns,
    require_unique_names,
)
from creditloom.storage import materialize

MAX_BROADCAST_BYTES = 64 * 2**20


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its estimated size is within ``max_bytes``.

    Spark only knows an aggregate's size after it has started shuffling the other side of the join.
    Estimating the size up front avoids that shuffle; larger lookups fall back to a regular join.
    """
    materialized_df = materialize(lookup, "lookup")
    non_numeric_columns = find_columns(
        materialized_df, exclude=find_columns(materialized_df, of_type=NumericType)
    )
    length_exprs = (
        f"coalesce(octet_length(string({quote(name)})), 0)"
        for name in non_numeric_columns
    )
    row_bytes_expr = " + ".join(
        [f"{8 * (len(materialized_df.columns) + 1)}L", *length_exprs]
    )
    estimated_bytes = materialized_df.selectExpr(
        f"coalesce(sum({row_bytes_expr}), 0)"
    ).first()[0]
    return (
        F.broadcast(materialized_df)
        if estimated_bytes <= max_bytes
        else materialized_df
    )


def left_join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup``, which must have one row per join key. Null keys never match.

    ``df`` may be arbitrarily skewed. Spark broadcasts the lookup if it is small enough;
    otherwise adaptive query execution (AQE) splits the skewed partitions of ``df``.
    """
    require_unique_names(
        [*df.columns, *(name for name in lookup.columns if name not in keys)]
    )
    return _skew_tolerant_join(df, lookup, keys, "left")


def look_up(
    batch_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`left_join_lookup` to a batch and a much larger lookup table. Scans ``batch_df`` twice.

    Spark cannot broadcast the left side of a left join, and would shuffle the whole lookup table for every
    batch. It can broadcast the batch's keys, if there are few enough, to filter the table during the scan.
    """
    return left_join_lookup(
        batch_df,
        lookup_df.join(distinct_keys(batch_df, keys), list(keys), "left_semi"),
        keys,
    )


def distinct_keys(
    df: DataFrame, keys: Sequence[str], condition: Sql = "true"
) -> DataFrame:
    """Return the distinct keys of the rows that satisfy ``condition``."""
    return select_columns(df.where(condition), keys).distinct()


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], condition: Sql = "true"
) -> DataFrame:
    """Keep the rows whose join key matches a row of ``other_df`` that satisfies ``condition``."""
    return _skew_tolerant_join(
        df, distinct_keys(other_df, keys, condition), keys, "left_semi"
    )


def filter_recently_active(
    df: DataFrame, entity_keys: Sequence[str], time_column: str, cutoff: int
) -> DataFrame:
    """Keep the full history of every entity that has a row at or after the cutoff."""
    return semi_join(df, df, entity_keys, f"{quote(time_column)} >= {cutoff}")


def join_all(base_df: DataFrame, other_dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Left-join tables that all have one row per key."""
    return reduce(
        lambda joined_df, other_df: joined_df.join(other_df, key, "left"),
        other_dfs,
        base_df,
    )


def join_wide(
    base_df: DataFrame,
    other_dfs: Iterable[DataFrame],
    key: str,
    extra_exprs: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Left-join wide tables that have one row per key. ``extra_exprs`` adds expressions over the joined columns.

    Each table is packed into a single struct for the joins, which Spark copies as a block of bytes.
    Otherwise, hundreds of columns would be copied individually, twice per join.
    """
    tables = {
        f"_table_{index}": table for index, table in enumerate([base_df, *other_dfs])
    }
    fields = [
        (struct, name)
        for struct, table in tables.items()
        for name in table.drop(key).columns
    ]
    require_unique_names([key, *(name for _, name in fields), *(extra_exprs or {})])
    packed_base_df, *packed_other_dfs = (
        table.selectExpr(quote(key), f"struct(* EXCEPT ({quote(key)})) AS {struct}")
        for struct, table in tables.items()
    )
    joined_df = join_all(packed_base_df, packed_other_dfs, key).selectExpr(
        "*", *(f"{struct}.*" for struct in tables)
    )
    # Spark re-reads a struct column for each field; with coalesce, subexpression elimination reads it once per row.
    # This only helps the right-side tables: the base struct is never null, so its coalesce is optimized away.
    field_exprs = {
        name: f"coalesce({struct}, {struct}).{quote(name)}" for struct, name in fields
    }
    return joined_df.selectExpr(
        quote(key),
        *alias_expressions(field_exprs),
        *alias_expressions(extra_exprs or {}),
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join two aggregates of the same groups using null-safe equality, so null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = (
        " AND ".join(
            f"{quote(key)} <=> {quote(alias)}" for key, alias in aliases.items()
        )
        or "true"
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases), F.expr(join_condition), "left"
    ).drop(*aliases.values())


def _skew_tolerant_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # AQE splits a skewed join only if both sides come directly from a shuffle. A lookup that was
    # just grouped by the join keys would skip its shuffle; greatest(key, key) preserves the value but
    # hides that partitioning from the planner.
    aliases = {key: f"_lookup_{key}" for key in keys}
    rekeyed_df = derive_columns(
        lookup,
        {
            alias: f"greatest({quote(key)}, {quote(key)})"
            for key, alias in aliases.items()
        },
    )
    join_condition = " AND ".join(
        f"{quote(key)} = {quote(alias)}" for key, alias in aliases.items()
    )
    return df.join(rekeyed_df.drop(*keys), F.expr(join_condition), how).drop(
        *aliases.values()
    )
