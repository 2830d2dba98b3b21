"""Order-dependent operators. DataFrames are unordered, so each operator takes an explicit sort order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.arithmetic import nan_to_null
from creditloom.functions.names import Sql, quote
from creditloom.operators.columns import derive_columns, summarize
from creditloom.operators.joins import semi_join
from creditloom.operators.running import with_row_index

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_MAX_HEAPS = 1024


def ascending(*names: str) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [F.asc_nulls_last(quote(name)) for name in names]


def descending(*names: str) -> list[Column]:
    """Return descending sort expressions for the columns, with nulls last."""
    return [F.desc_nulls_last(quote(name)) for name in names]


def top_n_rows(df: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted ascending by ``order``, regardless of the physical layout.

    A first pass over the leading sort column finds a cutoff value, so the second can skip most of the
    table. In each pass, up to ``_MAX_HEAPS`` tasks keep a heap of ``limit`` rows, and one task merges them.
    """

    def sort_and_limit(input_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return input_df.coalesce(_MAX_HEAPS).orderBy(*ascending(*columns)).limit(limit)

    leading_column = F.col(quote(order[0]))
    non_null_count, cutoff = (
        sort_and_limit(df.select(leading_column), order[:1])
        .agg(F.count(leading_column), F.max(leading_column))
        .first()
    )
    return sort_and_limit(
        df.where(leading_column <= cutoff) if non_null_count == limit else df, order
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_column``.

    For small ``n``, Spark applies the limit before the shuffle, so each task emits at most ``n`` rows
    per group regardless of group size. For larger ``n``, hot keys are ranked in range-partitioned slices.
    """
    if n < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        row_number = F.row_number().over(
            Window.partitionBy(*map(quote, keys)).orderBy(*order)
        )
        return df.withColumn(rank_column, row_number).where(
            f"{quote(rank_column)} <= {n}"
        )
    top_n_df = with_row_index(df, keys, order, rank_column).where(
        f"{quote(rank_column)} < {n}"
    )
    return derive_columns(top_n_df, {rank_column: f"int({quote(rank_column)} + 1)"})


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per group by the ``order`` columns, with nulls ranked lowest.

    The remaining columns break ties. Implemented as an aggregation, so it also supports streaming DataFrames.
    """
    sort_columns = [
        *order,
        *(name for name in df.columns if name not in {*keys, *order}),
    ]
    latest_df = summarize(df, keys, {"_latest": f"max({_struct_expr(sort_columns)})"})
    return latest_df.selectExpr(
        *(
            quote(name) if name in keys else f"_latest.{quote(name)}"
            for name in df.columns
        )
    )


def get_latest_entity_rows(
    df: DataFrame, keys: Sequence[str], entity_key: str, order: Sequence[str]
) -> DataFrame:
    """For each key, return all rows of the entity with the latest row. The highest ``entity_key`` breaks ties."""
    latest_entities_df = summarize(
        df,
        keys,
        {entity_key: f"max({_struct_expr([*order, entity_key])}).{quote(entity_key)}"},
    )
    return semi_join(df, latest_entities_df, [*keys, entity_key])


def first_known(column: str, order: Sequence[str]) -> Sql:
    """Build an aggregate expression for the first non-null value, sorted by ``order`` and then by value."""
    return f"min_by({quote(column)}, if({quote(column)} IS NULL, NULL, {_struct_expr([*order, column])}))"


def last_known(column: str, order: Sequence[str]) -> Sql:
    """Build an aggregate expression for the last non-null value, sorted by ``order`` and then by value."""
    return f"max_by({quote(column)}, if({quote(column)} IS NULL, NULL, {_struct_expr([*order, column])}))"


def compute_trend_slopes(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    trends: Mapping[str, tuple[Sql, int | None]],
) -> DataFrame:
    """Compute the least-squares slope of value against row number for each ``name: (value, window_size)``.

    The fit uses each group's first ``window_size`` rows, or all rows if it is ``None``. The slope is null
    if any value in the window is null, and otherwise 0 for a single row.
    """
    window_sizes = [window_size for _, window_size in trends.values()]
    if None in window_sizes:
        ranked_df = derive_columns(
            with_row_index(df, keys, order, "_place"), {"_place": "_place + 1"}
        )
    else:
        ranked_df = top_n_per_group(df, keys, order, max(window_sizes), "_place")
    return summarize(
        ranked_df,
        keys,
        {
            name: _slope_expr(value, window_size)
            for name, (value, window_size) in trends.items()
        },
    )


def _slope_expr(value: Sql, window_size: int | None) -> Sql:
    # Row numbers run from 1 to n, so their mean and variance have closed forms and only two sums are needed.
    in_window = "true" if window_size is None else f"_place <= {window_size}"
    y = f"if({in_window}, double({value}), NULL)"
    n = f"double(count_if({in_window}))"
    slope = (
        f"(sum(_place * {y}) - ({n} + 1) / 2 * sum({y})) / ({n} * ({n} * {n} - 1) / 12)"
    )
    return f"CASE WHEN count({y}) < {n} THEN NULL WHEN {n} > 1 THEN {nan_to_null(slope)} ELSE 0 END"


def _struct_expr(names: Sequence[str]) -> Sql:
    return f"struct({', '.join(map(quote, dict.fromkeys(names)))})"
