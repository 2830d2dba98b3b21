"""Add group-level statistics to each row. Rows with a null in any key are excluded from all groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.names import Sql, quote
from creditloom.operators.aggregate import Segment, aggregate, build_segment_expressions
from creditloom.operators.columns import derive_columns, alias_expressions
from creditloom.operators.joins import broadcast_if_small, left_join_lookup

GroupStatistics = Mapping[str, tuple[str, str]]


def with_group_statistics(
    df: DataFrame, keys: Sequence[str], wanted: GroupStatistics
) -> DataFrame:
    """Add a column for each ``name: (column, statistic)``, for groups of any size.

    The aggregates are computed eagerly and broadcast if small enough, which avoids shuffling the input rows.
    """
    stats_df = aggregate(df.where(_keys_not_null(keys)), keys, [_to_segment(wanted)])
    output_exprs = {
        name: quote(f"{column}_{statistic}")
        for name, (column, statistic) in wanted.items()
    }
    return left_join_lookup(
        df,
        broadcast_if_small(
            stats_df.selectExpr(*map(quote, keys), *alias_expressions(output_exprs))
        ),
        keys,
    )


def with_small_group_statistics(
    df: DataFrame, keys: Sequence[str], wanted: GroupStatistics
) -> DataFrame:
    """Add group statistics in one scan using a window. Each group must fit in a task; see ``transform_by_group_size``."""
    over = f" OVER (PARTITION BY {', '.join(map(quote, keys))})"
    window_exprs = build_segment_expressions(df, _to_segment(wanted), over=over)
    return derive_columns(
        df,
        {
            name: f"if({_keys_not_null(keys)}, {window_exprs[f'{column}_{statistic}']}, NULL)"
            for name, (column, statistic) in wanted.items()
        },
    )


def _keys_not_null(keys: Sequence[str]) -> Sql:
    return " AND ".join(f"{quote(key)} IS NOT NULL" for key in keys)


def _to_segment(wanted: GroupStatistics) -> Segment:
    statistics: dict[str, list[str]] = {}
    for column, statistic in dict.fromkeys(wanted.values()):
        statistics.setdefault(column, []).append(statistic)
    return Segment("", statistics)
