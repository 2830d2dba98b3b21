"""Two-phase aggregation: compute mergeable partial aggregates, then merge them into final statistics.

Pre-aggregating monthly rows per loan lets a segment filter whole loans ("cards used in the last year")
without joining back to the monthly rows, and each row is processed once regardless of the number of
segments. Persisted partials also allow incremental updates without rescanning historical rows.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import nan_to_null
from creditloom.functions.names import Sql, quote
from creditloom.operators.aggregate import (
    ZERO_DEFAULT_STATISTICS,
    Segment,
    Statistics,
    aggregate,
    get_float_columns,
    get_output_names,
    require_supported_statistics,
)
from creditloom.operators.columns import (
    require_columns,
    require_unique_names,
    summarize,
)

ROWS = "_rows"

_PARTIAL_TEMPLATES = {
    "min": "min({x})",
    "max": "max({x})",
    "sum": "sum({x})",
    "count": "count({x})",
    "squares": "var_pop({x}) * count({x})",
}
_REQUIRED_PARTIALS = {
    "min": ["min"],
    "max": ["max"],
    "sum": ["sum"],
    "count": ["count"],
    "mean": ["sum", "count"],
    "var": ["sum", "count", "squares"],
    "std": ["sum", "count", "squares"],
    "size": [],
    "nunique": [],
}


def partial_column_name(column: str, partial: str) -> str:
    """Return the column name for a partial: 'min', 'max', 'sum', 'count' or 'squares' (sum of squared deviations)."""
    return f"{column}__{partial}"


def compute_partials(
    df: DataFrame,
    keys: Sequence[str],
    segments: Iterable[Segment],
    extra_exprs: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Return one row per key with the partial aggregates that :func:`finalize_partials` needs for ``segments``.

    ``nunique`` is supported for key columns only. ``extra_exprs`` adds aggregate expressions, such as
    those referenced by the segment conditions.
    """
    partial_exprs = {ROWS: "count(1)"}
    for segment in segments:
        require_supported_statistics(segment, _REQUIRED_PARTIALS)
        require_columns(df, (column for _, column, _ in segment.outputs()))
        for _, column, statistic in segment.outputs():
            if statistic == "nunique" and column not in keys:
                raise ValueError(
                    f"nunique can be merged only for a key column, not for {column}"
                )
            for partial in _REQUIRED_PARTIALS[statistic]:
                partial_exprs[partial_column_name(column, partial)] = (
                    _PARTIAL_TEMPLATES[partial].format(x=quote(column))
                )
    return summarize(df, keys, partial_exprs | dict(extra_exprs or {}))


def combine_partials(
    partials_df: DataFrame,
    keys: Sequence[str],
    extra_exprs: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Merge partials into one row per key, equivalent to running :func:`compute_partials` on all their source rows."""
    merge_exprs = {ROWS: f"sum({ROWS})"}
    for name in partials_df.columns:
        column, _, partial = name.rpartition("__")
        if column and partial == "squares":
            merge_exprs[name] = _merged_sum_of_squares(
                *(
                    quote(partial_column_name(column, required))
                    for required in _REQUIRED_PARTIALS["var"]
                )
            )
        elif column and partial in _PARTIAL_TEMPLATES:
            merge_exprs[name] = (
                f"{'sum' if partial == 'count' else partial}({quote(name)})"
            )
    return summarize(partials_df, keys, merge_exprs | dict(extra_exprs or {}))


def finalize_partials(
    partials_df: DataFrame,
    keys: Sequence[str],
    segments: Sequence[Segment],
    extra_exprs: Mapping[str, Sql] | None = None,
    unique: Sequence[str] = (),
) -> DataFrame:
    """Compute final statistics matching ``aggregate`` on the source rows. Segment conditions filter whole partials."""
    require_unique_names([*keys, *get_output_names(segments), *(extra_exprs or {})])
    float_columns = get_float_columns(partials_df)
    agg_exprs = {}
    for segment in segments:
        for name, column, statistic in segment.outputs():
            sql = _merged_statistic(segment, column, statistic, column in unique)
            if (
                statistic == "sum"
                and partial_column_name(column, "sum") in float_columns
            ):
                sql = nan_to_null(sql)
            agg_exprs[name] = (
                segment.null_if_empty(sql)
                if statistic in ZERO_DEFAULT_STATISTICS
                else sql
            )
    return summarize(partials_df, keys, agg_exprs | dict(extra_exprs or {}))


def two_level_rollup(
    df: DataFrame,
    parent_keys: Sequence[str],
    child_keys: Sequence[str],
    child_statistics: Statistics,
    parent_segment: Segment,
) -> DataFrame:
    """Aggregate rows per child, then aggregate the results per parent, so every child has equal weight."""
    return aggregate(
        aggregate(df, [*parent_keys, *child_keys], [Segment("", child_statistics)]),
        parent_keys,
        [parent_segment],
    )


def _merged_statistic(
    segment: Segment, column: str, statistic: str, is_unique: bool
) -> Sql:
    minimum, maximum, total, count, sum_of_squares = (
        segment.only_inside(quote(partial_column_name(column, partial)))
        for partial in _PARTIAL_TEMPLATES
    )
    variance = _merged_variance(total, count, sum_of_squares)
    return {
        "min": f"min({minimum})",
        "max": f"max({maximum})",
        "sum": f"coalesce(sum({total}), 0)",
        "count": f"sum({count})",
        "mean": nan_to_null(f"try_divide(sum({total}), sum({count}))"),
        "var": variance,
        "std": f"sqrt({variance})",
        "size": f"sum({segment.only_inside(ROWS)})",
        "nunique": f"count({'' if is_unique else 'DISTINCT '}{segment.only_inside(quote(column))})",
    }[statistic]


def _merged_variance(total: Sql, count: Sql, sum_of_squares: Sql) -> Sql:
    variance = f"try_divide({_merged_sum_of_squares(total, count, sum_of_squares)}, sum({count}) - 1)"
    return nan_to_null(f"if(sum({count}) > 1, {variance}, NULL)")


def _merged_sum_of_squares(total: Sql, count: Sql, sum_of_squares: Sql) -> Sql:
    # The between-group sum of squares is the sum of count * (partial mean - overall mean)^2. Using
    # covariances, which Spark accumulates about the mean, avoids the catastrophic cancellation caused
    # by subtracting two large sums of squares when the values are large and nearly equal.
    partial_mean = f"try_divide({total}, {count})"
    overall_mean = f"try_divide(sum({total}), sum({count}))"
    between_group_ss = f"count({partial_mean}) * (covar_pop({total}, {partial_mean}) - {overall_mean} * covar_pop({count}, {partial_mean}))"
    return f"abs(sum({sum_of_squares}) + {between_group_ss})"
