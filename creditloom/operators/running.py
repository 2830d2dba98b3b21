"""Running totals and row indexes within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.names import Sql, quote
from creditloom.operators.columns import derive_columns, summarize
from creditloom.operators.joins import join_null_safe
from creditloom.operators.skew import (
    SLICE,
    Transform,
    transform_by_group_size,
    range_partition_groups,
)
from creditloom.storage import materialize

PRECEDING_TOTAL = "_before"
GROUP_TOTAL = "_total"


def with_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], index_column: str
) -> DataFrame:
    """Add ``index_column``, a 0-based row index within each group, with no gaps or ties."""
    indexed_df = _compute_running_total(
        df,
        keys,
        order,
        "_one",
        lambda input_df: derive_columns(input_df, {"_one": "1"}),
    )
    return indexed_df.drop("_one", GROUP_TOTAL).withColumnRenamed(
        PRECEDING_TOTAL, index_column
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], weight_column: str
) -> DataFrame:
    """Add per-group sums of ``weight_column`` over preceding rows (``PRECEDING_TOTAL``) and all rows (``GROUP_TOTAL``)."""
    return _compute_running_total(
        df, keys, order, weight_column, lambda input_df: input_df
    )


def cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_exprs: Mapping[str, Sql],
    weight_column: str,
) -> DataFrame:
    """Aggregate ``count_exprs`` per group and distinct value of ``value_column``, and add running totals.

    For the count named by ``weight_column``, ``PRECEDING_TOTAL`` is its sum over the group's smaller values
    and ``GROUP_TOTAL`` is its sum over the whole group.
    """
    order = [F.expr(quote(value_column))]
    return _compute_running_total(
        df,
        keys,
        order,
        weight_column,
        lambda input_df: summarize(input_df, [*keys, value_column], count_exprs),
    )


def running_total_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    weight_column: str,
) -> DataFrame:
    """Add ``PRECEDING_TOTAL`` and ``GROUP_TOTAL`` of ``weight_column`` for groups split into contiguous ranges by ``SLICE``.

    Each slice is summed in its own task, then offset by the totals of the group's other slices. Only
    groups that span a slice boundary need offsets, so at most two rows per boundary are broadcast.
    """
    slice_keys = [*keys, SLICE]
    slice_totals_df = summarize(
        sliced_df, slice_keys, {"_own": f"sum({quote(weight_column)})"}
    )
    offsets_df = (
        _with_window_totals(slice_totals_df, keys, [F.expr(SLICE)], "_own")
        .selectExpr(
            *map(quote, slice_keys),
            f"{PRECEDING_TOTAL} AS _earlier",
            f"{GROUP_TOTAL} - _own AS _elsewhere",
        )
        .where("_earlier != 0 OR _elsewhere != 0")
    )
    joined_df = join_null_safe(
        _with_window_totals(sliced_df, slice_keys, order, weight_column),
        F.broadcast(offsets_df),
        slice_keys,
    )
    total_exprs = {
        PRECEDING_TOTAL: f"{PRECEDING_TOTAL} + coalesce(_earlier, 0)",
        GROUP_TOTAL: f"{GROUP_TOTAL} + coalesce(_elsewhere, 0)",
    }
    return derive_columns(joined_df, total_exprs).drop(SLICE, "_earlier", "_elsewhere")


def _compute_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    weight_column: str,
    compute_weights: Transform,
) -> DataFrame:
    def compute_sliced_totals(input_df: DataFrame) -> DataFrame:
        sliced_df = materialize(
            range_partition_groups(compute_weights(input_df), keys, order), "slices"
        )
        # Partition by slice ID: hash partitioning would assign several slices to some tasks and none to others.
        repartitioned_df = sliced_df.repartitionById(len(sliced_df.inputFiles()), SLICE)
        return running_total_across_slices(repartitioned_df, keys, order, weight_column)

    return transform_by_group_size(
        df,
        keys,
        lambda input_df: _with_window_totals(
            compute_weights(input_df), keys, order, weight_column
        ),
        compute_sliced_totals,
    )


def _with_window_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], weight_column: str
) -> DataFrame:
    window = Window.partitionBy(*map(quote, keys)).orderBy(*order)
    total = F.sum(quote(weight_column))
    return df.withColumns(
        {
            PRECEDING_TOTAL: F.coalesce(
                total.over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            GROUP_TOTAL: total.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
