"""Exact and approximate quantiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import nan_to_null
from creditloom.functions.names import Sql, quote
from creditloom.operators.columns import summarize
from creditloom.operators.running import PRECEDING_TOTAL, GROUP_TOTAL, cumulative_counts

SKETCH_RANK_ERROR = 0.001


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: Sql, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles per group by linear interpolation, ignoring nulls and omitting all-null groups.

    Spark's ``percentile`` holds a group's distinct values in one task's memory. This instead computes
    cumulative counts over the distinct values and keeps only the values adjacent to each quantile.
    """
    values_df = df.selectExpr(*map(quote, keys), f"double({value}) AS _value").where(
        "_value IS NOT NULL"
    )
    cumulative_df = cumulative_counts(
        values_df, keys, "_value", {"_count": "count(1)"}, "_count"
    )
    return summarize(
        cumulative_df,
        keys,
        {
            name: _interpolation_expr(probability)
            for name, probability in quantiles.items()
        },
    )


def approx_quantiles(value: Sql, probabilities: Sequence[float]) -> Sql:
    """Build an aggregate expression for an array of uninterpolated quantiles, with rank error within ``SKETCH_RANK_ERROR``."""
    return f"percentile_approx({value}, array({', '.join(map(str, probabilities))}), {round(1 / SKETCH_RANK_ERROR)})"


def _interpolation_expr(probability: float) -> Sql:
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile must lie between 0 and 1, not {probability}")
    rank = f"double({probability}) * ({GROUP_TOTAL} - 1)"
    low, high = (
        f"max(if({PRECEDING_TOTAL} <= {round_func}({rank}), _value, NULL))"
        for round_func in ("floor", "ceil")
    )
    weight = f"max({rank} - floor({rank}))"
    return nan_to_null(
        f"if({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"
    )
