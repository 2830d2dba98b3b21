"""Declarative grouped aggregations over multiple row segments in a single pass.

All statistics follow the same rules. Nulls are ignored. For all-null input, sums and counts are 0 and
other statistics are null. Infinities propagate, and NaN results become null. A group with no
rows in a segment gets null in all of that segment's columns, including sums and counts.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from creditloom.functions.arithmetic import nan_to_null
from creditloom.functions.names import Sql, quote
from creditloom.operators.columns import (
    derive_columns,
    require_columns,
    require_unique_names,
    summarize,
)
from creditloom.operators.distinct import count_distinct
from creditloom.operators.joins import join_null_safe, left_join_lookup
from creditloom.operators.quantiles import exact_quantiles

Statistics = Mapping[str, Sequence[str]]

DAYS_PER_MONTH = 30

# {x} is the value, null outside the segment; {rows} is the segment's row count; {over} is an optional OVER clause.
_ONE_PASS_TEMPLATES = {
    "min": "min({x}){over}",
    "max": "max({x}){over}",
    "sum": "coalesce(sum({x}){over}, 0)",
    "mean": "nanvl(avg({x}){over}, NULL)",
    "var": "nanvl(var_samp({x}){over}, NULL)",
    "std": "nanvl(stddev_samp({x}){over}, NULL)",
    "count": "count({x}){over}",
    "size": "{rows}{over}",
}
_GROUP_BY_ONLY_TEMPLATES = {
    "skew": "if(count({x}) = {rows} AND min({x}) < max({x}), nanvl(skewness({x}), NULL), NULL)",
    "kurt": "if(count({x}) = {rows} AND min({x}) < max({x}), nanvl(kurtosis({x}), NULL), NULL)",
    "sample_skew": (
        "CASE WHEN count({x}) < 3 THEN NULL WHEN min({x}) = max({x}) THEN 0 "
        "ELSE nanvl(skewness({x}), NULL) * sqrt(count({x}) * (count({x}) - 1D)) / (count({x}) - 2) END"
    ),
}
# These need every distinct value, so they run in a separate pass over just their columns to avoid shuffling
# the other statistics once per value. The main pass only determines whether they are defined.
_SEPARATE_PASS_TEMPLATES = {
    "nunique": "count({x})",
    "median": "count({x}) > 0",
    "iqr": "count({x}) = {rows}",
}
_QUARTILE_EXPRS = {"median": "_q2", "iqr": "nanvl(_q3 - _q1, NULL)"}
_QUARTILES = {"_q1": 0.25, "_q2": 0.5, "_q3": 0.75}

_TEMPLATES = {
    **_ONE_PASS_TEMPLATES,
    **_GROUP_BY_ONLY_TEMPLATES,
    **_SEPARATE_PASS_TEMPLATES,
}

STATISTICS = frozenset(_TEMPLATES)
ONE_PASS_STATISTICS = frozenset(_ONE_PASS_TEMPLATES)
ZERO_DEFAULT_STATISTICS = frozenset({"sum", "count", "size", "nunique"})


@dataclass(frozen=True)
class Segment:
    """Statistics to compute over the rows matching ``where``, named ``<prefix><column>_<statistic>``.

    ``size`` counts rows, ``count`` non-null values and ``nunique`` distinct values. ``var`` and
    ``std`` are sample statistics. ``skew`` and ``kurt`` are population moments; they and ``iqr``
    are null if any value is null. ``sample_skew`` is bias-corrected. ``median`` is exact.
    ``sources`` maps aliases used in ``statistics`` to their input columns.
    """

    prefix: str
    statistics: Statistics
    where: Sql | None = None
    sources: Mapping[str, str] = field(default_factory=dict)

    def outputs(self) -> Iterator[tuple[str, str, str]]:
        """Yield the name, input column and statistic of every output column."""
        for column, statistics in self.statistics.items():
            for statistic in statistics:
                yield f"{self.prefix}{column}_{statistic}", self.sources.get(
                    column, column
                ), statistic

    @property
    def names(self) -> list[str]:
        """The output column names."""
        return [name for name, _, _ in self.outputs()]

    def split(self, columns: Collection[str]) -> tuple["Segment", "Segment"]:
        """Split into one segment for the statistics of ``columns`` and one for the rest."""
        selected = {
            name: stats for name, stats in self.statistics.items() if name in columns
        }
        remaining = {
            name: stats
            for name, stats in self.statistics.items()
            if name not in columns
        }
        return replace(self, statistics=selected), replace(self, statistics=remaining)

    def only_inside(self, expr: Sql) -> Sql:
        """Wrap an expression so that it is null for rows outside this segment."""
        return expr if self.where is None else f"if({self.where}, {expr}, NULL)"

    def null_if_empty(self, agg_expr: Sql) -> Sql:
        """Wrap an aggregate so that it is null for groups with no rows in this segment."""
        return (
            agg_expr
            if self.where is None
            else f"if(count({self.only_inside('1')}) > 0, {agg_expr}, NULL)"
        )


def get_output_names(segments: Sequence[Segment]) -> list[str]:
    """Return the output column names of all segments."""
    return [name for segment in segments for name in segment.names]


def build_trailing_segments(
    prefix: str, statistics: Statistics, day: str, months: Sequence[int]
) -> list[Segment]:
    """Build a trailing n-month segment for each n in ``months``, substituting n for ``{months}`` in the prefix."""
    return [
        Segment(
            prefix.format(months=n),
            statistics,
            f"{quote(day)} >= {-DAYS_PER_MONTH * n}",
        )
        for n in months
    ]


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    segments: Sequence[Segment],
    extra_exprs: Mapping[str, Sql] | None = None,
    unique: Collection[str] = (),
) -> DataFrame:
    """Compute the statistics of all segments, returning one row per key.

    ``extra_exprs`` adds aggregate expressions to the same pass. ``unique`` lists columns with no
    duplicates within a group, so their ``nunique`` reduces to a plain count.
    """
    require_unique_names([*keys, *get_output_names(segments), *(extra_exprs or {})])
    expressions = {}
    for segment in segments:
        expressions |= build_segment_expressions(df, segment)
    result_df = summarize(df, keys, expressions | dict(extra_exprs or {}))
    result_df = _fill_distinct_counts(result_df, df, keys, segments, unique)
    for segment in segments:
        result_df = _fill_quartile_statistics(result_df, df, keys, segment)
    return result_df


def aggregate_and_join(
    parent_df: DataFrame,
    child_df: DataFrame,
    keys: Sequence[str],
    prefix: str,
    statistics: Statistics,
) -> DataFrame:
    """Aggregate ``child_df`` by key and left join the result to ``parent_df``; unmatched rows get nulls."""
    return left_join_lookup(
        parent_df, aggregate(child_df, keys, [Segment(prefix, statistics)]), keys
    )


def build_segment_expressions(
    df: DataFrame, segment: Segment, over: Sql = ""
) -> dict[str, Sql]:
    """Build a segment's aggregate expressions, or its window expressions if ``over`` is given."""
    require_supported_statistics(segment, ONE_PASS_STATISTICS if over else STATISTICS)
    require_columns(df, (column for _, column, _ in segment.outputs()))
    float_columns = get_float_columns(df)
    row_count = f"count({segment.only_inside('1')})"
    expressions = {}
    for name, column, statistic in segment.outputs():
        sql = _TEMPLATES[statistic].format(
            x=segment.only_inside(quote(column)), rows=row_count, over=over
        )
        if statistic == "sum" and column in float_columns:
            sql = nan_to_null(sql)
        expressions[name] = (
            segment.null_if_empty(sql) if statistic in ZERO_DEFAULT_STATISTICS else sql
        )
    return expressions


def require_supported_statistics(segment: Segment, supported: Collection[str]) -> None:
    """Raise ``ValueError`` if the segment requests a statistic that is not in ``supported``."""
    unsupported = sorted(
        {statistic for _, _, statistic in segment.outputs()} - set(supported)
    )
    if unsupported:
        raise ValueError(
            f"unknown statistics: {', '.join(unsupported)}; choose from {', '.join(sorted(supported))}"
        )


def get_float_columns(df: DataFrame) -> set[str]:
    """Return the names of the floating-point columns, which can hold NaN."""
    return {
        column.name
        for column in df.schema
        if isinstance(column.dataType, DoubleType | FloatType)
    }


def _fill_distinct_counts(
    result_df: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    segments: Sequence[Segment],
    unique: Collection[str],
) -> DataFrame:
    value_exprs, output_exprs = {}, {}
    for segment in segments:
        for name, column, statistic in segment.outputs():
            if statistic == "nunique" and column not in unique:
                output_exprs[name] = (
                    f"if({quote(name)} IS NULL, NULL, _distinct_{len(value_exprs)})"
                )
                value_exprs[f"_distinct_{len(value_exprs)}"] = segment.only_inside(
                    quote(column)
                )
    if not value_exprs:
        return result_df
    return derive_columns(
        join_null_safe(result_df, count_distinct(df, keys, value_exprs), keys),
        output_exprs,
    ).drop(*value_exprs)


def _fill_quartile_statistics(
    result_df: DataFrame, df: DataFrame, keys: Sequence[str], segment: Segment
) -> DataFrame:
    exprs_by_column: dict[str, dict[str, Sql]] = {}
    for name, column, statistic in segment.outputs():
        if statistic in _QUARTILE_EXPRS:
            exprs_by_column.setdefault(column, {})[
                name
            ] = f"if({quote(name)}, {_QUARTILE_EXPRS[statistic]}, NULL)"
    for column, output_exprs in exprs_by_column.items():
        quartiles_df = exact_quantiles(
            df, keys, segment.only_inside(quote(column)), _QUARTILES
        )
        result_df = derive_columns(
            join_null_safe(result_df, quartiles_df, keys), output_exprs
        ).drop(*_QUARTILES)
    return result_df
