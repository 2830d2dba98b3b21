"""Categorical encoding. String matching is exact: sensitive to case, whitespace and Unicode normalization form."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType, StringType

from creditloom.functions.conditions import null_safe_equals, flag
from creditloom.functions.names import Sql, make_unique_names, literal, quote
from creditloom.operators.columns import (
    derive_columns,
    find_columns,
    alias_expressions,
    summarize,
    to_long,
)
from creditloom.operators.joins import left_join_lookup
from creditloom.operators.ordered import ascending
from creditloom.operators.running import with_row_index
from creditloom.storage import materialize

Vocabulary = Mapping[str, Sequence[str | None]]

CODES_SCHEMA = "column_name string, code int, category string, rows bigint"
MISSING_CODE = -1
MAX_INLINED_CODES = 1_000


class Indicator(NamedTuple):
    """A binary column that flags one category (or null) of a source column."""

    name: str
    column: str
    value: str | None

    def share_column(self, prefix: str) -> str:
        """Return the column name for the per-group mean of this indicator."""
        return f"{prefix}{self.name}_mean"


def build_vocabulary(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's distinct non-null values for one-hot encoding in one pass, sorted by code point."""
    return _collect_categories(_unpivot_categories(df, [], columns), columns)


def build_indicators(
    vocabulary: Vocabulary,
    preferred: Vocabulary | None = None,
    taken: Iterable[str] = (),
) -> list[Indicator]:
    """Build an indicator for each value, named ``<column>_<value>``, or ``<column>_nan`` for null.

    Nulls and ``preferred`` values take priority in name collisions, so an unexpected
    'approved' never gets the name that downstream code expects for 'Approved'.
    """
    pairs = [
        (column, value) for column, values in vocabulary.items() for value in values
    ]
    prioritized = sorted(
        pairs,
        key=lambda pair: pair[1] is not None
        and pair[1] not in (preferred or {}).get(pair[0], ()),
    )
    candidate_names = (
        f"{column}_{'nan' if value is None else value}" for column, value in prioritized
    )
    names = dict(zip(prioritized, make_unique_names(candidate_names, taken)))
    return [Indicator(names[pair], *pair) for pair in pairs]


def build_share_maps(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Aggregate each column into a map from category to its share of the key's rows.

    Nulls count only in the denominator. The maps are sparse, so cost scales with observed values, not vocabulary size.
    """
    value_exprs = {
        index: f"string({quote(column)})" for index, column in enumerate(columns)
    }
    long_df = to_long(df, [key], value_exprs, "_column", "_value")
    # Counting spreads a key across tasks. Repartition, or partial aggregation emits a row of arrays for almost every count.
    counts_df = summarize(long_df, long_df.columns, {"_rows": "count(1)"}).repartition(
        quote(key)
    )
    entries_template = "collect_list(if(_column = {} AND _value IS NOT NULL, struct(_value, _rows), NULL))"
    map_exprs = {
        f"_counts_{index}": f"map_from_entries({entries_template.format(index)})"
        for index in value_exprs
    }
    count_maps_df = summarize(
        counts_df, [key], {"_size": "sum(if(_column = 0, _rows, 0))", **map_exprs}
    )
    share_exprs = {
        column: f"transform_values({name}, (value, n) -> n / _size)"
        for column, name in zip(columns, map_exprs)
    }
    return count_maps_df.selectExpr(quote(key), *alias_expressions(share_exprs))


def infer_indicators(
    share_maps_df: DataFrame, expected: Vocabulary, taken: Iterable[str] = ()
) -> list[Indicator]:
    """Build indicators for all ``expected`` values, plus any others found in the :func:`build_share_maps` output."""
    columns = find_columns(share_maps_df, of_type=MapType)
    map_keys_df = to_long(
        share_maps_df,
        [],
        {column: f"map_keys({quote(column)})" for column in columns},
        "column_name",
        "_values",
    )
    observed = _collect_categories(
        map_keys_df.selectExpr("column_name", "explode(_values) AS category"), columns
    )
    vocabulary = {
        column: list(dict.fromkeys([*expected.get(column, ()), *observed[column]]))
        for column in columns
    }
    return build_indicators(vocabulary, expected, taken)


def with_share_columns(
    df: DataFrame,
    share_maps_df: DataFrame,
    key: str,
    prefix: str,
    indicators: Iterable[Indicator],
) -> DataFrame:
    """Join the :func:`build_share_maps` output to a DataFrame with the same keys, adding one column per indicator."""
    share_exprs = {
        indicator.share_column(
            prefix
        ): f"coalesce({quote(indicator.column)}[{literal(indicator.value)}], 0D)"
        for indicator in indicators
    }
    return df.join(share_maps_df, key, "left").selectExpr(
        *map(quote, df.columns), *alias_expressions(share_exprs)
    )


def build_indicator_expressions(indicators: Iterable[Indicator]) -> dict[str, Sql]:
    """Build a SQL expression for each indicator. The expressions never evaluate to null."""
    return {
        name: flag(null_safe_equals(f"string({quote(column)})", value))
        for name, column, value in indicators
    }


def one_hot_encode(
    df: DataFrame, columns: Sequence[str] | None = None, null_indicator: bool = True
) -> tuple[DataFrame, list[Indicator]]:
    """Replace ``columns`` (default: all string columns) with indicators for their observed values."""
    columns = find_columns(df, of_type=StringType) if columns is None else columns
    if not columns:
        return df, []
    nulls = [None] if null_indicator else []
    vocabulary = {
        column: [*values, *nulls]
        for column, values in build_vocabulary(df, columns).items()
    }
    indicators = build_indicators(vocabulary, taken=df.columns)
    passthrough_columns = find_columns(df, exclude=columns)
    return (
        df.selectExpr(
            *map(quote, passthrough_columns),
            *alias_expressions(build_indicator_expressions(indicators)),
        ),
        indicators,
    )


def compute_category_frequencies(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the count (``rows``) and ``share`` per key, ``column_name`` and observed non-null ``category``."""
    categories_df = _unpivot_categories(df, keys, columns).where("category IS NOT NULL")
    counts_df = summarize(
        categories_df, [*keys, "column_name", "category"], {"rows": "count(1)"}
    )
    joined_df = left_join_lookup(
        counts_df, summarize(df, keys, {"_size": "count(1)"}), keys
    )
    return derive_columns(joined_df, {"share": "rows / _size"}).drop("_size")


def fit_label_codes(df: DataFrame, columns: Sequence[str], order: Sql) -> DataFrame:
    """Build the label encoding lookup table with ``column_name``, ``code``, ``category`` and ``rows``.

    Codes are assigned from 0 by first appearance in ``order``; null maps to ``MISSING_CODE``.
    """
    categories_df = _unpivot_categories(
        derive_columns(df, {"_order": order}), ["_order"], columns
    )
    agg_exprs = {
        "_first": "if(category IS NULL, NULL, min(_order))",
        "rows": "count(1)",
    }
    category_stats_df = materialize(
        summarize(categories_df, ["column_name", "category"], agg_exprs), "categories"
    )
    ranked_df = with_row_index(
        category_stats_df, ["column_name"], ascending("_first", "category"), "_place"
    )
    code_expr = f"if(category IS NULL, {MISSING_CODE}, int(_place)) AS code"
    return ranked_df.selectExpr("column_name", code_expr, "category", "rows")


def apply_label_codes(
    df: DataFrame, codes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Label-encode ``columns``, mapping nulls and unseen categories to ``MISSING_CODE``.

    A small lookup table is inlined as map literals. A large one is joined once per column.
    """
    non_null_codes_df = codes.where("category IS NOT NULL").select(
        "column_name", "category", "code"
    )
    entries = non_null_codes_df.take(MAX_INLINED_CODES + 1)
    if len(entries) <= MAX_INLINED_CODES:
        return derive_columns(df, _inline_code_lookups(entries, columns))
    for column in columns:
        lookup_df = non_null_codes_df.where(
            null_safe_equals("column_name", column)
        ).selectExpr("category AS _category", "code AS _code")
        joined_df = left_join_lookup(
            derive_columns(df, {"_category": f"string({quote(column)})"}),
            lookup_df,
            ["_category"],
        )
        df = derive_columns(
            joined_df, {column: f"coalesce(_code, {MISSING_CODE})"}
        ).drop("_category", "_code")
    return df


def _inline_code_lookups(
    entries: Iterable[tuple[str, str, int]], columns: Sequence[str]
) -> dict[str, Sql]:
    pairs = defaultdict(list)
    for column, category, code in sorted(entries, key=lambda entry: entry[2]):
        pairs[column].append(f"{literal(category)}, {code}")
    map_exprs = {
        column: f"cast(map({', '.join(pairs[column])}) AS map<string, int>)"
        for column in columns
    }
    return {
        column: f"coalesce({map_exprs[column]}[string({quote(column)})], {MISSING_CODE})"
        for column in columns
    }


def _collect_categories(
    categories_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    distinct_rows = categories_df.where("category IS NOT NULL").distinct().collect()
    return {
        column: sorted(value for name, value in distinct_rows if name == column)
        for column in columns
    }


def _unpivot_categories(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return to_long(
        df,
        keep,
        {column: f"string({quote(column)})" for column in columns},
        "column_name",
        "category",
    )
