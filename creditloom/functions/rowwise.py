"""Row-wise statistics across columns. All functions ignore nulls."""

from collections.abc import Sequence

from creditloom.functions.arithmetic import nan_to_null
from creditloom.functions.names import Sql


def row_count_non_null(values: Sequence[Sql]) -> Sql:
    """Count the non-null values."""
    return "(" + " + ".join(f"int(({value}) IS NOT NULL)" for value in values) + ")"


def row_sum(values: Sequence[Sql]) -> Sql:
    """Return the sum, or 0 if all values are null. Integers are widened to bigint."""
    return "(" + " + ".join(f"coalesce({value}, 0L)" for value in values) + ")"


def row_min(values: Sequence[Sql]) -> Sql:
    """Return the minimum, or null if all values are null."""
    return f"least({', '.join(values)}, NULL)"


def row_max(values: Sequence[Sql]) -> Sql:
    """Return the maximum, or null if all values are null."""
    return f"greatest({', '.join(values)}, NULL)"


def row_mean(values: Sequence[Sql]) -> Sql:
    """Return the mean, or null if all values are null."""
    return nan_to_null(f"try_divide({row_sum(values)}, {row_count_non_null(values)})")


def row_median(values: Sequence[Sql]) -> Sql:
    """Return the median (averaging the middle pair for an even count), or null if all values are null."""
    median = "(get(sorted, int((size(sorted) - 1) / 2)) + get(sorted, int(size(sorted) / 2))) / 2"
    return nan_to_null(_let("sorted", f"sort_array({_non_null_array(values)})", median))


def row_variance(values: Sequence[Sql]) -> Sql:
    """Return the population variance (0 for a single value), or null if all values are null."""
    return _let_row_stats(values, f"try_divide({_deviation_sum(2)}, n)")


def row_kurtosis(values: Sequence[Sql]) -> Sql:
    """Return the bias-corrected excess kurtosis: null for fewer than four values, 0 if all are equal."""
    moment_ratio = f"try_divide({_deviation_sum(4)}, pow({_deviation_sum(2)}, 2))"
    kurtosis = (
        f"(n - 1) / ((n - 2) * (n - 3)) * (n * (n + 1) * {moment_ratio} - 3 * (n - 1))"
    )
    return _let_row_stats(
        values,
        f"CASE WHEN n < 4 THEN NULL WHEN array_min(known) = array_max(known) THEN 0 ELSE {kurtosis} END",
    )


def _non_null_array(values: Sequence[Sql]) -> Sql:
    return f"filter(cast(array({', '.join(values)}) AS array<double>), item -> item IS NOT NULL)"


def _let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _let_row_stats(values: Sequence[Sql], body: Sql) -> Sql:
    """Evaluate ``body`` with ``known`` (the non-null values), ``n`` (their count) and ``centre`` (their mean)."""
    body = _let(
        "centre",
        "try_divide(aggregate(known, 0D, (total, item) -> total + item), n)",
        body,
    )
    return nan_to_null(
        _let("known", _non_null_array(values), _let("n", "double(size(known))", body))
    )


def _deviation_sum(power: int) -> Sql:
    deviation = " * ".join(["(item - centre)"] * power)
    return f"aggregate(known, 0D, (total, item) -> total + {deviation})"
