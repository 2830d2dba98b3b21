"""Safe arithmetic expressions that return null for undefined results instead of failing or returning NaN."""

from collections.abc import Mapping, Sequence

from creditloom.functions.names import Sql


def nan_to_null(value: Sql) -> Sql:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return f"nanvl({value}, NULL)"


def safe_divide(numerator: Sql, denominator: Sql, on_zero: str = "inf") -> Sql:
    """Divide as doubles. ``x / 0`` is infinity with the sign of x, or null if ``on_zero="null"``; ``0 / 0`` is null."""
    quotient = f"try_divide(double({numerator}), double({denominator}))"
    if on_zero == "null":
        return nan_to_null(quotient)
    if on_zero == "inf":
        return nan_to_null(
            f"if(({denominator}) = 0, double({numerator}) * double('inf'), {quotient})"
        )
    raise ValueError(f"on_zero must be 'inf' or 'null', not {on_zero!r}")


def days_between(start: Sql, end: Sql) -> Sql:
    """Subtract day offsets as bigints to avoid overflow on extreme values."""
    return f"(bigint({end}) - bigint({start}))"


def product(values: Sequence[Sql]) -> Sql:
    """Return the product of the values, or null if any is null."""
    return nan_to_null(" * ".join(f"double({value})" for value in values))


def weighted_sum(weights: Mapping[Sql, float]) -> Sql:
    """Return the unnormalised weighted sum, or null if any value is null."""
    return nan_to_null(
        " + ".join(f"double({value}) * {weight}" for value, weight in weights.items())
    )


def clip_at_zero(value: Sql) -> Sql:
    """Clip negative values to 0. Unlike ``greatest(value, 0)``, this preserves nulls."""
    return f"if(({value}) < 0, 0, {value})"
