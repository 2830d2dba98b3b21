"""Null-safe flag, bucketing and comparison expressions."""

from collections.abc import Sequence

from creditloom.functions.names import Sql, literal


def flag(condition: Sql, value: Sql = "1") -> Sql:
    """Return ``value`` if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, {value}, 0)"


def null_safe_equals(value: Sql, constant: str | float | None) -> Sql:
    """Test for equality with a constant. A null value gives false, unless the constant is also null."""
    return f"(({value}) <=> {literal(constant)})"


def null_safe_not_equals(value: Sql, constant: str | float | None) -> Sql:
    """Test for inequality with a constant. A null value gives true, unless the constant is also null."""
    return f"(NOT {null_safe_equals(value, constant)})"


def sentinel_to_null(value: Sql, sentinel: str | float) -> Sql:
    """Replace a missing-value sentinel with null."""
    return f"nullif({value}, {literal(sentinel)})"


def bucketize(value: Sql, upper_bounds: Sequence[float], otherwise: int = 0) -> Sql:
    """Return the 1-based index of the first bound above the value, or ``otherwise`` if null or out of range."""
    if not upper_bounds or list(upper_bounds) != sorted(set(upper_bounds)):
        raise ValueError("upper_bounds must be strictly ascending and not empty")
    branches = " ".join(
        f"WHEN ({value}) < {bound} THEN {bucket}"
        for bucket, bound in enumerate(upper_bounds, 1)
    )
    return f"CASE {branches} ELSE {otherwise} END"
