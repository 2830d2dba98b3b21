"""SQL expressions for large numeric arrays."""

from collections.abc import Iterable

from creditloom.functions.names import Sql


def array_literal(values: Iterable[float]) -> Sql:
    """Build a double array from one string literal, which Spark parses much faster than a list of literals."""
    return f"cast(split('{' '.join(map(repr, values))}', ' ') AS array<double>)"


def cumulative_sum(values: Sql, max_length: int) -> Sql:
    """Return the inclusive prefix sums of an array of up to ``max_length`` doubles.

    Spark has no built-in array scan, so this uses the Hillis-Steele algorithm (1986): pass n adds to
    each partial sum the one 2^n positions earlier, so 1,000 elements take ten passes.
    """
    strides = ", ".join(str(2**power) for power in range(max_length.bit_length()))
    scan_step = "transform(totals, (total, place) -> total + coalesce(get(totals, place - stride), 0))"
    return f"aggregate(array({strides}), {values}, (totals, stride) -> {scan_step})"
