"""Order-preserving encodings that pack a composite sort key into a single number.

``max`` or ``max_by`` over a struct forces Spark to sort its entire input. A numeric key gives the
same result with a hash aggregate.
"""

import sys

from creditloom.functions.names import Sql

_INT_SPAN = 2**32
_INT_SHIFT = 2**31
_BIGINT_SPAN = 2**64

BELOW_INT_MIN = -(2**31) - 1
ABOVE_INT_MAX = 2**31


def pack_int_pair(first: Sql, second: Sql) -> Sql:
    """Pack two 32-bit integers into a bigint that preserves their sort order. Return null if either is null."""
    return f"(bigint({first}) * {_INT_SPAN} + (bigint({second}) + {_INT_SHIFT}))"


def unpack_second_int(pair: Sql) -> Sql:
    """Extract the second integer from a :func:`pack_int_pair` value."""
    return f"int(pmod({pair}, {_INT_SPAN}) - {_INT_SHIFT})"


def pack_rank_and_id(rank: Sql, identifier: Sql) -> Sql:
    """Pack an integer of up to ten digits and a 64-bit ID into a decimal that preserves their sort order."""
    return f"(cast({rank} AS decimal(10, 0)) * {_BIGINT_SPAN} + ({identifier}))"


def double_to_sortable_long(value: Sql) -> Sql:
    """Encode a double as an order-preserving bigint (exponent, then 52-bit mantissa), with nulls sorting first."""
    magnitude = f"least(abs({value}), {sys.float_info.max}D)"
    # log2 is inexact near a power of two, so use it only to find the nearest exponent.
    rounded_log2 = f"rint(log2(greatest({magnitude}, {sys.float_info.min}D)))"
    exponent = (
        f"greatest({rounded_log2} - int(power(2, {rounded_log2}) > {magnitude}), -1022)"
    )
    bits = f"shiftleft(bigint({exponent}) + 1022, 52) + bigint({magnitude} / power(2, {exponent}) * {2**52})"
    return f"coalesce(bigint(signum({value})) * ({bits}), {1 - 2**63}L)"
