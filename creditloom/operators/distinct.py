"""Exact distinct counts per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from creditloom.functions.names import Sql, quote
from creditloom.operators.columns import derive_columns, summarize, to_long


def count_distinct(
    df: DataFrame, keys: Sequence[str], expressions: Mapping[str, Sql]
) -> DataFrame:
    """Count each expression's distinct non-null values per group in one pass, partitioning large groups by value.

    Nearby integers, such as the months of a loan, are shuffled as a bitmap packed into one 64-bit word.
    """
    values_df = df.selectExpr(
        *map(quote, keys),
        *(f"{sql} AS _value_{i}" for i, sql in enumerate(expressions.values())),
    )
    word_exprs, bit_exprs = {}, []
    for index, field in enumerate(values_df.schema[len(keys) :]):
        word = field.name
        bit = f"bigint({field.name} IS NOT NULL)"
        if isinstance(field.dataType, IntegralType):
            word = f"shiftright(bigint({field.name}), 6)"
            bit = f"shiftleft(1L, int({field.name} & 63))"
        word_exprs[f"_word_{index}"] = f"if(_which = {index}, {word}, NULL)"
        bit_exprs.append(bit)
    long_df = derive_columns(
        to_long(
            values_df, values_df.columns, dict(enumerate(bit_exprs)), "_which", "_bit"
        ),
        word_exprs,
    )
    bitmaps_df = summarize(
        long_df, [*keys, "_which", *word_exprs], {"_bits": "bit_or(_bit)"}
    )
    count_exprs = {
        name: f"coalesce(sum(if(_which = {i}, bit_count(_bits), 0)), 0)"
        for i, name in enumerate(expressions)
    }
    return summarize(bitmaps_df, keys, count_exprs)
