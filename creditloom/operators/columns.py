"""Helpers to add, select and rename columns, and to split, union and unpivot DataFrames."""

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from creditloom.functions.conditions import sentinel_to_null
from creditloom.functions.names import Sql, literal, quote


def derive_columns(df: DataFrame, expressions: Mapping[str, Sql]) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def alias_expressions(expressions: Mapping[str, Sql]) -> list[Sql]:
    """Convert a name-to-expression mapping into aliased expressions for ``selectExpr``."""
    return [f"{sql} AS {quote(name)}" for name, sql in expressions.items()]


def summarize(
    df: DataFrame, keys: Iterable[str], aggregates: Mapping[str, Sql]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return df.groupBy(*map(quote, keys)).agg(
        *map(F.expr, alias_expressions(aggregates))
    )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(quote, names))


def sentinels_to_null(df: DataFrame, sentinels: Mapping[str, str | float]) -> DataFrame:
    """Replace each named column's sentinel value with null."""
    return derive_columns(
        df,
        {
            name: sentinel_to_null(quote(name), value)
            for name, value in sentinels.items()
        },
    )


def find_columns(
    df: DataFrame,
    containing: str = "",
    of_type: type[DataType] = DataType,
    exclude: Iterable[str] = (),
) -> list[str]:
    """List the columns whose name includes ``containing`` and whose data type is an instance of ``of_type``."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if containing in field.name
        and isinstance(field.dataType, of_type)
        and field.name not in excluded
    ]


def prefix_columns(df: DataFrame, prefix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Prepend ``prefix`` to every column name except those in ``keep``."""
    excluded = set(keep)
    return df.toDF(
        *[name if name in excluded else prefix + name for name in df.columns]
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` unless ``df`` has all the named columns."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"unknown columns: {', '.join(missing)}")


def require_unique_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, compared case-insensitively as in Spark."""
    duplicates = sorted(
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    )
    if duplicates:
        raise ValueError(f"repeated column names: {', '.join(duplicates)}")


def split_by_label(df: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into labelled rows and unlabelled rows to be scored."""
    return df.where(f"{quote(label_col)} IS NOT NULL"), df.where(
        f"{quote(label_col)} IS NULL"
    )


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def to_long(
    df: DataFrame,
    keep: Iterable[str],
    values: Mapping[str | int, Sql],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot each row into one row per entry of ``values``, with its key in ``name_col`` and value in ``value_col``."""
    stack_args = ", ".join(f"{literal(label)}, {sql}" for label, sql in values.items())
    return df.selectExpr(
        *map(quote, keep),
        f"stack({len(values)}, {stack_args}) AS ({quote(name_col)}, {quote(value_col)})",
    )
