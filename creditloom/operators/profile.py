"""Column profiling and numeric type downcasting."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from creditloom.functions.batches import iter_non_null_by_column, pack_array
from creditloom.functions.names import quote
from creditloom.operators.columns import (
    derive_columns,
    summarize,
    to_long,
    union_by_name,
)
from creditloom.session import create_local_dataframe

_INTEGER_TYPES = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
}
_FLOAT_MAX = float(np.finfo(np.float32).max)


class ColumnRange(NamedTuple):
    """A numeric column's min and max, and the narrowest type whose bounds strictly contain them."""

    column: str
    low: float | None
    high: float | None
    narrow_type: str


def profile_column_ranges(df: DataFrame) -> list[ColumnRange]:
    """Compute the range of each integer and floating-point column in one pass. Empty or all-null columns keep their type."""
    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, IntegralType | DoubleType | FloatType)
    ]
    if not fields:
        return []
    integer_columns = [
        field.name for field in fields if isinstance(field.dataType, IntegralType)
    ]
    columns_by_type = {
        "bigint": integer_columns,
        "double": [field.name for field in fields if field.name not in integer_columns],
    }
    packed_df = df.selectExpr(
        *(
            f"{pack_array(map(quote, columns), data_type)} AS {data_type}"
            for data_type, columns in columns_by_type.items()
        )
    )
    batch_bounds_df = packed_df.mapInArrow(
        lambda batches: _compute_batch_min_max(batches, columns_by_type),
        "name string, bigint bigint, double double",
    )
    agg_exprs = {
        f"{func}_{data_type}": f"{func}({quote(data_type)})"
        for data_type in columns_by_type
        for func in ("min", "max")
    }
    bounds_rows = summarize(batch_bounds_df, ["name"], agg_exprs).collect()
    bounds_by_column = {
        name: values[:2] if name in integer_columns else values[2:]
        for name, *values in bounds_rows
    }
    field_bounds = (bounds_by_column.get(field.name, (None, None)) for field in fields)
    return [
        ColumnRange(
            field.name,
            low,
            high,
            (
                field.dataType.simpleString()
                if low is None
                else _narrowest_integer_type(low, high)
            ),
        )
        for field, (low, high) in zip(fields, field_bounds)
    ]


def narrow_types(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Downcast each numeric column to its narrowest type; return the result and a report of ranges and types.

    Casting double to float loses precision.
    """
    ranges = profile_column_ranges(df)
    cast_exprs = {
        column_range.column: f"cast({quote(column_range.column)} AS {column_range.narrow_type})"
        for column_range in ranges
    }
    report = [
        (column, _as_double(low), _as_double(high), narrow_type)
        for column, low, high, narrow_type in ranges
    ]
    schema = (
        "column_name string, min_value double, max_value double, narrow_type string"
    )
    return derive_columns(df, cast_exprs), create_local_dataframe(
        df.sparkSession, report, schema
    )


def profile_column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type and exact row, null and distinct counts for every column of every table.

    Columns of the same type are unpivoted and counted together, so each is read once and needs no cast to string.
    """
    column_metadata = []
    columns_by_type = defaultdict(lambda: defaultdict(dict))
    for table, df in tables.items():
        for name, data_type in df.dtypes:
            columns_by_type[data_type][table][len(column_metadata)] = quote(name)
            column_metadata.append((len(column_metadata), table, name, data_type))
    long_dfs = (
        union_by_name(
            to_long(tables[table], [], value_exprs, "_id", "_value")
            for table, value_exprs in columns_by_table.items()
        )
        for columns_by_table in columns_by_type.values()
    )
    counts_df = union_by_name(map(_value_counts, long_dfs))
    schema = "_id int, table_name string, column_name string, data_type string"
    return (
        create_local_dataframe(counts_df.sparkSession, column_metadata, schema)
        .join(counts_df, "_id", "left")
        .drop("_id")
        .fillna(0)
    )


def _compute_batch_min_max(
    batches: Iterable[pa.RecordBatch], names: Mapping[str, list[str]]
) -> Iterator[pa.RecordBatch]:
    """Yield each column's min and max per batch. As in Spark, NaN is greater than any other value."""
    schema = pa.schema(
        {"name": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
    )
    for batch in batches:
        records = [
            {"name": name, data_type: ufunc.reduce(values).item()}
            for data_type, columns in names.items()
            for name, (_, values) in zip(
                columns, iter_non_null_by_column(batch[data_type], len(columns))
            )
            if len(values)
            for ufunc in (np.fmin, np.maximum)
        ]
        yield pa.RecordBatch.from_pylist(records, schema)


def _value_counts(cells: DataFrame) -> DataFrame:
    count_exprs = {
        "row_count": "sum(_rows)",
        "null_count": "sum(if(_value IS NULL, _rows, 0))",
        "distinct_count": "count(_value)",
    }
    return summarize(
        summarize(cells, ["_id", "_value"], {"_rows": "count(1)"}), ["_id"], count_exprs
    )


def _as_double(value: float | None) -> float | None:
    return None if value is None else float(value)


def _narrowest_integer_type(low: float, high: float) -> str:
    if isinstance(low, float):
        return "float" if -_FLOAT_MAX < low and high < _FLOAT_MAX else "double"
    return next(
        (
            name
            for name, bounds in _INTEGER_TYPES.items()
            if bounds.min < low and high < bounds.max
        ),
        "bigint",
    )
