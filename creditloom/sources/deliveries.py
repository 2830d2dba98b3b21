"""Validate raw CSV text line by line, so that a malformed line never fails a load.

The input is a table of ``line_id``, ``file_name``, ``line_no`` and ``line_text``; line 1 of each
file is its header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from creditloom.functions.csv_text import (
    DECIMAL_PATTERN,
    full_match,
    split_fields,
    try_cast_field,
)
from creditloom.functions.names import quote
from creditloom.operators.columns import derive_columns, alias_expressions, summarize

OK = "ok"
LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")

# Integers of up to 18 digits always fit in a bigint.
_SAFE_INTEGER_PATTERN = r"-?[0-9]{1,18}"
_VALUE_KINDS = ("empty", "integer", "decimal", "text")


def validate_lines(
    lines_df: DataFrame, schema: StructType, required: Sequence[str]
) -> DataFrame:
    """Add a ``verdict`` to every non-empty data line, plus typed columns that are null unless it is 'ok'.

    An invalid line gets the first check it fails: 'bad_shape' (malformed quoting or the wrong number
    of fields), 'bad_number' or 'missing_id' (a ``required`` column is empty).
    """
    parsed_df = _parse_fields(lines_df.where("line_text != ''"), len(schema))
    field_exprs = {
        field.name: f"_fields[{index}]" for index, field in enumerate(schema)
    }
    typed_df = derive_columns(
        parsed_df,
        {
            f.name: try_cast_field(field_exprs[f.name], f.dataType.simpleString())
            for f in schema
        },
    )

    numeric_columns = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    bad_number = (
        " OR ".join(
            f"({field_exprs[name]} != '' AND {quote(name)} IS NULL)"
            for name in numeric_columns
        )
        or "false"
    )
    missing_id = " OR ".join(f"{quote(name)} IS NULL" for name in required) or "false"
    verdict_expr = (
        f"CASE WHEN _fields IS NULL THEN 'bad_shape' WHEN {bad_number} THEN 'bad_number' "
        f"WHEN {missing_id} THEN 'missing_id' ELSE '{OK}' END"
    )
    value_exprs = {
        name: f"if(verdict = '{OK}', {quote(name)}, NULL)" for name in schema.names
    }
    # explode() blocks predicate pushdown: a filter on the verdict would otherwise repeat all the parsing.
    validated_df = typed_df.selectExpr(
        "*", f"explode(array({verdict_expr})) AS verdict"
    )
    return validated_df.selectExpr(
        *LINE_COLUMNS, "verdict", *alias_expressions(value_exprs)
    )


def infer_field_types(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Count each field's values by kind and infer its data type, using all lines with ``num_fields`` fields."""
    values_df = _parse_fields(lines_df, num_fields).selectExpr(
        "posexplode_outer(_fields) AS (id, text)"
    )
    kind_expr = (
        f"CASE WHEN text = '' THEN 'empty' WHEN {full_match('text', _SAFE_INTEGER_PATTERN)} THEN 'integer' "
        f"WHEN {full_match('text', DECIMAL_PATTERN)} THEN 'decimal' ELSE 'text' END"
    )
    kind_counts_df = summarize(
        derive_columns(values_df, {"kind": kind_expr}),
        ["id", "kind"],
        {"seen": "count(1)"},
    )
    all_fields_df = lines_df.sparkSession.range(num_fields, numPartitions=1).join(
        kind_counts_df, "id", "left"
    )
    count_exprs = {
        f"{name}_count": f"sum(if(kind = '{name}', seen, 0))" for name in _VALUE_KINDS
    }
    inferred_type_expr = (
        "CASE WHEN text_count > 0 THEN 'string' WHEN integer_count > 0 AND decimal_count = 0 THEN 'bigint' "
        "ELSE 'double' END"
    )
    return summarize(all_fields_df, ["id"], count_exprs).selectExpr(
        "int(id + 1) AS field_no",
        f"{inferred_type_expr} AS inferred_type",
        *count_exprs,
    )


def _parse_fields(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Drop the headers and add ``_fields``, which is null unless the line has ``num_fields`` well-formed fields."""
    split_df = derive_columns(
        lines_df.where("line_no > 1"), {"_fields": split_fields("line_text")}
    )
    return derive_columns(
        split_df, {"_fields": f"if(size(_fields) = {num_fields}, _fields, NULL)"}
    )
