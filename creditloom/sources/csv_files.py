"""UTF-8 CSV with a header row: quotes are escaped by doubling, whitespace is preserved, and empty fields are null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from creditloom.functions.arithmetic import nan_to_null
from creditloom.functions.names import Sql, literal, quote
from creditloom.operators.columns import alias_expressions, require_unique_names
from creditloom.storage import join_path, list_names

_Floating = DoubleType | FloatType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark already parses "Infinity" and "NaN"; these options cover the representations in Python exports.
_NON_FINITE_OPTIONS = {"positiveInf": "inf", "negativeInf": "-inf", "nanValue": "nan"}
# Java's parser accepts "12f" and "0x1p3" as numbers, so numeric columns are read as strings and validated first.
# Tools without nullable integer types export integers as "12.0".
_WHOLE = r"\A *([-+]?[0-9]+)(?:\.0*)? *\z"
_FINITE = r"\A *[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)? *\z"
_NON_FINITE_PATTERN = r"(?i)\A *(?:[-+]?inf(?:inity)?|nan) *\z"
# Maximum number of digits guaranteed not to overflow a float.
_SAFE_DIGITS = 38


def find_csv(spark: SparkSession, folder: str, table: str) -> str:
    """Return the path of the ``<table>.csv`` file or folder, matching its name case-insensitively."""
    for name in list_names(spark, folder):
        if name.lower() == f"{table}.csv":
            return join_path(folder, name)
    raise FileNotFoundError(f"{table}.csv is missing from {folder}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Read CSV, matching columns to ``schema`` by name regardless of case or order. Column names are lowercased.

    A missing column raises immediately, and a value that is invalid for its type fails the job that reads
    it. Columns outside the schema are dropped unless ``keep_extra`` is set; their types, or all types
    if no schema is given, are inferred in an extra pass. Quoted line breaks make files non-splittable
    (one task per file), so a quick scan checks for them unless ``multiline`` is set explicitly.
    """
    multiline = _has_quoted_line_breaks(spark, path) if multiline is None else multiline
    options = {
        **_CSV_OPTIONS,
        **_NON_FINITE_OPTIONS,
        "multiLine": multiline,
        "mode": "FAILFAST",
    }
    header = [name.lower() for name in spark.read.options(**options).csv(path).columns]
    require_unique_names(header)

    types = {field.name.lower(): field.dataType for field in schema or []}
    if missing := [name for name in types if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    if (schema is None or keep_extra) and len(header) > len(types):
        for field in spark.read.options(**options, inferSchema=True).csv(path).schema:
            types.setdefault(field.name.lower(), field.dataType)

    passthrough_types = {
        name: kind
        for name, kind in types.items()
        if not isinstance(kind, IntegralType | _Floating)
    }
    read_schema = StructType(
        [
            StructField(name, passthrough_types.get(name, StringType()))
            for name in header
        ]
    )
    raw_df = (
        spark.read.options(**options, enforceSchema=False).schema(read_schema).csv(path)
    )
    exprs = {
        name: (
            quote(name)
            if name in passthrough_types
            else _strict_numeric_cast(name, kind)
        )
        for name, kind in types.items()
    }
    return raw_df.selectExpr(*alias_expressions(exprs))


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write CSV part files with headers to ``<folder>/<name>.csv``, overwriting any existing output."""
    path = join_path(folder, f"{name}.csv")
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    has_unbalanced_quotes = (
        """contains(value, '"') AND regexp_count(value, '"') % 2 = 1"""
    )
    return not spark.read.text(path).where(has_unbalanced_quotes).isEmpty()


def _strict_numeric_cast(name: str, kind: DataType) -> Sql:
    """Cast common numeric formats directly; other formats and failed casts fall back to slower regex validation."""
    text = quote(name)
    # Values that a cast accepts but the regexes reject are hexadecimal, or start or end with whitespace or a letter.
    # A decimal point slows down integer casts, and exponents or very long values may overflow.
    slow_path_chars = "." if isinstance(kind, IntegralType) else "xXeE"
    fast_path_conditions = [
        f"octet_length({text}) <= {_SAFE_DIGITS} AND {text} >= '-' AND {text} < ':'",
        f"contains('0123456789', substring({text}, -1))",
        *(f"NOT contains({text}, '{char}')" for char in slow_path_chars),
    ]
    direct_cast = f"if({' AND '.join(fast_path_conditions)}, try_cast({text} AS {kind.simpleString()}), NULL)"
    # The lambda keeps the regexes out of the generated code, which would otherwise be too large to JIT-compile.
    validated_cast = f"transform(array({text}), _text -> {_regex_validated_cast('_text', name, kind)})[0]"
    return f"if({text} IS NULL, NULL, coalesce({direct_cast}, {validated_cast}))"


def _regex_validated_cast(text: Sql, name: str, kind: DataType) -> Sql:
    type_name = kind.simpleString()
    error_expr = f"raise_error(concat({literal(f'{name} is not a valid {type_name}: ')}, {text}))"
    if isinstance(kind, IntegralType):
        cast_expr = (
            f"try_cast(regexp_extract({text}, {literal(_WHOLE)}) AS {type_name})"
        )
        return f"coalesce({cast_expr}, {error_expr})"
    cast_expr = f"try_cast({text} AS {type_name})"
    is_valid = f"{text} RLIKE {literal(_FINITE)} AND abs({cast_expr}) < double('inf') OR {text} RLIKE {literal(_NON_FINITE_PATTERN)}"
    return f"if({is_valid}, {nan_to_null(cast_expr)}, {error_expr})"
