"""Strict CSV line parsing for inputs that require per-line validation.

Spark's CSV reader repairs stray quotes and trims numbers, so it cannot identify malformed lines.
All patterns use possessive quantifiers, so they run in linear time and constant stack space on lines of any length.
"""

from creditloom.functions.names import Sql

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"


def full_match(text: Sql, pattern: str) -> Sql:
    """Test whether the entire string matches a regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def split_fields(line: Sql) -> Sql:
    """Split a line into fields and unquote them. Return null unless every field is fully quoted or has no quotes."""
    well_formed = full_match(line, f"(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+")
    raw_fields = f"regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),', 1)"
    unquoted = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1) """
        f"WHEN {well_formed} THEN transform({raw_fields}, field -> {unquoted}) END"
    )


def try_cast_field(field: Sql, data_type: str) -> Sql:
    """Cast a field to 'string', 'int', 'bigint' or 'double', returning null if empty, malformed or out of range."""
    if data_type == "string":
        return f"nullif({field}, '')"
    number = f"try_cast({field} AS {data_type})"
    if data_type == "double":
        return f"if({full_match(field, DECIMAL_PATTERN)} AND abs({number}) < double('inf'), {number}, NULL)"
    if data_type in ("int", "bigint"):
        return f"if({full_match(field, INTEGER_PATTERN)}, {number}, NULL)"
    raise ValueError(f"unsupported CSV column type {data_type!r}")
