"""Helpers for building safe Spark SQL identifiers and literals."""

import re
from collections.abc import Iterable

Sql = str


def quote(name: str) -> Sql:
    """Backtick-quote a column name, which may start with a digit or contain punctuation."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> Sql:
    """Format a value as a SQL literal. Strings with special characters are hex-encoded so they aren't interpreted."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"double('{value!r}')"
    if not isinstance(value, str):
        return str(value)
    if re.fullmatch(r"[A-Za-z0-9_ ]*", value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def sanitize_name(text: str) -> str:
    """Replace every character other than ASCII letters and digits with ``_`` and lowercase the result."""
    return re.sub(r"[^A-Za-z0-9]", "_", text).lower()


def make_unique_names(raw_names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Sanitize names, appending ``_2``, ``_3``, etc. to those that collide with an earlier name or ``taken``."""
    base_names = [sanitize_name(raw_name) for raw_name in raw_names]
    used = {name.lower() for name in taken}
    reserved = set(base_names)
    names = []
    for base_name in base_names:
        name, suffix = base_name, 1
        while name in used or (suffix > 1 and name in reserved):
            suffix += 1
            name = f"{base_name}_{suffix}"
        used.add(name)
        names.append(name)
    return names
