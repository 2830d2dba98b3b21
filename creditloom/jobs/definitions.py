"""Reference SQL queries used to independently validate the results of the Spark jobs.

The files in ``sql/`` use the DuckDB dialect and reference the input tables by name.
A ``$name`` placeholder expands to the query in ``name.sql``.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def load_query(name: str) -> str:
    """Load the query in ``sql/<name>.sql`` and expand its placeholders."""
    return expand_query((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_query(query: str) -> str:
    """Recursively inline each ``$name`` placeholder as a subquery."""
    template = Template(query)
    return template.substitute(
        {name: f"(\n{load_query(name)})" for name in template.get_identifiers()}
    )


def has_query(name: str) -> bool:
    """Return whether a reference query exists for ``name``."""
    return (_SQL_DIR / f"{name}.sql").is_file()
