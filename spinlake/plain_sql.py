"""Reference implementations of the queries in DuckDB SQL.

The statements live in each package's `sql` directory and favour clear correctness over speed.
They read the input tables as views, and the tests compare the Spark jobs' output against them.
"""

from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Load a package's SQL statement with the shared relations prepended."""
    return with_shared_relations(_read_sql_file(package, name))


def with_shared_relations(statement: str) -> str:
    """Prepend the shared relations, such as `plays` and `songs`, to a SQL statement."""
    return (
        f"{_read_sql_file('sources', 'shared_relations')}SELECT * FROM (\n{statement})"
    )


def _read_sql_file(package: str, name: str) -> str:
    return (files(f"spinlake.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
