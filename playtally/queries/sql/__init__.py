"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour obvious correctness over performance, and the tests compare the Spark
results against them. Each file defines one table and lists the files it depends on in its
``-- uses:`` line. Input tables must be registered as views under their own names.
"""

import re
from collections.abc import Iterable
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all tables with a SQL definition."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _parse_dependencies(statement: str) -> list[str]:
    return [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]


def resolve_dependencies(table_names: Iterable[str]) -> dict[str, str]:
    """Map ``table_names`` and their transitive dependencies to their SQL, in topological order."""
    resolved = {}
    for name in table_names:
        sql = _read_sql(name)
        resolved |= resolve_dependencies(_parse_dependencies(sql)) | {name: sql}
    return resolved


def inline_dependencies(statement: str) -> str:
    """Prepend all dependencies of ``statement`` as common table expressions."""
    dependencies = resolve_dependencies(_parse_dependencies(statement))
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def build_table_sql(name: str) -> str:
    """Build the full query for table ``name``, with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))
