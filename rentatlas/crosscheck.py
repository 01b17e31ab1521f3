"""DuckDB reference queries for validating the library's results in tests and spot checks.

Each package stores its queries in ``sql/<name>.sql``. They reference the landing tables by name, and an
optional first line ``-- needs: a, b`` declares dependencies on other queries, which are read as tables.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- needs:"


def build_duckdb_sql(name: str) -> str:
    """Build a single SQL statement from the named query and all its dependencies."""
    return with_ctes(f"SELECT * FROM {name}", name)


def with_ctes(query: str, *names: str) -> str:
    """Prepend the named queries and their transitive dependencies to ``query`` as common table expressions."""
    ctes: dict[str, str] = {}
    for name in names:
        _collect_ctes(name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
        + f"\n{query}"
    )


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    body = path.read_text(encoding="utf-8")
    if body.startswith(_DEPENDENCY_PREFIX):
        header, body = body.split("\n", 1)
        for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
            _collect_ctes(dependency.strip(), ctes)
    ctes[name] = body
