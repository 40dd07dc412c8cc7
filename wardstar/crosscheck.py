"""Reference SQL for cross-checking query results in DuckDB.

Each file in a package's `sql` folder defines a relation of the same name, built from the four
landed tables and other such relations. Spark never runs these statements.
"""

import re
from importlib.resources import files

_PACKAGES = ("model", "quality", "reports", "studies", "plans", "streaming")


def load_sql_statements(*extra_packages: str) -> dict[str, str]:
    """Return a self-contained SQL statement per relation, with its dependencies as CTEs."""
    sql_by_name = {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in (*(f"wardstar.{name}" for name in _PACKAGES), *extra_packages)
        for path in (files(package) / "sql").iterdir()
    }

    def resolve_dependencies(name: str) -> list[str]:
        sources = re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[name])
        deps = [
            dep
            for source in sources
            if source in sql_by_name
            for dep in resolve_dependencies(source)
        ]
        return list(dict.fromkeys([*deps, name]))

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{relation} AS (\n{sql_by_name[relation]})"
            for relation in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
