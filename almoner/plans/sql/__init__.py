"""Reference implementations of the jobs in plain DuckDB SQL, for tests to compare against.

Each file is named after the result it computes. It reads the tables of a data directory and the
results of any dependencies declared in a ``-- uses: name, name`` line.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = (
    files("almoner") / "plans" / "sql",
    files("almoner") / "streaming" / "sql",
)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_sources() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by result name."""
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in _SQL_FOLDERS
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build a self-contained query for a result, with its transitive dependencies as CTEs."""
    sources, ctes = load_sql_sources(), {}

    def add_cte(cte_name: str) -> None:
        for dependencies in _USES_PATTERN.findall(sources[cte_name]):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sources[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
