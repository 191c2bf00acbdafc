"""Reference implementations of some corpus queries in plain DuckDB SQL, used by the tests."""

from importlib.resources import files


def load_query(name: str) -> str:
    """Return the SQL for the named query. It reads the tables of a data directory as views."""
    return (files(__name__) / f"{name}.sql").read_text("utf-8")
