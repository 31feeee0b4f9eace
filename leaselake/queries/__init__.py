"""Predefined queries, each taking a SparkSession and the directory containing the input tables.

Queries that write tables use a new directory under `spark.checkpoint.dir`; to choose the output
path, call the underlying job in `plans` or `streaming` directly. Queries expressible in plain SQL
have a DuckDB reference query of the same name in the `sql` directory, which tests compare against.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"


def load_query_sql(name: str) -> str:
    """Load a query's reference SQL, expanding each `{{name}}` placeholder into that subquery."""
    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{load_query_sql(match[1])})", statement
    )


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )
