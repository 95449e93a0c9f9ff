"""Reference SQL queries that document and validate each job's output.

Each query is named after its job and stored in the `sql` folder of the job's package. Queries
target DuckDB, are not tuned for scale, and may use the input tables and the CTEs in `facts.sql`.
"""

from collections.abc import Callable
from importlib.resources import files


def get_reference_sql(job: Callable) -> str | None:
    """Return the SQL equivalent of `job` with its default arguments, or None if there is none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_ctes(query: str) -> str:
    """Wrap `query` in a statement that defines the shared CTEs from `facts.sql`."""
    ctes = (files(__package__) / "facts.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"
