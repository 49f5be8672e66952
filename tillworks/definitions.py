"""Reference SQL (DuckDB dialect) defining the jobs' expected output over the exported tables.

The queries favor clarity over scalability, and the tests validate each job against its query. Each
file is in an `sql` directory next to the code it describes. Dates match those in `year_review`.
"""

from functools import cache
from importlib.resources import files

PACKAGES = ("tillworks.operators", "tillworks.streaming", "tillworks.models")

# Common table expressions, such as `sales`, available to every query.
SHARED_CTES = "shared_terms"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(_load_statements().keys() - {SHARED_CTES})


def get_sql_definition(job_name: str) -> str:
    """Return a job's reference query, including the shared CTEs."""
    return with_shared_ctes(_load_statements()[job_name])


def with_shared_ctes(query: str) -> str:
    """Wrap `query` in a statement that defines the shared CTEs."""
    return f"{_load_statements()[SHARED_CTES]}SELECT * FROM (\n{query})"


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        for file in (files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }
