"""Unoptimized reference implementations of the jobs in plain DuckDB SQL.

Each query is a file named after its job, in the ``sql`` folder next to that job. The queries share
no code with the jobs, so they can validate a deployment on a small extract of the input tables.
Shared views are in ``plans/sql/views``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _find_files(pattern: str) -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob(pattern))}


def _find_job_sql_files() -> dict[str, Path]:
    return _find_files("plans/sql/*.sql") | _find_files("streaming/sql/*.sql")


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return list(_find_job_sql_files())


def load_job_sql(job_name: str) -> str:
    """Load a job's reference SQL as one self-contained query over the input tables."""
    return prepend_view_definitions(_find_job_sql_files()[job_name].read_text("utf-8"))


def prepend_view_definitions(query: str) -> str:
    """Prepend the views that a query depends on as CTEs."""
    view_files = _find_files("plans/sql/views/*.sql")
    ctes = {}

    def collect_ctes(sql):
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in view_files and name not in ctes:
                definition = view_files[name].read_text("utf-8")
                collect_ctes(definition)
                ctes[name] = f"{name} AS (\n{definition})"

    collect_ctes(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )
