"""Reference queries in plain DuckDB SQL, which the tests use to verify each job's output.

A job's query is stored in `sql/<job name>.sql` next to its module and reads a data folder's tables by name.
It may start with a directive such as `-- with: extract, load`, which includes the shared CTEs from
`orderloom/sql/extract.sql` and `orderloom/sql/load.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent / "sql"
WITH_DIRECTIVE = "-- with: "


def build_job_sql(job: Callable) -> str | None:
    """Return the job's query with its shared CTEs, or None if it has no SQL file (its result can't be expressed in SQL)."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not sql_path.exists():
        return None
    sql = sql_path.read_text(encoding="utf-8")
    if not sql.startswith(WITH_DIRECTIVE):
        return sql
    includes, _, query = sql.removeprefix(WITH_DIRECTIVE).partition("\n")
    shared_ctes = ",\n".join(
        (SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").rstrip()
        for name in includes.split(", ")
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{query})"
