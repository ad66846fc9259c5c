"""Reference SQL statements for validating job outputs on small datasets with DuckDB.

Each statement lives in ``sql/<name>.sql`` next to the job's code and queries the landed tables.
A first line of ``-- uses: a, b`` declares dependencies on other statements, which can then be
queried as tables. The ``:white_space`` placeholder expands to all Unicode whitespace characters.
"""

import re
from functools import cache
from pathlib import Path

from jobsieve.functions.text import WHITE_SPACE


@cache
def _read_sql_files() -> dict[str, str]:
    white_space = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
    return {
        file.stem: file.read_text(encoding="utf-8").replace(":white_space", white_space)
        for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def steps(name: str) -> dict[str, str]:
    """Return the SQL for a statement and its transitive dependencies, in topological order."""
    query = _read_sql_files()[name]
    header = re.match(r"-- uses: (.*)", query)
    dependencies = header[1].split(", ") if header else []
    return {step: sql for dep in dependencies for step, sql in steps(dep).items()} | {
        name: query
    }


def load_statements() -> dict[str, str]:
    """Return each statement by name as a standalone query, with its dependencies as CTEs."""

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{step} AS MATERIALIZED (\n{sql})" for step, sql in steps(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in _read_sql_files()}
