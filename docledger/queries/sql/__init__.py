"""Simple DuckDB SQL reference implementations of the exact queries, used to verify the Spark jobs.

Each file is a single SELECT over the tables in a data directory. A ``-- uses: a, b`` line declares
dependencies on other SQL files, which the query references as tables.
"""

import re
from importlib import resources


def build_statement(name: str) -> str:
    """Build the SQL for ``name``, with all its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                collect_ctes(dependency)
        ctes.setdefault(cte_name, sql)

    collect_ctes(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
