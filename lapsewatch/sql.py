"""Reference SQL for validating query results with DuckDB.

Each ``sql/<name>.sql`` file in the library defines one table. Lines of the form ``-- uses: a, b``
declare its dependencies on other SQL files.
"""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def build_standalone_sql(name: str) -> str:
    """Build the named query with its dependencies as CTEs, so it needs only the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        query = SQL_FILES[table].read_text()
        for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(table, query)

    add_cte(name)
    cte_sql = ",\n".join(f"{table} AS (\n{query})" for table, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
