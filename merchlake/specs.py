"""Reference implementations of the jobs in plain SQL.

Each area's ``sql`` folder contains one DuckDB query per job, which reads the lake tables as views and uses the
job's default parameters. The queries favor simplicity over scalability, and the tests compare job results
against them. A ``-- uses: a, b`` line includes other queries as CTEs of the same name.
"""

import re
from pathlib import Path

SPEC_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
}


def build_spec_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    sql = SPEC_FILES[name].read_text(encoding="utf-8").strip()
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{build_spec_sql(dep)}\n)"
        for dep in uses_match.group(1).split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
