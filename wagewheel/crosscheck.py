"""Reference SQL for cross-checking query results against a second engine.

The statements are stored in a `sql` directory next to the code they verify. They use the
DuckDB dialect, expect a view for each table, and prioritise readability over scalability.

A `-- uses name` directive includes another statement as a CTE with that name. With
`-- uses name as table`, the CTE shadows that table from that point on.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses (\w+)(?: as (\w+))?$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively inlining its dependencies as CTEs."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for dependency, alias in reversed(_USES_DIRECTIVE.findall(sql)):
        sql = f"WITH {alias or dependency} AS (\n{load_statement(dependency)}\n)\nSELECT * FROM (\n{sql}\n)"
    return sql
