"""DuckDB reference queries that the tests compare plan results against.

`sql/<plan>.sql` reads the input tables through views of the same name. The macro `$name(rows)`
expands to the subquery in `sql/shared/<name>.sql`, applied to the relation `rows`.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_all(sql_dir: Path = SQL_DIR) -> dict[str, str]:
    """Load the statements in `sql_dir`, keyed by file stem, with shared subqueries expanded."""
    return {
        path.stem: _expand_subqueries(path.read_text("utf-8"))
        for path in sorted(sql_dir.glob("*.sql"))
    }


def _expand_subqueries(statement: str) -> str:
    def render_subquery(match: re.Match) -> str:
        template = (SQL_DIR / "shared" / f"{match[1]}.sql").read_text("utf-8")
        return f"(\n{_expand_subqueries(template.replace('$rows', match[2]))})"

    return re.sub(r"\$(\w+)\((\w+)\)", render_subquery, statement)
