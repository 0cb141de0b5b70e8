"""Reference queries in DuckDB SQL, used to cross-check job results.

Each job's query lives in its package's `sql` directory, reads the input tables by name and assumes
the default settings. A `{{name}}` placeholder expands to the query of that name, as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_job_statements() -> dict[str, str]:
    """Return the fully expanded SQL for each job that has a reference query, keyed by job name."""
    sql_files = {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}

    def expand_includes(name: str) -> str:
        sql = sql_files[name].read_text(encoding="utf-8")
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", sql
        )

    return {
        name: expand_includes(name)
        for name, path in sorted(sql_files.items())
        if path.parent.name == "sql"
    }
