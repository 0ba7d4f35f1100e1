"""SQL specifications of named query results, runnable in DuckDB against views named after the tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

QUERIES_DIR = Path(__file__).parent
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_specifications(*extra_dirs: Path) -> dict[str, str]:
    """Return standalone SQL for each `.sql` file, keyed by name, with its `-- uses:` dependencies inlined as CTEs."""
    sql_dirs = (QUERIES_DIR, *extra_dirs)
    sql_by_name = {
        path.stem: path.read_text()
        for sql_dir in sql_dirs
        for path in sorted(sql_dir.rglob("*.sql"))
    }
    return {name: _build_standalone_sql(name, sql_by_name) for name in sql_by_name}


def _build_standalone_sql(name: str, sql_by_name: Mapping[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in USES_PATTERN.findall(sql_by_name[cte_name]):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql_by_name[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
