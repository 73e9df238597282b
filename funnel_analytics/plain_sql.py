"""DuckDB reference implementations of the queries, stored in `sql/` next to the Spark code.

They are written for clarity rather than scale, and the tests compare the Spark jobs against them.
They assume the UTC time zone. A statement declares its dependencies in `-- uses: a, b` lines.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build the self-contained SQL for `name`, which reads views named after the input tables."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in _USES_DIRECTIVE_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)
