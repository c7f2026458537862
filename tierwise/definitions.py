"""Load reference queries over the source tables, written in DuckDB SQL.

The files in the ``sql`` directories define each query's expected result and are not optimized for
scale. They serve as documentation and as test oracles for the Spark results; no job runs them.
A file declares its dependencies with a ``-- uses: first, second`` line.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Return standalone SQL statements keyed by file stem, with dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }
    statements = {}
    for name in sql_by_name:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in _resolve_dependencies(name, sql_by_name)
        )
        statements[name] = f"WITH {ctes}\nSELECT * FROM {name}"
    return statements


def _resolve_dependencies(name: str, sql_by_name: Mapping[str, str]) -> list[str]:
    deps = [
        dep
        for line in _USES_PATTERN.findall(sql_by_name[name])
        for dep in line.split(", ")
    ]
    return [
        *dict.fromkeys(
            cte for dep in deps for cte in _resolve_dependencies(dep, sql_by_name)
        ),
        name,
    ]
