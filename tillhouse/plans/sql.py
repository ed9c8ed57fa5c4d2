"""Independent DuckDB SQL reference implementations that tests use to verify query results.

A query's SQL is in ``<function name>.sql`` next to its module. It selects from the raw tables and from
the shared views in ``tillhouse/sources``, each defined in a file named after the view.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from tillhouse import sources


def equivalent_sql(query: Callable) -> str | None:
    """Return self-contained reference SQL for ``query``, or None if it has no SQL file (estimates and models)."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_views(path.read_text(encoding="utf-8")) if path.exists() else None


def with_views(statement: str) -> str:
    """Prepend the shared views that ``statement`` depends on as CTEs."""
    views = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(sources.__file__).parent.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_referenced_views(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in views and name not in ctes:
                add_referenced_views(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    add_referenced_views(statement)
    definitions = ",\n".join(ctes.values())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)" if ctes else statement
