"""DuckDB SQL reference queries, which tests use as an independent specification of each job's output.

A job's query is in ``sql/<job>.sql`` next to its module. It reads the input tables by name and may reference
the relations in ``plans/sql/shared``, which are prepended as common table expressions (CTEs).
"""

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql" / "shared"

# Cell parsing is the same for both sources, so these CTEs are written once as templates and expanded for each.
_SOURCE_PREFIX_PATTERN = re.compile(r"\bsource(?=_(texts|values|roster|careers)\b)")


def equivalent_sql(job: Callable) -> str | None:
    """Return a self-contained query that reproduces the job's output, or None if there is no exact SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    return (
        prepend_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on, directly or transitively."""
    shared_ctes = {
        _SOURCE_PREFIX_PATTERN.sub(source, path.stem): _SOURCE_PREFIX_PATTERN.sub(
            source, path.read_text(encoding="utf-8")
        )
        for path in _SHARED_SQL_DIR.glob("*.sql")
        for source in ("extract", "response")
    }

    def find_referenced_ctes(sql: str) -> list[str]:
        return sorted(
            shared_ctes.keys() & set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql))
        )

    dependencies = {}
    pending = find_referenced_ctes(query)
    while pending:
        name = pending.pop()
        dependencies[name] = find_referenced_ctes(shared_ctes[name])
        pending += dependencies[name]
    if not dependencies:
        return query
    definitions = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"
