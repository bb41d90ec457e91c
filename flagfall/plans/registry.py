"""Registry of named queries and their reference SQL.

Each query that can be expressed in plain SQL has a ``.sql`` file of the same name in its package. These files target
DuckDB and read views named after the snapshot's tables. They favour simplicity over scalability, which makes them
an independent check: the tests compare each query's result with that of its reference SQL.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans.analytics import queries as analytics
from flagfall.plans.audits import queries as audits
from flagfall.plans.ingestion import queries as ingestion
from flagfall.plans.learning import queries as learning
from flagfall.plans.star import queries as star
from flagfall.plans.streams import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

# Shared views available to SQL files, dependencies first: name -> (file in views/, optional $source substitution).
_VIEWS = {
    "published": ("published", None),
    "ingested": ("ingested", "published"),
    "current_files": ("current_files", None),
    "republished": ("ingested", "current_files"),
    "judged": ("judged", "bronze_trips"),
    "judged_ingested": ("judged", "ingested"),
    "judged_republished": ("judged", "republished"),
    "facts": ("facts", "judged"),
    "ingested_facts": ("facts", "judged_ingested"),
    "republished_facts": ("facts", "judged_republished"),
    "reloaded_facts": ("reloaded_facts", None),
    "reconciled": ("reconciled", None),
    "calendar": ("calendar", "bronze_trips"),
    "republished_calendar": ("calendar", "republished"),
    "boroughs": ("boroughs", None),
    "code_labels": ("code_labels", None),
    "code_usage": ("code_usage", None),
    "breaches": ("breaches", "judged"),
    "upkept": ("upkept", None),
    "judged_upkept": ("judged", "upkept WHERE stays"),
    "upkept_facts": ("facts", "judged_upkept"),
    "upkept_breaches": ("breaches", "judged_upkept"),
    "last_editions": ("last_editions", None),
    "ingested_editions": ("ingested", "last_editions"),
    "judged_editions": ("judged", "ingested_editions"),
    "file_columns": ("file_columns", None),
    "resolved_requests": ("resolved_requests", None),
    "requested_months": ("requested_months", None),
}


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (ingestion, star, audits, analytics, streams, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the reference SQL for ``query`` as a self-contained DuckDB statement, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        prepend_views(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def prepend_views(statement: str) -> str:
    """Prepend a CTE for each shared view that the statement references, directly or transitively."""
    ctes: list[str] = []
    for name, (file_stem, source) in reversed(_VIEWS.items()):
        if re.search(rf"(?:FROM|JOIN) {name}\b", "\n".join([statement, *ctes])):
            view_sql = (Path(__file__).parent / "views" / f"{file_stem}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{name} AS (\n{view_sql.replace('$source', source or '')})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )
