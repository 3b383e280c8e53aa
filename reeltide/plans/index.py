"""Registry for looking up plans and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from reeltide.plans import checks, digests, history, loads, models, reports, streams

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (reports, history, checks, loads, digests, models, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def sql_definition(plan_name: str) -> str | None:
    """Return the plan's reference DuckDB SQL, or None if only properties of its result can be specified.

    The queries are written for clarity rather than scale, and share no code with the plans.
    """
    sql_folder = resources.files(__package__) / "sql"
    query_file = sql_folder / f"{plan_name}.sql"
    if not query_file.is_file():
        return None
    shared_sql = (sql_folder / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{query_file.read_text(encoding='utf-8')})"
