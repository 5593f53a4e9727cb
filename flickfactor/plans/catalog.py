"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flickfactor.plans import (
    baselines,
    collaborative,
    content,
    evaluation,
    hybrid,
    insights,
    live,
    loading,
    preparation,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    preparation,
    loading,
    content,
    collaborative,
    evaluation,
    hybrid,
    baselines,
    insights,
    live,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
