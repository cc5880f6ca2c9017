"""Query discovery: each function named ``<name>_query`` is a job to run on an archive directory."""

import inspect
import pkgutil
import sys
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from stumpline import models, plans, streaming

Query = Callable[..., DataFrame]

_SUFFIX = "_query"


def get_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and an archive directory."""
    queries = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if name.endswith(_SUFFIX):
                    queries[name.removesuffix(_SUFFIX)] = function
    return dict(sorted(queries.items()))


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the archive tables, or None if it has none."""
    sql_dir = resources.files(sys.modules[query.__module__].__package__) / "sql"
    sql_file = sql_dir / f"{query.__name__.removesuffix(_SUFFIX)}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
