"""Every job and analysis, exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the tables described in ``dataset`` and is treated as read-only. A query that runs a job gives
it scratch tables in the shared folder and returns the output that the job wrote there.

Each module has a companion ``*_sql`` module with an independent DuckDB SQL reference implementation for the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "messages",
    "loads",
    "marts",
    "reports",
    "quality",
    "streams",
    "audits",
    "analytics",
    "models",
)


def get_queries_by_area(area: str) -> dict[str, Query]:
    """Return the queries in one of the ``AREAS``, keyed by name."""
    module = import_module(f"{__name__}.{area}")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_query(name: str) -> Query:
    """Look up a query by name."""
    queries = {
        query_name: query
        for area in AREAS
        for query_name, query in get_queries_by_area(area).items()
    }
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name]
