"""Compare every query that has a SQL equivalent against DuckDB, using tables that include edge-case rows."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from cabstand import queries
from tests.comparison import assert_matches_sql


def queries_with_sql():
    for area in queries.AREAS:
        module_name = f"cabstand.queries.{area}_sql"
        statements = vars(import_module(module_name)) if find_spec(module_name) else {}
        for name, query in queries.get_queries_by_area(area).items():
            if name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_sql(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
