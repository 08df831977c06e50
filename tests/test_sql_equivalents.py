"""Check that each query with reference DuckDB SQL returns the same columns and rows on deliberately dirty data."""

from importlib import import_module, util

import pytest

from riskframe.cli import available_queries
from tests.support import assert_same_rows, connect


def _get_reference_sql(query) -> str | None:
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper(), None)
        if util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = {
    name: query
    for name, query in available_queries().items()
    if _get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, rough_dir, name):
    actual = QUERIES_WITH_SQL[name](spark, rough_dir).toArrow()
    expected = (
        connect(rough_dir)
        .sql(_get_reference_sql(QUERIES_WITH_SQL[name]))
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
