"""Every query with reference SQL returns the same rows as DuckDB on that SQL."""

from __future__ import annotations

import pytest

from aspectlens.plans import catalog
from aspectlens.plans.sql import available, reference_sql
from tests.conftest import assert_same_rows, data_dir, rows_of_spark, rows_of_sql

WITH_SQL = [name for name in available() if name in catalog.QUERIES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = catalog.QUERIES[name](spark, path)
    actual = rows_of_spark(df)
    expected = rows_of_sql(path, reference_sql(name))
    assert_same_rows(actual, expected)
