"""Every job that has reference SQL gives the same rows as DuckDB on the same tables."""

import pytest
from compare import assert_same_rows

from shoplens.catalog import JOBS, ORDERED, REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd", "empty"])
def test_matches_reference(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    df = JOBS[name](spark, tables_dir)
    assert_same_rows(df, tables_dir, REFERENCE_SQL[name], ordered=name in ORDERED)
