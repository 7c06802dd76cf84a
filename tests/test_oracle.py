"""Every query with result SQL equals DuckDB's result on the stored tables."""

import os

import pytest

from apptally.plans import catalog
from tests.compare import diff
from tests.conftest import TABLES

WITH_SQL = [n for n in catalog.names() if catalog.result_sql(n) is not None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_result_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    n_spark, n_duck, only_spark, only_duck = diff(
        catalog.run(spark, name, base), catalog.result_sql(name), base, TABLES)
    assert not only_spark and not only_duck, (only_spark, only_duck)
    assert n_spark == n_duck
