"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from marketlake import jobs
from marketlake.operators.sql import names, reference_sql
from tests.support import assert_same_rows, duckdb_connection

SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_dir):
    root = f"{data_dir}/sf0.01" if request.param == "sf0.01" else \
        f"{data_dir.rstrip('/')}/odd"
    return root, duckdb_connection(root)


@pytest.mark.parametrize("name", names())
def test_query_matches_reference_sql(spark, scale, name):
    root, con = scale
    assert_same_rows(getattr(jobs, name)(spark, root), con, reference_sql(name), name)
