"""Check that results stay correct when shuffle output and cached blocks are lost mid-query."""

from __future__ import annotations

import pytest

from tallylake import queries
from tallylake.queries.sql import load_sql
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("name", ["product_classes", "sales_upsert"])
def test_query_recovers_from_executor_loss(lossy_session, odd_folder, name):
    result = queries.by_name()[name](lossy_session, odd_folder)
    assert_same_rows(result, run_sql(odd_folder, load_sql(name)))
