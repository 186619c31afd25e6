"""Check that results are unchanged when shuffle output is lost while an operator is running."""

from __future__ import annotations

import pytest

from tallylake.llm import queries
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("query", [queries.source_mix, queries.repeat_dedup])
def test_query_recovers_from_executor_loss(spark, lossy_session, corpus, query):
    actual = query(lossy_session, corpus).toArrow()
    assert_same_rows(actual, query(spark, corpus))
