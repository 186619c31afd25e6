"""Tests for merging change feeds into stored tables: rewrites, crash recovery and idempotency."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pytest

from tallylake.operators.versions import line_history
from tallylake.sources.schemas import DATES, FEED_SCHEMA, SALES, SCHEMAS
from tests.comparison import assert_same_rows
from tests.samples import make_df, make_line, make_message, collect_tuples, write_source

JANUARY = 20080101
FEBRUARY = 20080201
MARCH = 20080301
APRIL = 20080401


@pytest.fixture(params=["spark", "tiny_broadcasts"], ids=["small table", "large table"])
def session(request):
    return request.getfixturevalue(request.param)


def test_skew_handling_preserves_line_history(spark):
    rng = random.Random(3)
    keys = (
        [(None, None, None, None)] * 60
        + [("A",)] * 30
        + [(f"SO{n}",) for n in range(60)]
    )
    messages = [
        make_message(
            message_id,
            rng.randrange(9),
            make_line(*rng.choice(keys), quantity=quantity),
        )
        for message_id, quantity in enumerate(rng.choices([1, 1, 2, None], k=6000))
    ]
    existing_df = make_df(
        spark,
        SCHEMAS[SALES],
        [make_line("A"), make_line("SO1"), make_line("never resent")],
    )
    feed_df = make_df(spark, FEED_SCHEMA, messages + messages[::7])
    history_df = line_history(existing_df, feed_df, busy_deliveries=500)
    assert "SortMergeJoin" in history_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(history_df, line_history(existing_df, feed_df))
