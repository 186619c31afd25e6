"""Test that streaming results match batch results despite out-of-order data and a batch replay."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallylake.queries.sql import load_sql
from tallylake.sources.schemas import (
    FEED,
    FEED_SCHEMA,
    SALES,
    SALES_FOREIGN_KEYS,
    SCHEMAS,
)
from tallylake.sources.tables import read_tables
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.feed import FeedQuality, LineFlags, SalesUpserts
from tallylake.streaming.job import StreamJob, stream_parquet
from tallylake.streaming.sales import CustomerSegments, DailySales
from tests.comparison import assert_same_rows, count_rows_written, run_sql
from tests.samples import arrow_table, make_df, make_line, make_message, collect_tuples


def die_before_commit(job: StreamJob, stream) -> None:
    """Process the next micro-batch, then fail before the commit so that Spark replays it."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise ConnectionError("made-up outage")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job.catch_up(stream)


@pytest.fixture
def deliver(spark, tmp_path):
    def run(job_factory: Callable[[], StreamJob], schema, rows: list[tuple]):
        stream = stream_parquet(spark, str(tmp_path), schema)
        runners = [StreamJob.catch_up, die_before_commit, StreamJob.catch_up]
        for index, runner in enumerate(runners):
            pq.write_table(
                arrow_table(schema, rows[index::3]), tmp_path / f"{index}.parquet"
            )
            runner(job_factory(), stream)
        return job_factory().read()

    return run


@pytest.fixture(scope="module")
def tables(spark, odd_folder):
    return read_tables(spark, odd_folder)


def test_upserts(deliver, warehouse, tables, odd_rows, odd_folder):
    SalesUpserts(warehouse).sales.load(tables[SALES])
    result_df = deliver(lambda: SalesUpserts(warehouse), FEED_SCHEMA, odd_rows[FEED])
    assert_same_rows(
        result_df, run_sql(odd_folder, load_sql("sales_upsert")).drop("change_type")
    )


def test_daily_sales(deliver, warehouse, odd_rows, odd_folder):
    result_df = deliver(lambda: DailySales(warehouse), SCHEMAS[SALES], odd_rows[SALES])
    lines_by_day = defaultdict(list)
    for clean_line in run_sql(odd_folder, load_sql("clean_sales_lines")).to_pylist():
        lines_by_day[clean_line["orderdatekey"]].append(clean_line)
    assert Counter(collect_tuples(result_df)) == Counter(
        (
            day,
            len(lines),
            sum(line["orderquantity"] or 0 for line in lines),
            sum(
                (line["orderquantity"] or 0) * (line["list_price"] or 0)
                for line in lines
            ),
            len({line["ordernumber"] for line in lines} - {None}),
            len({line["customerkey"] for line in lines} - {None}),
        )
        for day, lines in lines_by_day.items()
    )


def test_customer_segments(deliver, warehouse, tables, odd_rows, odd_folder):
    result_df = deliver(
        lambda: CustomerSegments(warehouse, tables), SCHEMAS[SALES], odd_rows[SALES]
    )
    metric_columns = [
        "customer_key",
        "total_orders",
        "lifetime_value",
        "last_purchase_date",
    ]
    expected_metrics = run_sql(odd_folder, load_sql("customer_metrics"))
    expected_segments = run_sql(odd_folder, load_sql("customer_segments"))
    assert_same_rows(
        result_df.select(metric_columns), expected_metrics.select(metric_columns)
    )
    assert_same_rows(
        result_df.select(expected_segments.column_names), expected_segments
    )


def test_late_duplicate_can_reset_lifetime_value_to_null(tiny_broadcasts, empty_folder):
    spark = tiny_broadcasts
    job = CustomerSegments(Warehouse.temporary(spark), read_tables(spark, empty_folder))
    other_lines = [make_line(customer=key) for key in range(2, 6)]
    batches = [
        [make_line(quantity=2, price=50), *other_lines],
        [make_line(quantity=1, price=None)],
        other_lines,
    ]
    for batch_id, rows in enumerate(batches):
        job.apply(make_df(spark, SCHEMAS[SALES], rows), batch_id)
    actual = sorted(
        collect_tuples(job.read(), "customer_key", "total_orders", "lifetime_value")
    )
    assert actual == [(1, 1, None), *((key, 1, 10) for key in range(2, 6))]


@pytest.mark.parametrize("history", [100, 10_000])
def test_single_line_batch_writes_one_entry_and_one_aggregate_row(
    spark, warehouse, tables, history
):
    history_df = make_df(
        spark, SCHEMAS[SALES], [make_line(customer=key) for key in range(history)]
    )
    batch_df = make_df(spark, SCHEMAS[SALES], [make_line("SO2", customer=7)])
    for job in DailySales(warehouse), CustomerSegments(warehouse, tables):
        job.apply(history_df, 0)
        assert count_rows_written(warehouse, partial(job.apply, batch_df, 1)) == 2


def test_line_flags(spark, deliver, warehouse):
    segment_rows = [(1, "Champions"), (2, "At Risk"), (None, "Champions")]
    segments_df = make_df(
        spark, "customer_key bigint, customer_segment string", segment_rows
    )
    messages = [
        make_message(1, 0, make_line(customer=1, price=5000)),
        make_message(2, 900, make_line(customer=1, price="4999.99", cost=4900)),
        make_message(3, 0, make_line(customer=2, price=5000, cost=None)),
        make_message(4, 5, make_line(customer=None, price=5000)),
        make_message(5, 0, make_line(customer=3, quantity=None)),
    ]
    deliveries = messages * 2 + messages[2:3] * 4
    result_df = deliver(
        lambda: LineFlags(warehouse, segments_df), FEED_SCHEMA, deliveries
    )
    columns = (
        "messageid",
        "profitability_status",
        "customer_segment",
        "high_value_transaction",
    )
    assert sorted(collect_tuples(result_df, *columns)) == [
        (1, "Highly Profitable", "Champions", True),
        (2, "Low Profit", "Champions", False),
        (3, "Unprofitable", "At Risk", False),
        (4, "Highly Profitable", None, False),
        (5, "Unprofitable", None, False),
    ]


def test_feed_quality(deliver, warehouse, tables, odd_rows):
    result_df = deliver(
        lambda: FeedQuality(warehouse, tables), FEED_SCHEMA, odd_rows[FEED]
    )
    valid_keys = {
        FEED_SCHEMA.names.index(fk.column): {
            None,
            *(row[0] for row in odd_rows[fk.parent]),
        }
        for fk in SALES_FOREIGN_KEYS
    }
    counts_by_day = defaultdict(list)
    for row, delivery_count in Counter(odd_rows[FEED]).items():
        is_orphan = any(row[column] not in keys for column, keys in valid_keys.items())
        is_negative = any((amount or 0) < 0 for amount in row[7:])
        counts_by_day[row[1].date()].append(
            (delivery_count, 1, None in row[2:6], is_orphan, is_negative)
        )
    expected = [(day, *map(sum, zip(*counts))) for day, counts in counts_by_day.items()]
    assert sorted(collect_tuples(result_df)) == sorted(expected)
