"""Test that approximate results match exact results within their stated error bounds."""

from __future__ import annotations
from decimal import Decimal

import pytest

from tallylake.operators import sketches
from tallylake.queries import estimates
from tallylake.queries.sql import load_sql
from tests.comparison import run_sql
from tests.samples import make_df


@pytest.fixture(params=["given", "odd"])
def folder(request, data_dir, odd_folder) -> str:
    return odd_folder if request.param == "odd" else str(data_dir / "sf0.01")


def exact(folder: str, query_name: str, *columns: str) -> list[tuple]:
    table = run_sql(folder, load_sql(query_name))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def assert_percentiles(actual, groups: dict, percentiles: list[int]) -> None:
    assert len(actual) == len(groups) * len(percentiles)
    assert {row[:2] for row in actual} == {
        (group, percentile) for group in groups for percentile in percentiles
    }
    for group, percentile, count, estimate in actual:
        values = groups[group]
        assert count == len(values) and estimate in values
        assert (
            100 * sum(value < estimate for value in values)
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(value <= estimate for value in values)
            >= (percentile - 0.5) * count
        )


def assert_cutoffs(actual, revenues: list[Decimal]) -> None:
    assert [row.cut_pct for row in actual] == [80, 95]
    for cut_pct, count, total, cutoff in actual:
        assert (count, total) == (len(revenues), sum(revenues))
        assert (
            200 * sum(revenue for revenue in revenues if revenue > cutoff)
            <= (2 * cut_pct + 1) * total
        )
        assert (
            200 * sum(revenue for revenue in revenues if revenue >= cutoff)
            >= (2 * cut_pct - 1) * total
        )


def test_rfm_quintiles(spark, folder):
    customers = exact(folder, "customer_metrics", "customer_key", *sketches.RFM_METRICS)
    values_by_metric = {
        metric: [row[column] for row in customers if None not in (row[0], row[column])]
        for column, metric in enumerate(sketches.RFM_METRICS, start=1)
    }
    actual = estimates.approx_rfm_quintiles(spark, folder).collect()
    assert_percentiles(actual, values_by_metric, [20, 40, 60, 80])


def test_abc_cutoffs(spark, folder):
    revenues = [
        revenue for (revenue,) in exact(folder, "product_metrics", "total_revenue")
    ]
    actual = estimates.approx_abc_cutoffs(spark, folder).collect()
    assert_cutoffs(actual, [revenue for revenue in revenues if revenue and revenue > 0])


@pytest.mark.parametrize("step", ["0", "0.01"], ids=["all equal", "all in one bin"])
def test_abc_cutoffs_with_nearly_equal_revenues(spark, step):
    revenues = [10**18 + i * Decimal(step) for i in range(1000)]
    metrics_df = make_df(spark, "total_revenue decimal(38,2)", zip(revenues))
    assert_cutoffs(sketches.abc_cutoffs(metrics_df, (80, 95)).collect(), revenues)


def test_no_cutoffs_without_positive_revenue(spark):
    metrics_df = make_df(
        spark, "total_revenue decimal(38,2)", [(None,), (Decimal(0),), (Decimal(-1),)]
    )
    assert sketches.abc_cutoffs(metrics_df, (80, 95)).collect() == []
