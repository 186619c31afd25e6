"""Test that the models beat a naive baseline on holdout months without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tallylake.models import anomalies, churn, forecast, recommendations
from tallylake.queries import predictions
from tallylake.queries.sql import load_sql
from tests.comparison import run_sql
from tests.samples import make_df, collect_tuples

CUTOFF = date(2008, 6, 30)
END = date(2008, 12, 31)
PURCHASE_COLUMNS = ["customer_key", "product_key", "order_date"]
MARKET_LINES_SCHEMA = "country string, product_category string, order_date date, total_sales decimal(38,2)"


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def purchases(lines, start_date: date, end_date: date) -> dict[int, set[int]]:
    products_by_customer = defaultdict(set)
    for customer, item, day in zip(
        *(lines[column].to_pylist() for column in PURCHASE_COLUMNS)
    ):
        if None not in (customer, item, day) and start_date <= day <= end_date:
            products_by_customer[customer].add(item)
    return products_by_customer


def test_clusters_converge_with_lower_inertia_than_segments(spark, folder):
    metrics = run_sql(folder, load_sql("customer_metrics")).to_pandas()
    metrics = metrics.dropna(subset=["customer_key", "last_purchase_date"])
    clusters = predictions.customer_clusters(spark, folder).toPandas().merge(metrics)
    assert len(clusters) == len(metrics) and set(clusters.cluster_id) == set(range(9))
    spend = clusters.lifetime_value.astype(float).fillna(0).clip(lower=0)
    features = pd.concat(
        [
            clusters.days_since_last_purchase,
            np.log1p(clusters.total_orders),
            np.log1p(spend),
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std()

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(clusters.cluster_id).mean().to_numpy()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroid == clusters.cluster_id).mean() >= 0.95
    assert compute_inertia(clusters.cluster_id) <= 0.7 * compute_inertia(
        clusters.customer_segment
    )


def test_churn_risk_without_training_data(spark):
    lines_df = make_df(
        spark,
        "customer_key bigint, order_date date",
        [(1, CUTOFF), (2, END), (3, None)],
    )
    assert collect_tuples(churn.churn_risk(lines_df, CUTOFF)) == [(1, 0, True, 0.5)]


def test_forecast_beats_prior_year_baseline(spark, data_dir):
    forecasts = predictions.category_revenue_forecast(
        spark, str(data_dir / "sf0.1")
    ).collect()
    forecast_error = sum(
        abs(row.forecast_revenue - float(row.actual_revenue)) for row in forecasts
    )
    assert forecast_error < sum(
        abs(row.last_year_revenue - row.actual_revenue) for row in forecasts
    )


def test_forecast_extrapolates_linear_trend_and_includes_sparse_categories(spark):
    trend_rows = [
        ("rising", date(2005 + month // 12, month % 12 + 1, 15), Decimal(10))
        for month in range(48)
        for _ in range(month + 1)
    ]
    sparse_rows = [
        (None, date(2001, 1, 1), Decimal(5)),
        ("new", CUTOFF, None),
        ("later", END, None),
    ]
    schema = "product_category string, order_date date, total_sales decimal(38,2)"
    forecast_df = forecast.category_revenue_forecast(
        make_df(spark, schema, trend_rows + sparse_rows), CUTOFF
    )
    expected = {}
    for month in range(7, 13):
        revenue = 10 * (36 + month)
        expected["rising", date(2008, month, 1)] = (
            revenue,
            revenue - 120,
            pytest.approx(revenue),
        )
        expected[None, date(2008, month, 1)] = expected["new", date(2008, month, 1)] = (
            0,
            0,
            0,
        )
    assert {row[:2]: row[2:] for row in collect_tuples(forecast_df)} == expected


def test_forecast_uses_oldest_training_month(spark):
    constant_rows = [
        ("Aisle", date(1998 + n // 12, n % 12 + 1, 1), Decimal(10))
        for n in range(6, 126)
    ]
    schema = "product_category string, order_date date, total_sales decimal(38,2)"
    baseline, with_initial_spike = (
        forecast.category_revenue_forecast(
            make_df(spark, schema, rows), CUTOFF, 1
        ).first()
        for rows in (constant_rows, constant_rows + constant_rows[:1] * 5)
    )
    assert (
        baseline.forecast_revenue == pytest.approx(10)
        and with_initial_spike.forecast_revenue > 11
    )


def test_recommends_high_confidence_neighbour_regardless_of_rank(spark):
    """Customer -1 bought all but the rarest of product 0's eight neighbours; 99 is more popular."""
    neighbours = [item for item in range(1, 9) for _ in range(20 - item)]
    rows = [(n, key, CUTOFF) for n, item in enumerate(neighbours) for key in (0, item)]
    rows += [(1000 + n, 99, CUTOFF) for n in range(15)] + [
        (-1, key, CUTOFF) for key in range(8)
    ]
    lines_df = make_df(
        spark, "customer_key bigint, product_key bigint, order_date date", rows
    )
    result_df = recommendations.product_recommendations(lines_df, CUTOFF).where(
        "customer_key = -1"
    )
    assert sorted(collect_tuples(result_df)) == [(-1, 1, 8), (-1, 2, 99)]


def test_detects_injected_anomalies_without_false_positives(spark):
    rng = np.random.default_rng(4)
    days = [date(2008, 1, 1) + timedelta(days=offset) for offset in range(200)]
    injected_anomalies = {
        days[40]: "missing",
        days[80]: "spike",
        days[120]: "drop",
        days[160]: "spike",
    }
    rows = [("Quiet", "Aisle", days[3], Decimal(9)), ("Quiet", "Aisle", None, None)]
    for offset, day in enumerate(days):
        mean_line_count = (150 + offset / 2) * (1.6 if day.weekday() == 5 else 1)
        values = rng.integers(5, 60, rng.poisson(mean_line_count)).tolist()
        faulty_loads = {
            40: [],
            80: values * 2,
            120: values[:50],
            160: [100 * value for value in values],
        }
        rows += [
            (None, "Aisle", day, Decimal(value))
            for value in faulty_loads.get(offset, values)
        ]
    actual = anomalies.daily_sales_anomalies(
        make_df(spark, MARKET_LINES_SCHEMA, rows)
    ).collect()
    assert len(actual) == 200 + 197
    assert {
        row.order_date: row.anomaly for row in actual if row.is_anomaly
    } == injected_anomalies


def test_daily_series_fills_two_year_gap(spark):
    rows = [
        ("Land", "Aisle", day, Decimal(9))
        for day in (date(2005, 1, 1), date(2007, 1, 2))
    ]
    result_df = anomalies.daily_sales_anomalies(
        make_df(spark, MARKET_LINES_SCHEMA, rows)
    )
    dormant_flags = [
        is_dormant
        for _, is_dormant in sorted(
            collect_tuples(result_df, "order_date", "is_dormant")
        )
    ]
    assert dormant_flags == [False] * 366 + [True] * 365 + [False]


def test_detects_missing_day_across_low_volume_series(spark):
    rng = np.random.default_rng(5)
    days = [date(2008, 1, 1) + timedelta(days=offset) for offset in range(120)]
    rows = [
        (f"Land {country}", None, day, Decimal(20))
        for country in range(30)
        for day in days[:60] + days[61:]
        for _ in range(rng.poisson(4))
    ]
    anomalies_df = anomalies.daily_sales_anomalies(
        make_df(spark, MARKET_LINES_SCHEMA, rows)
    ).where("is_anomaly")
    assert Counter(collect_tuples(anomalies_df, "order_date", "anomaly")) == {
        (days[60], "missing"): 30
    }


@pytest.mark.parametrize(
    "query",
    [
        predictions.customer_clusters,
        predictions.product_recommendations,
        predictions.daily_sales_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
