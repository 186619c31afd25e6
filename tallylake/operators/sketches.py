"""Approximate aggregations using bounded-size sketches instead of full sorts or exact sets."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import AMOUNT_TYPE

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
RFM_METRICS = ("days_since_last_purchase", "total_orders", "lifetime_value")
# Revenue histograms: initial bins per unit of ln(revenue), and sub-bins per refined bin.
LOG_BINS = 16
REFINED_BINS = 64


def monthly_customer_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of customers per month and category."""
    return (
        lines.filter("order_date IS NOT NULL")
        .groupBy(
            "product_category", F.trunc("order_date", "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_key", HLL_PRECISION).alias("customers"),
        )
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, year and all time by merging the monthly sketches."""
    periods = sketches.selectExpr(
        "*",
        "stack(3, 'month', month_start, 'year', trunc(month_start, 'year'), 'all', NULL)"
        " AS (period_type, period_start)",
    )
    return periods.groupBy("product_category", "period_type", "period_start").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("unique_customers"),
    )


def _approx_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and percentile, with the non-null count and approximate value."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        df.filter(F.isnotnull(value_col))
        .groupBy(group_col)
        .agg(
            F.count("*").alias("values"),
            F.percentile_approx(value_col, fractions, PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "found")).alias(
        "point", "found"
    )
    return summaries.select(group_col, "values", exploded).select(
        group_col, "point", "values", "found"
    )


def line_value_percentiles(
    lines: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate line value percentiles per category, to validate the fixed value bands."""
    return _approx_percentiles(
        lines, "product_category", "total_sales", percentiles
    ).toDF("product_category", "percent_point", "line_count", "line_value")


def rfm_quantiles(
    metrics: DataFrame, percentiles: Sequence[int] = (20, 40, 60, 80)
) -> DataFrame:
    """Estimate recency, frequency and monetary quantiles, to recalibrate the scoring thresholds."""
    unpivoted = (
        metrics.filter("customer_key IS NOT NULL")
        .select(*(F.col(metric).cast(AMOUNT_TYPE) for metric in RFM_METRICS))
        .unpivot([], list(RFM_METRICS), "metric", "value")
    )
    return _approx_percentiles(unpivoted, "metric", "value", percentiles).toDF(
        "metric", "percent_point", "customer_count", "bound_value"
    )


def abc_cutoffs(
    metrics: DataFrame, cut_pcts: Sequence[int], tolerance_pct: Decimal = Decimal("0.5")
) -> DataFrame:
    """Estimate the product revenue cutoff at each cumulative percentage of positive revenue.

    A revenue-weighted histogram locates the bin containing each cutoff. A bin with more than
    `tolerance_pct` percent of revenue is subdivided, so the error bound holds for any distribution.
    `metrics` is scanned once per histogram, so pass a materialized table.
    """
    revenues = metrics.filter("total_revenue > 0").selectExpr(
        "total_revenue AS revenue"
    )
    coarse_bins = _histogram(revenues, F.floor(F.ln("revenue") * LOG_BINS))
    one_percent = sum(bin_row.revenue for bin_row in coarse_bins) / Decimal(100)
    cutoffs = [
        F.struct(
            F.lit(pct).alias("cut_pct"),
            F.lit(
                _find_revenue_cutoff(
                    revenues,
                    coarse_bins,
                    pct * one_percent,
                    tolerance_pct * one_percent,
                )
            )
            .cast(AMOUNT_TYPE)
            .alias("revenue_cutoff"),
        )
        for pct in cut_pcts
    ]
    return (
        revenues.selectExpr(
            "count(*) AS product_count", "sum(revenue) AS positive_revenue"
        )
        .filter("product_count > 0")
        .select("*", F.inline(F.array(*cutoffs)))
        .select("cut_pct", "product_count", "positive_revenue", "revenue_cutoff")
    )


def _histogram(revenues: DataFrame, bin_index: Column) -> list[Row]:
    """Collect bins in descending revenue order; even the widest decimals need fewer than 1,500."""
    bins = revenues.groupBy(bin_index).agg(
        F.min("revenue").alias("low"),
        F.max("revenue").alias("high"),
        F.sum("revenue").alias("revenue"),
    )
    return sorted(bins.collect(), key=lambda bin_row: bin_row.low, reverse=True)


def _find_revenue_cutoff(
    revenues: DataFrame, bins: list[Row], target: Decimal, tolerance: Decimal
) -> Decimal | None:
    """Find the revenue where the running sum over `bins` reaches `target`, within `tolerance`."""
    for bin_row in bins:
        if bin_row.revenue < target:
            target -= bin_row.revenue
        elif bin_row.revenue <= tolerance or bin_row.low == bin_row.high:
            return bin_row.low
        else:
            bin_revenues = revenues.filter(
                F.col("revenue").between(bin_row.low, bin_row.high)
            )
            position = (F.col("revenue") - bin_row.low).cast("double") / float(
                bin_row.high - bin_row.low
            )
            refined_bins = _histogram(bin_revenues, F.floor(position * REFINED_BINS))
            return _find_revenue_cutoff(revenues, refined_bins, target, tolerance)
    return None
