"""Monthly revenue forecasts per product category.

A few large orders make monthly revenue volatile, while line counts are stable. The model therefore
fits a linear trend and a seasonal index to line counts, then multiplies by the mean revenue per line
over the last twelve months.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import sum_or_zero
from tallylake.functions.dates import month_index, month_start

# A few years of data give a noisy seasonal index, so blend each category's with the global index.
OWN_SEASON_WEIGHT = 0.7


def category_revenue_forecast(
    lines: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Return forecast and actual revenue for the months after the last complete one at `cutoff`.

    `lines` is scanned once and aggregated by category and month; the rest uses window functions.
    """
    first_month = month_index(F.lit(cutoff + timedelta(days=1)))
    series = _monthly_series(lines, cutoff, first_month, horizon_months)
    window = Window.partitionBy("product_category").orderBy("step")
    revenue_per_line = F.try_divide(
        _last_year_mean("revenue"), _last_year_mean("observed")
    )
    forecast = (
        F.col("trend") * F.col("season") * F.coalesce(revenue_per_line, F.lit(0.0))
    )
    last_year_revenue = F.coalesce(F.lag("revenue", 12).over(window), F.lit(0))
    return (
        _with_season(_with_trend(series))
        .withColumns(
            {"last_year_revenue": last_year_revenue, "forecast_revenue": forecast}
        )
        .filter("step >= 0")
        .select(
            "product_category",
            month_start(first_month + F.col("step")).alias("month_start"),
            F.col("revenue").alias("actual_revenue"),
            "last_year_revenue",
            "forecast_revenue",
        )
    )


def _monthly_series(
    lines: DataFrame, cutoff: date, first_month: Column, horizon: int
) -> DataFrame:
    """Build a gap-filled series from each category's first month; the forecast starts at `step` 0.

    `observed` is the line count for months complete at the cutoff, and null for later months.
    """
    step = month_index(F.col("order_date")) - first_month
    monthly = (
        lines.filter(step < horizon)
        .groupBy("product_category", step.alias("step"))
        .agg(
            sum_or_zero("total_sales").alias("revenue"),
            F.count("*").alias("lines"),
            F.min("order_date").alias("first_day"),
        )
    )
    window = Window.partitionBy("product_category").orderBy("step")
    gap_end = F.lead("step", 1, horizon).over(window) - 1
    return (
        monthly.withColumns(
            {"until": gap_end, "first_day": F.min("first_day").over(window)}
        )
        .filter(F.col("first_day") <= cutoff)
        .selectExpr("*", "explode(sequence(step, until)) AS month")
        .selectExpr(
            "product_category",
            "month AS step",
            "if(month = step, revenue, 0) AS revenue",
            "if(month < 0, if(month = step, lines, 0), NULL) AS observed",
        )
    )


def _last_year_mean(column: str) -> Column:
    """Return the mean of `column` over the category's last twelve observed months."""
    in_last_year = (F.col("step") >= -12) & F.isnotnull("observed")
    value = F.when(in_last_year, F.col(column).cast("double"))
    return F.avg(value).over(Window.partitionBy("product_category"))


def _with_trend(series: DataFrame) -> DataFrame:
    """Add a linear trend through last year's mean. A year-over-year slope cancels seasonality."""
    window = Window.partitionBy("product_category")
    yearly_change = F.col("observed") - F.lag("observed", 12).over(
        window.orderBy("step")
    )
    slope = F.coalesce(F.avg("yearly_change").over(window) / 12, F.lit(0.0))
    trend = _last_year_mean("observed") + slope * (
        F.col("step") - _last_year_mean("step")
    )
    return series.withColumn("yearly_change", yearly_change).withColumn(
        "trend", F.greatest(trend, F.lit(0.0))
    )


def _with_season(series: DataFrame) -> DataFrame:
    """Add a seasonal index: the ratio of observed line counts to the trend per calendar month.

    Categories with no sales in the last year have no meaningful trend, so they don't contribute.
    """

    def seasonal_index(*partition_cols: str) -> Column:
        month_window = Window.partitionBy("month_of_year", *partition_cols)
        observed, expected = (
            F.sum(F.when(F.col("is_comparable"), F.col(name))).over(month_window)
            for name in ("observed", "trend")
        )
        return F.try_divide(observed, expected)

    is_comparable = F.isnotnull("observed") & (_last_year_mean("observed") > 0)
    series = series.withColumn("is_comparable", is_comparable)
    global_index = F.coalesce(seasonal_index(), F.lit(1.0))
    category_index = F.coalesce(seasonal_index("product_category"), global_index)
    blended_index = (
        OWN_SEASON_WEIGHT * category_index + (1 - OWN_SEASON_WEIGHT) * global_index
    )
    return series.withColumn("month_of_year", F.expr("pmod(step, 12)")).withColumn(
        "season", blended_index
    )
