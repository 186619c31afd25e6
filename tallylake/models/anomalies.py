"""Detect anomalies in daily sales by country and category, such as missing or duplicate loads.

The baseline is a centred rolling median, adjusted for the weekday. The median keeps anomalous days
from shifting the baseline. Line counts are scored as well as revenue, because one large order can
mask a missing load in the revenue but not in the count. The overall total is scored too, since a
bad load often affects every series, and most are too small to show a significant deviation alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import sum_or_zero
from tallylake.sources.files import materialize

MARKET_KEYS = ("country", "product_category")
SERIES_KEYS = (*MARKET_KEYS, "is_total")
SURROUNDING_DAYS = 14
# 90% of a normal distribution lies within this many standard deviations of the mean.
Z_SCORE_90 = 1.645


def daily_sales_anomalies(
    lines: DataFrame,
    threshold: float = 4.0,
    anomalous_day_threshold: float = 1.5,
    dormant_after_days: int = 365,
) -> DataFrame:
    """Return daily baselines and anomaly scores per country and category, from its first sale on.

    Scores are deviations from the baseline in standard deviations; `day_score` is the score of the
    day's total line count. When a series reaches `threshold`, `anomaly` labels the day 'missing',
    'drop' or 'spike'. If `day_score` reaches it, the lower `anomalous_day_threshold` applies in that
    direction. `is_dormant` flags days more than `dormant_after_days` after the series' latest sale.
    """
    daily = _with_weekday_factor(
        _fill_missing_days(_daily_totals(lines), dormant_after_days)
    )
    daily = daily.withColumns(
        {
            "expected_lines": _expected_value("line_count"),
            "expected_revenue": _expected_value("revenue"),
        }
    )
    daily = daily.withColumns(
        {
            "volume_score": _anomaly_score("line_count", "expected_lines", unit="1"),
            "revenue_score": _anomaly_score(
                "revenue", "expected_revenue", unit="line_weight"
            ),
        }
    )
    total_score = F.max(F.when(F.col("is_total"), F.col("volume_score")))
    daily = daily.withColumn(
        "day_score", total_score.over(Window.partitionBy("order_date"))
    )

    def reaches_threshold(direction: int) -> Column:
        score = F.greatest(
            direction * F.col("volume_score"), direction * F.col("revenue_score")
        )
        is_anomalous_day = direction * F.col("day_score") >= threshold
        return score >= F.when(is_anomalous_day, anomalous_day_threshold).otherwise(
            threshold
        )

    anomaly = (
        F.when(reaches_threshold(-1) & (F.col("line_count") == 0), "missing")
        .when(reaches_threshold(-1), "drop")
        .when(reaches_threshold(1), "spike")
    )
    return daily.filter("NOT is_total").select(
        *MARKET_KEYS,
        "order_date",
        "revenue",
        "expected_revenue",
        "revenue_score",
        "line_count",
        "expected_lines",
        "volume_score",
        "day_score",
        anomaly.alias("anomaly"),
        anomaly.isNotNull().alias("is_anomaly"),
        "is_dormant",
    )


def _daily_totals(lines: DataFrame) -> DataFrame:
    """Aggregate by series and day with sales, so later steps don't scale with the line count."""
    amount = F.col("total_sales").cast("double")
    measures = {
        "line_count": F.count("*"),
        "revenue": sum_or_zero("total_sales"),
        "squares": F.sum(amount * amount),
        "turnover": F.sum(F.abs(amount)),
    }
    grain = [*MARKET_KEYS, "order_date"]
    return materialize(
        lines.filter("order_date IS NOT NULL")
        .groupBy(*grain)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .groupingSets([grain, ["order_date"]], *grain)
        .agg(
            (F.grouping_id() > 0).alias("is_total"),
            *(F.sum(n).alias(n) for n in measures),
        )
    )


def _fill_missing_days(daily: DataFrame, dormant_after_days: int) -> DataFrame:
    """Add zero-filled rows for days without sales.

    `line_weight` is the series' revenue-weighted mean line amount, using absolute values.
    """
    window = Window.partitionBy(*SERIES_KEYS)
    gap_end = F.date_sub(F.lead("order_date").over(window.orderBy("order_date")), 1)
    line_weight = F.try_divide(
        F.sum("squares").over(window), F.sum("turnover").over(window)
    )
    return (
        daily.withColumns({"until": gap_end, "line_weight": line_weight})
        .withColumn(
            "until", F.coalesce("until", daily.agg(F.max("order_date")).scalar())
        )
        .selectExpr("*", "posexplode(sequence(order_date, until)) AS (gap, day)")
        .selectExpr(
            *SERIES_KEYS,
            "day AS order_date",
            "if(gap = 0, line_count, 0) AS line_count",
            "if(gap = 0, revenue, 0) AS revenue",
            "line_weight",
            f"gap > {dormant_after_days} AS is_dormant",
        )
    )


def _with_weekday_factor(daily: DataFrame) -> DataFrame:
    weekday_avg = F.avg("line_count").over(
        Window.partitionBy(*SERIES_KEYS, F.dayofweek("order_date"))
    )
    series_avg = F.avg("line_count").over(Window.partitionBy(*SERIES_KEYS))
    return daily.withColumn("weekday_factor", weekday_avg / series_avg)


def _expected_value(measure: str) -> Column:
    window = Window.partitionBy(*SERIES_KEYS).orderBy("order_date")
    adjusted = F.try_divide(F.col(measure).cast("double"), "weekday_factor")
    median = F.percentile(adjusted, 0.5)
    rolling_median = median.over(
        window.rowsBetween(-SURROUNDING_DAYS, SURROUNDING_DAYS)
    )
    return rolling_median * F.col("weekday_factor")


def _anomaly_score(measure: str, expected: str, unit: str) -> Column:
    """Compute a z-score after a variance-stabilising square root transform (Anscombe, 1948).

    Under Poisson noise, the square root of a sum of lines of size `unit` has a standard deviation
    of `sqrt(unit) / 2`, which serves as the floor for sparse series. Dormant days are scored, but
    excluded from the standard deviation estimate, as they don't reflect how an active series varies.
    """

    def stabilise_variance(column: str) -> Column:
        shifted = F.expr(f"{column} + 0.375D * {unit}")
        return F.signum(shifted) * F.sqrt(F.abs(shifted))

    residual = stabilise_variance(measure) - stabilise_variance(expected)
    active_residual = F.when(~F.col("is_dormant"), F.abs(residual))
    observed_std = (
        F.percentile(active_residual, 0.9).over(Window.partitionBy(*SERIES_KEYS))
        / Z_SCORE_90
    )
    std = F.greatest(observed_std, F.expr(f"sqrt({unit}) / 2"))
    return F.coalesce(F.try_divide(residual, std), F.lit(0.0))
