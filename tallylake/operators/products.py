"""Product revenue, ABC classification and performance status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import (
    AMOUNT_TYPE,
    mean_percent,
    percent,
    sum_or_zero,
)
from tallylake.operators.lines import with_margins
from tallylake.operators.ranking import Ranking
from tallylake.rules import DEFAULT_RULES, BusinessRules
from tallylake.sources.files import materialize

# The grain of product metrics: a key listed under two names in the catalogue counts twice.
LISTING = ("product_key", "product_name", "product_category", "product_subcategory")
TOTALS = ("total_revenue", "total_profit", "units_sold", "number_of_orders")
METRICS = (*TOTALS, "avg_profit_margin_pct")


def product_metrics(
    lines: DataFrame, *extra_aggs: Column, per: Sequence[str] = LISTING
) -> DataFrame:
    """Aggregate revenue, profit, units, order line count, mean margin and `extra_aggs` per listing."""
    return (
        with_margins(lines)
        .groupBy(*per)
        .agg(
            F.sum("total_sales").alias("total_revenue"),
            F.sum("gross_profit").alias("total_profit"),
            F.sum("order_quantity").alias("units_sold"),
            F.count("order_number").alias("number_of_orders"),
            mean_percent("profit_margin_pct").alias("avg_profit_margin_pct"),
            *extra_aggs,
        )
    )


def reaggregate(
    joined: DataFrame, grain: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Re-aggregate per-product measures to `grain` after a join to dimension attributes.

    This is equivalent to joining the sales lines before aggregating. Every match would repeat all
    lines of its key, so additive measures are summed and the others are unchanged.
    """
    aggs = ((F.sum if name in TOTALS else F.max)(name).alias(name) for name in measures)
    return joined.groupBy(*grain).agg(*aggs)


def revenue_pareto(metrics: DataFrame) -> DataFrame:
    """Add each listing's revenue rank, cumulative revenue, and individual and cumulative shares."""
    revenue_ranking = Ranking(
        "total_revenue",
        LISTING,
        "revenue_rank",
        running="cumulative_revenue",
        total="all_revenue",
    )
    shares = {
        "revenue_contribution_pct": percent("total_revenue", "all_revenue"),
        "cumulative_revenue_pct": percent("cumulative_revenue", "all_revenue"),
    }
    return (
        revenue_ranking.apply(materialize(metrics))
        .withColumns(shares)
        .drop("all_revenue")
    )


def with_abc_class(
    pareto: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add the ABC class based on cumulative revenue share.

    The share includes the product itself, so a product with 90% of all revenue is class B.
    """
    return pareto.withColumn("abc_classification", rules.abc_class.label())


def with_status(
    classified: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add the performance status based on ABC class, margin and units sold."""
    return classified.withColumn("performance_status", rules.product_status.label())


def classify_products(
    metrics: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add each listing's rank, revenue shares, ABC class and status to its `product_metrics`."""
    return with_status(with_abc_class(revenue_pareto(metrics), rules), rules)


def abc_distribution(classified: DataFrame) -> DataFrame:
    """Return the listing count and revenue per ABC class.

    `revenue_pct` sums percentages that are already rounded, so in a large catalogue the classes add
    up to less than 100; use `total_revenue` for the exact split.
    """
    revenue_pct = F.sum(F.col("revenue_contribution_pct").cast(AMOUNT_TYPE))
    return (
        classified.groupBy("abc_classification")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("total_revenue").alias("total_revenue"),
            revenue_pct.cast("double").alias("revenue_pct"),
        )
        .orderBy("abc_classification")
    )


def top_products(classified: DataFrame, limit: int = 10) -> DataFrame:
    """Return the listings with the highest revenue; their shares stay relative to all products."""
    return classified.orderBy("revenue_rank").limit(limit)


def abc_by_year(lines: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Return each product's ABC class per year, along with its class in the previous calendar year."""
    yearly_revenue = (
        lines.filter("product_key IS NOT NULL AND order_year IS NOT NULL")
        .groupBy("order_year", "product_key")
        .agg(sum_or_zero("total_sales").alias("revenue"))
    )
    revenue_ranking = Ranking(
        "revenue",
        ["product_key"],
        "revenue_rank",
        ["order_year"],
        "so_far",
        "whole_year",
    )
    pareto = revenue_ranking.apply(materialize(yearly_revenue)).withColumn(
        "cumulative_revenue_pct", percent("so_far", "whole_year")
    )
    window = Window.partitionBy("product_key").orderBy("order_year")
    sold_last_year = F.lag("order_year").over(window) == F.col("order_year") - 1
    return with_abc_class(pareto.drop("so_far", "whole_year"), rules).withColumn(
        "previous_classification",
        F.when(sold_last_year, F.lag("abc_classification").over(window)),
    )
