"""Management reports on the enriched sales lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import (
    mean,
    mean_percent,
    percent,
    safe_divide,
    sum_or_zero,
)
from tallylake.operators.ranking import top_n
from tallylake.rules import (
    CHAMPIONS,
    DEFAULT_RULES,
    SLOW_MOVER,
    STAR_PRODUCT,
    UNPROFITABLE,
    BusinessRules,
)

HEADLINE_FIGURES = (
    "total_revenue",
    "total_profit",
    "avg_margin",
    "total_customers",
    "total_orders",
    "avg_order_value",
)
PRIORITY_ACTIONS = ("at_risk_customers", "slow_moving_products", "unprofitable_orders")
OPPORTUNITIES = ("champions", "star_products", "high_value_transactions")


def _count_with_labels(column: str, *labels: str) -> Column:
    return F.count_if(F.col(column).isin(*labels))


def business_insights(
    enriched: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return a single-row summary of headline KPIs, priority actions and opportunities.

    Lines, customers and products are counted in three scans over separate columns. On a columnar
    table this reads no more data than a single scan, whereas five distinct counts in one
    aggregation would expand every line into six rows. All lines of a customer share one segment.
    """
    line_metrics = enriched.agg(
        F.sum("total_sales").alias("total_revenue"),
        F.sum("gross_profit").alias("total_profit"),
        mean_percent("profit_margin_pct").alias("avg_margin"),
        F.count("*").alias("total_orders"),
        F.when(F.count("*") == 0, 0.0)
        .otherwise(safe_divide("sum(total_sales)", "count(*)"))
        .alias("avg_order_value"),
        _count_with_labels("profitability_status", UNPROFITABLE).alias(
            "unprofitable_orders"
        ),
        F.count_if("high_value_transaction").alias("high_value_transactions"),
    )
    customer_counts = (
        enriched.select("customer_key", "customer_segment")
        .distinct()
        .agg(
            F.count("*").alias("total_customers"),
            _count_with_labels("customer_segment", *rules.lapsing_segments).alias(
                "at_risk_customers"
            ),
            _count_with_labels("customer_segment", CHAMPIONS).alias("champions"),
        )
    )
    product_counts = (
        enriched.select("product_key", "performance_status")
        .distinct()
        .agg(
            _count_with_labels("performance_status", SLOW_MOVER).alias(
                "slow_moving_products"
            ),
            _count_with_labels("performance_status", STAR_PRODUCT).alias(
                "star_products"
            ),
        )
    )
    combined = line_metrics.unionByName(
        customer_counts, allowMissingColumns=True
    ).unionByName(product_counts, allowMissingColumns=True)
    metric_columns = (*HEADLINE_FIGURES, *PRIORITY_ACTIONS, *OPPORTUNITIES)
    return combined.agg(*(F.max(column).alias(column) for column in metric_columns))


def _with_revenue_share(groups: DataFrame, revenue_column: str) -> DataFrame:
    """Add `revenue_pct` and sort by descending revenue.

    Intended for a small number of groups, such as segments, since the window is unpartitioned.
    """
    return (
        groups.withColumn(
            "all_revenue", F.sum(revenue_column).over(Window.partitionBy())
        )
        .withColumn("revenue_pct", percent(revenue_column, "all_revenue"))
        .drop("all_revenue")
        .orderBy(F.desc(revenue_column), groups.columns[0])
    )


def segment_performance(enriched: DataFrame) -> DataFrame:
    """Compute customer count and revenue per segment.

    Averages are taken over sales lines, so frequent buyers carry more weight.
    """
    segments = enriched.groupBy("customer_segment").agg(
        F.count_distinct("customer_key").alias("customer_count"),
        F.sum("total_sales").alias("segment_revenue"),
        mean("lifetime_value").alias("avg_lifetime_value"),
        mean("rfm_score").alias("avg_rfm_score"),
    )
    return _with_revenue_share(segments, "segment_revenue")


def category_performance(enriched: DataFrame) -> DataFrame:
    """Compute revenue, profit, average line margin and units sold per product category."""
    categories = enriched.groupBy("product_category").agg(
        F.sum("total_sales").alias("category_revenue"),
        F.sum("gross_profit").alias("category_profit"),
        mean_percent("profit_margin_pct").alias("avg_margin_pct"),
        F.sum("order_quantity").alias("units_sold"),
    )
    return _with_revenue_share(categories, "category_revenue")


def top_cities(enriched: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top cities by revenue, with their count of lines that have an order number."""
    location_columns = ("city", "region", "country")
    cities = enriched.groupBy(*location_columns).agg(
        F.sum("total_sales").alias("city_revenue"),
        F.count("order_number").alias("order_count"),
    )
    return top_n(cities, ["city_revenue"], location_columns, limit)


def segment_abc_matrix(enriched: DataFrame) -> DataFrame:
    """Aggregate sales metrics by customer segment and product ABC class."""
    return enriched.groupBy("customer_segment", "abc_classification").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("customer_key").alias("customer_count"),
        F.count_distinct("product_key").alias("product_count"),
        sum_or_zero("total_sales").alias("revenue"),
        sum_or_zero("gross_profit").alias("profit"),
        F.count_if("needs_attention").alias("attention_lines"),
        F.count_if("high_value_transaction").alias("high_value_lines"),
    )
