"""Operational worklists: retention targets, clearance candidates and pricing reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import sum_or_zero
from tallylake.operators.customers import with_recency, with_segment
from tallylake.operators.lines import with_profitability
from tallylake.operators.products import classify_products, product_metrics
from tallylake.operators.ranking import Ranking
from tallylake.rules import DEFAULT_RULES, SLOW_MOVER, UNPROFITABLE, BusinessRules
from tallylake.sources.files import materialize


def retention_targets(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Rank lapsing customers by lifetime value per segment, with their top category by spend."""
    category_spend = (
        lines.filter("customer_key IS NOT NULL")
        .groupBy("customer_key", "product_category")
        .agg(
            F.count("order_number").alias("orders"),
            F.sum("total_sales").alias("spent"),
            F.max("order_date").alias("last_date"),
        )
    )
    top_category = F.expr(
        "min(struct(-ifnull(spent, 0), product_category))"
        " FILTER (WHERE product_category IS NOT NULL)"
    )
    customers = category_spend.groupBy("customer_key").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("spent").alias("lifetime_value"),
        F.max("last_date").alias("last_purchase_date"),
        top_category["product_category"].alias("top_category"),
    )
    segmented = with_segment(
        with_recency(customers, rules.reporting_date), rules
    ).select(
        "customer_key",
        "customer_segment",
        "lifetime_value",
        "days_since_last_purchase",
        "top_category",
    )
    # Materialize first, or filter pushdown would inline every CASE chain into one huge predicate.
    lapsing = materialize(segmented).filter(
        F.col("customer_segment").isin(*rules.lapsing_segments)
    )
    ranking = Ranking(
        "lifetime_value", ["customer_key"], "priority", within=["customer_segment"]
    )
    return ranking.apply(lapsing)


def clearance_candidates(
    lines: DataFrame, catalogue: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return slow movers and unsold `catalogue` products, with one row per product key."""
    metrics = product_metrics(lines, F.max("order_date").alias("last_sale_date"))
    listings = classify_products(metrics, rules).unionByName(
        catalogue.select("product_key"), allowMissingColumns=True
    )
    is_unsold = F.count("performance_status") == 0
    is_slow_mover = F.bool_or(F.col("performance_status") == SLOW_MOVER)
    return (
        listings.filter("product_key IS NOT NULL")
        .groupBy("product_key")
        .agg(
            F.when(is_unsold, "unsold").when(is_slow_mover, "slow").alias("reason"),
            sum_or_zero("units_sold").alias("units_sold"),
            sum_or_zero("total_revenue").alias("revenue"),
            F.max("last_sale_date").alias("last_sale_date"),
        )
        .filter("reason IS NOT NULL")
        .withColumn(
            "days_since_last_sale",
            F.datediff(F.lit(rules.reporting_date), "last_sale_date"),
        )
    )


def pricing_review(lines: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Summarize unprofitable lines per product: their total loss and how many were discounted."""
    return (
        with_profitability(lines, rules)
        .withColumn("fails", F.col("profitability_status") == UNPROFITABLE)
        .groupBy("product_key")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("fails").alias("unprofitable_lines"),
            sum_or_zero("if(fails AND gross_profit < 0, gross_profit, NULL)").alias(
                "loss"
            ),
            F.expr(
                "count_if(fails AND list_price < product_list_price) AS below_catalogue_lines"
            ),
            F.expr("count_if(fails AND gross_profit IS NULL) AS incomplete_lines"),
        )
        .filter("unprofitable_lines > 0")
    )
