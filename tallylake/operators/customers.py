"""Customer value metrics and recency, frequency, monetary (RFM) segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import mean
from tallylake.rules import DEFAULT_RULES, BusinessRules

SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score", "rfm_score")


def dated_customer_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null customer key and order date."""
    return lines.filter("customer_key IS NOT NULL AND order_date IS NOT NULL")


def with_recency(customers: DataFrame, as_of: date) -> DataFrame:
    """Add the days from the last purchase to `as_of`; negative if the purchase is after `as_of`."""
    return customers.withColumn(
        "days_since_last_purchase", F.datediff(F.lit(as_of), "last_purchase_date")
    )


def customer_metrics(
    lines: DataFrame, as_of: date = DEFAULT_RULES.reporting_date
) -> DataFrame:
    """Compute purchase totals, value, recency and tenure per customer.

    `total_orders` counts lines with a non-null order number, not distinct orders.
    """
    totals = lines.groupBy("customer_key").agg(
        F.count("order_number").alias("total_orders"),
        F.sum("total_sales").alias("lifetime_value"),
        F.sum("order_quantity").alias("total_items_purchased"),
        mean("total_sales").alias("avg_order_value"),
        F.max("order_date").alias("last_purchase_date"),
        F.min("order_date").alias("first_purchase_date"),
    )
    return with_recency(totals, as_of).withColumn(
        "customer_tenure_days", F.datediff("last_purchase_date", "first_purchase_date")
    )


def with_rfm_scores(
    metrics: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add the three RFM scores (1 to 5) and their sum, using fixed thresholds, not quantiles."""
    scored = metrics.withColumns(
        {
            "recency_score": rules.recency.label(),
            "frequency_score": rules.frequency.label(),
            "monetary_score": rules.monetary.label(),
        }
    )
    total = F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")
    return scored.withColumn("rfm_score", total)


def with_segment(metrics: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Add the RFM scores and the resulting marketing segment."""
    return with_rfm_scores(metrics, rules).withColumn(
        "customer_segment", rules.segment.label()
    )


def segment_customers(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per customer with metrics, scores and segment as of the reporting date."""
    return with_segment(customer_metrics(lines, rules.reporting_date), rules)


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Count the customers in each segment, sorted by descending count."""
    counts = customers.groupBy("customer_segment").agg(
        F.count("*").alias("customer_count")
    )
    return counts.orderBy(F.desc("customer_count"), "customer_segment")
