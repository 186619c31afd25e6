"""Customer value, segmentation and segment history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import customers, history, views, worklists
from tallylake.plans.direct import Detail, RawSales
from tallylake.rules import DEFAULT_RULES, BusinessRules


def customer_metrics(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's purchases, value, recency and tenure as of the reporting date."""
    unified = RawSales.read(spark, folder, rules).unified()
    return customers.customer_metrics(unified, rules.reporting_date)


def rfm_scores(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores."""
    scored = RawSales.read(spark, folder, rules).customers()
    return scored.select("customer_key", *customers.SCORE_COLUMNS)


def customer_segments(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's marketing segment."""
    segmented = RawSales.read(spark, folder, rules).customers()
    return segmented.select("customer_key", "rfm_score", "customer_segment")


def segment_distribution(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count the customers in each segment."""
    return customers.segment_distribution(
        RawSales.read(spark, folder, rules).customers()
    )


def retention_targets(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """List lapsing customers for a retention campaign, most valuable first."""
    unified = RawSales.read(spark, folder, rules).unified(Detail.PRODUCT)
    return worklists.retention_targets(unified, rules)


def segment_history(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the size and value of each segment at the last 48 month ends."""
    return history.segment_history(RawSales.read(spark, folder, rules).unified(), rules)


def segment_migration(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return customer segment transitions over the last year, with spend during that year."""
    return history.segment_migration(
        RawSales.read(spark, folder, rules).unified(), rules
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count returning customers in each subsequent month, by monthly acquisition cohort."""
    return history.cohort_retention(RawSales.read(spark, folder).unified())


def customer_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return one country, region and city per customer with sales, even if several are listed."""
    unified = RawSales.read(spark, folder).unified(Detail.CUSTOMER)
    return views.CUSTOMER_LOCATION.over(fact_sales_enriched=unified)
