"""Machine learning queries. Predictive models hold out the last six months for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.dates import subtract_months
from tallylake.models import anomalies, churn, clusters, forecast, recommendations
from tallylake.plans.direct import Detail, RawSales
from tallylake.rules import DEFAULT_RULES, BusinessRules

HELD_OUT_MONTHS = 6


def _cutoff(rules: BusinessRules) -> date:
    return subtract_months(rules.reporting_date, HELD_OUT_MONTHS)


def customer_clusters(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Group customers into nine clusters for comparison with the nine rule-based segments."""
    return clusters.customer_clusters(RawSales.read(spark, folder, rules).customers())


def churn_risk(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's churn probability (no purchase in six months) and actual outcome."""
    unified = RawSales.read(spark, folder, rules).unified()
    return churn.churn_risk(unified, _cutoff(rules), HELD_OUT_MONTHS)


def category_revenue_forecast(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return a six-month revenue forecast for each category, alongside the actuals."""
    unified = RawSales.read(spark, folder, rules).unified(Detail.PRODUCT)
    return forecast.category_revenue_forecast(unified, _cutoff(rules), HELD_OUT_MONTHS)


def product_recommendations(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Recommend five products for each customer."""
    unified = RawSales.read(spark, folder, rules).unified()
    return recommendations.product_recommendations(unified, _cutoff(rules))


def daily_sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily sales per country and category with their baseline and flag anomalies."""
    unified = RawSales.read(spark, folder).unified(Detail.CUSTOMER | Detail.PRODUCT)
    return anomalies.daily_sales_anomalies(unified)
