"""Management reports: trends, comparisons and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import dashboards, insights, marts, trends
from tallylake.plans.direct import Detail, RawSales
from tallylake.rules import DEFAULT_RULES, BusinessRules


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual sales and year-over-year growth by category."""
    return trends.yoy_growth(RawSales.read(spark, folder).unified(Detail.PRODUCT))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each category's YoY revenue change to volume, price, added and dropped products."""
    return trends.revenue_bridge(RawSales.read(spark, folder).unified(Detail.PRODUCT))


def seasonal_sales(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate sales by category and season."""
    return trends.seasonal_sales(
        RawSales.read(spark, folder, rules).unified(Detail.PRODUCT), rules
    )


def trailing_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing 30-day revenue and active customers for each calendar day."""
    sales = RawSales.read(spark, folder)
    return trends.trailing_sales(sales.unified(), sales.snowflake.calendar.rows)


def segment_performance(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compare segments by customer count, revenue and share."""
    enriched = RawSales.read(spark, folder, rules).enriched(Detail.SEGMENT)
    return insights.segment_performance(enriched)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare product categories by revenue and margin."""
    return insights.category_performance(
        RawSales.read(spark, folder).enriched(Detail.PRODUCT)
    )


def segment_abc_matrix(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate customer segments and product ABC classes."""
    enriched = RawSales.read(spark, folder, rules).enriched(
        Detail.SEGMENT | Detail.CLASS
    )
    return insights.segment_abc_matrix(enriched)


def dashboard_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Return subtotals at every level of geography, year and category."""
    enriched = RawSales.read(spark, folder).enriched(Detail.CUSTOMER | Detail.PRODUCT)
    return dashboards.dashboard_subtotals(enriched)


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten cities by revenue."""
    return insights.top_cities(RawSales.read(spark, folder).enriched(Detail.CUSTOMER))


def top_customers(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten customers by lifetime revenue."""
    enriched = RawSales.read(spark, folder, rules).enriched(~Detail.CLASS)
    return marts.top_customers(marts.customer_summary(enriched))


def latest_monthly_sales(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ten most recent rows of the monthly mart."""
    enriched = RawSales.read(spark, folder, rules).enriched(Detail.PRODUCT)
    return marts.latest_monthly_sales(marts.monthly_sales_summary(enriched))


def top_regional_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten city and category combinations by revenue."""
    enriched = RawSales.read(spark, folder).enriched(Detail.CUSTOMER | Detail.PRODUCT)
    return marts.top_regional_categories(marts.regional_performance_summary(enriched))


def top_products_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue in each region."""
    unified = RawSales.read(spark, folder).unified(Detail.CUSTOMER)
    return dashboards.top_products_by_region(unified)
