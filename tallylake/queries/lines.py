"""Cleaned tables and line-level sales metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import cleaning, lines
from tallylake.plans.direct import RawSales
from tallylake.rules import DEFAULT_RULES, BusinessRules
from tallylake.sources.schemas import SALES
from tallylake.sources.tables import read_table


def clean_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically deduplicate sales lines by business key and fill missing gender values."""
    return cleaning.clean_sales_lines(read_table(spark, folder, SALES))


def customer_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return standardized customer records with their city, region and country."""
    return RawSales.read(spark, folder).snowflake.customer_geography()


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standardized product catalogue with subcategories and categories."""
    return RawSales.read(spark, folder).snowflake.product_hierarchy()


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a ten-row preview of the unified sales lines."""
    return RawSales.read(spark, folder).preview()


def line_profitability(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each line's margin, markup, value band, profitability, price tier and bulk flag."""
    profitability_df = lines.with_profitability(
        RawSales.read(spark, folder, rules).unified(), rules
    )
    return profitability_df.select(
        *lines.LINE_KEY, *lines.AMOUNT_COLUMNS, *lines.PROFITABILITY_COLUMNS
    )


def line_calendar(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each line's quarter, month, weekday, weekend flag and season."""
    calendar_df = lines.with_calendar(
        RawSales.read(spark, folder, rules).unified(), rules
    )
    return calendar_df.select(*lines.LINE_KEY, "order_date", *lines.CALENDAR_COLUMNS)
