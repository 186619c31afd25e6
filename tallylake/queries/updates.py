"""Initial loads from a full extract, followed by incremental updates from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.cleaning import clean_sales_lines
from tallylake.operators.versions import line_history
from tallylake.plans import inventory, lakehouse
from tallylake.plans.incremental import CleanSalesTable, CustomerMart, MonthlyMart
from tallylake.rules import DEFAULT_RULES, BusinessRules
from tallylake.sources.files import storing_job
from tallylake.sources.schemas import SALES
from tallylake.sources.tables import read_feed, read_table, read_tables
from tallylake.sources.warehouse import Warehouse


def sales_upsert(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the clean sales table, upsert the feed, and return each line with its change type."""
    feed = read_feed(spark, folder)
    sales = CleanSalesTable(warehouse or Warehouse.temporary(spark))
    sales.load(read_table(spark, folder, SALES))
    sales.merge(feed)
    return sales.read()


def monthly_summary_incremental(
    spark: SparkSession,
    folder: str,
    rules: BusinessRules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the monthly mart, update the months affected by the feed, and return the mart."""
    tables = read_tables(spark, folder)
    feed = read_feed(spark, folder)
    mart = MonthlyMart(warehouse or Warehouse.temporary(spark), tables, rules)
    mart.sales.load(tables[SALES])
    mart.rebuild()
    return mart.apply(feed)


def customer_summary_incremental(
    spark: SparkSession,
    folder: str,
    rules: BusinessRules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the customer mart, update the customers affected by the feed, and return the mart."""
    tables = read_tables(spark, folder)
    feed = read_feed(spark, folder)
    mart = CustomerMart(warehouse or Warehouse.temporary(spark), tables, rules)
    mart.sales.load(tables[SALES])
    mart.rebuild()
    return mart.apply(feed)


def lakehouse_incremental(
    spark: SparkSession,
    folder: str,
    rules: BusinessRules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write all layers, merge the feed into them, and total each dataset by segment and class."""
    warehouse = warehouse or Warehouse.temporary(spark)
    lakehouse.refresh(lakehouse.Source("tables", folder), warehouse, rules)
    datasets = lakehouse.merge(read_feed(spark, folder), warehouse)
    return inventory.totals_by(datasets, ["customer_segment", "abc_classification"])


def sales_line_history(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return every version of each sales line with its validity period (SCD Type 2)."""
    lines = clean_sales_lines(read_table(spark, folder, SALES))
    warehouse = warehouse or Warehouse.temporary(spark)
    with storing_job(spark):
        history = line_history(lines, read_feed(spark, folder))
        return warehouse.silver.write("sales_line_history", history)
