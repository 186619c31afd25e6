"""Product revenue, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import baskets, products, worklists
from tallylake.operators.products import LISTING
from tallylake.plans.direct import Detail, RawSales
from tallylake.rules import DEFAULT_RULES, BusinessRules
from tallylake.sources.schemas import SALES
from tallylake.sources.tables import read_table


def product_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sold product's revenue, profit, units, line count and average margin."""
    return products.product_metrics(
        RawSales.read(spark, folder).unified(Detail.PRODUCT)
    )


def revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by revenue, with their individual and cumulative revenue shares."""
    revenues = product_metrics(spark, folder).select(*LISTING, "total_revenue")
    return products.revenue_pareto(revenues)


def product_classes(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each sold product's ABC class and performance status."""
    classified = RawSales.read(spark, folder, rules).products()
    return classified.select(
        *LISTING,
        "total_revenue",
        "revenue_contribution_pct",
        "abc_classification",
        "performance_status",
    )


def abc_distribution(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the product count and revenue for each ABC class."""
    return products.abc_distribution(RawSales.read(spark, folder, rules).products())


def top_products(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(RawSales.read(spark, folder, rules).products())


def abc_by_year(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each product's ABC class by year, to track movement between classes."""
    return products.abc_by_year(RawSales.read(spark, folder, rules).unified(), rules)


def clearance_candidates(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """List slow-moving products and catalogue entries with no sales."""
    sales = RawSales.read(spark, folder, rules)
    catalogue = sales.snowflake.catalogue.rows
    return worklists.clearance_candidates(
        sales.unified(Detail.PRODUCT), catalogue, rules
    )


def pricing_review(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each product's loss on unprofitable lines and how many sold below catalogue price."""
    unified = RawSales.read(spark, folder, rules).unified(Detail.PRODUCT)
    return worklists.pricing_review(unified, rules)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-purchased product pairs with their association strength, for cross-selling."""
    return baskets.products_bought_together(read_table(spark, folder, SALES))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of two to four products, as candidates for bundles."""
    return baskets.frequent_product_sets(read_table(spark, folder, SALES))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into connected components based on strong co-purchase associations."""
    return baskets.product_families(read_table(spark, folder, SALES))
