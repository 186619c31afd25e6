"""The four gold marts, aggregated from the enriched sales lines.

In the marts, "orders" are lines with an order number, and margins are unweighted means over lines.
Null grouping keys are kept, so each mart accounts for all revenue. Distinct counts are exact; Spark
first groups by the counted column too, which spreads a large group over many tasks.

Set `is_stored` when the input is a stored columnar table, where a second scan is cheap. Distinct
customers are then counted separately from the sums, which would otherwise be shuffled once per
customer in each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import mean, mean_percent
from tallylake.operators.joins import join_null_safe
from tallylake.operators.products import LISTING
from tallylake.operators.ranking import top_n
from tallylake.operators.trends import with_mom_growth

CUSTOMER_GRAIN = (
    "customer_key",
    "customer_name",
    "customer_gender",
    "customer_marital_status",
)
PRODUCT_GRAIN = (*LISTING, "product_color", "abc_classification", "performance_status")
MONTH = ("order_year", "order_month", "month_num")
PLACE = ("country", "region", "city")


def customer_summary(enriched: DataFrame) -> DataFrame:
    """Aggregate lifetime measures per customer; a key with conflicting attributes has several rows."""
    summary = enriched.groupBy(*CUSTOMER_GRAIN, "customer_segment").agg(
        F.count("order_number").alias("total_orders"),
        F.sum("total_sales").alias("lifetime_revenue"),
        F.sum("gross_profit").alias("lifetime_profit"),
        mean("total_sales").alias("avg_order_value"),
        mean_percent("profit_margin_pct").alias("avg_profit_margin"),
        F.sum("order_quantity").alias("total_items_purchased"),
        F.max("order_date").alias("last_purchase_date"),
        F.min("order_date").alias("first_purchase_date"),
        F.count_distinct("product_category").alias("product_categories_purchased"),
        F.count_if("high_value_transaction").alias("high_value_orders"),
    )
    return summary.withColumn(
        "customer_tenure_days", F.datediff("last_purchase_date", "first_purchase_date")
    )


def _sales_measures(
    enriched: DataFrame,
    grain: Sequence[str],
    aliases: Sequence[str],
    is_stored: bool,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate the measures shared by three marts, named by `aliases`, plus any `extra_aggs`."""
    revenue_alias, profit_alias, orders_alias = aliases
    base_aggs = [
        F.sum("total_sales").alias(revenue_alias),
        F.sum("gross_profit").alias(profit_alias),
        mean_percent("profit_margin_pct").alias("avg_profit_margin"),
        F.sum("order_quantity").alias("units_sold"),
        F.count("order_number").alias(orders_alias),
    ]
    unique_customers = F.count_distinct("customer_key").alias("unique_customers")
    grouped = enriched.groupBy(*grain)
    mart = grouped.agg(*base_aggs, unique_customers, *extra_aggs)
    if not is_stored:
        return mart
    customer_counts = grouped.agg(unique_customers).hint("merge")
    return join_null_safe(
        grouped.agg(*base_aggs, *extra_aggs), customer_counts, grain, "inner"
    ).select(mart.columns)


def product_performance_summary(
    enriched: DataFrame, per: Sequence[str] = PRODUCT_GRAIN, is_stored: bool = False
) -> DataFrame:
    """Aggregate sales measures per product, with its ABC class and performance status."""
    aliases = "total_revenue", "total_profit", "number_of_orders"
    avg_price = mean("list_price").alias("avg_selling_price")
    last_sale = F.max("order_date").alias("last_sale_date")
    return _sales_measures(enriched, per, aliases, is_stored, avg_price, last_sale)


def monthly_measures(enriched: DataFrame, is_stored: bool = False) -> DataFrame:
    """Aggregate the monthly mart measures that do not depend on other months."""
    grain = *MONTH, "quarter", "season", "product_category"
    aliases = "monthly_revenue", "monthly_profit", "total_orders"
    avg_order_value = mean("total_sales").alias("avg_order_value")
    return _sales_measures(enriched, grain, aliases, is_stored, avg_order_value)


def monthly_sales_summary(enriched: DataFrame, is_stored: bool = False) -> DataFrame:
    """Aggregate sales measures per month and category, with month-over-month growth."""
    return with_mom_growth(monthly_measures(enriched, is_stored))


def regional_performance_summary(
    enriched: DataFrame, is_stored: bool = False
) -> DataFrame:
    """Aggregate sales measures per city and category."""
    aliases = "regional_revenue", "regional_profit", "total_orders"
    avg_order_value = mean("total_sales").alias("avg_order_value")
    return _sales_measures(
        enriched, (*PLACE, "product_category"), aliases, is_stored, avg_order_value
    )


def top_customers(customer_mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the rows of the customer mart with the highest lifetime revenue."""
    return top_n(customer_mart, ["lifetime_revenue"], CUSTOMER_GRAIN, limit)


def latest_monthly_sales(monthly_mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent rows of the monthly mart."""
    return top_n(
        monthly_mart,
        ["order_year", "month_num"],
        ["product_category", "order_month"],
        limit,
    )


def top_regional_categories(regional_mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the city and category combinations with the highest revenue."""
    return top_n(
        regional_mart, ["regional_revenue"], [*PLACE, "product_category"], limit
    )
