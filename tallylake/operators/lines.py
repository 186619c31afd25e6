"""Row-level transformations of sales lines: amounts, bands, calendar columns and action flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import AMOUNT_TYPE, percent
from tallylake.functions.ladders import null_safe_flag
from tallylake.rules import (
    DEFAULT_RULES,
    HIGH_VALUE,
    SLOW_MOVER,
    UNPROFITABLE,
    BusinessRules,
)

SUNDAY, SATURDAY = 1, 7

# Maps source column names to their silver layer names.
SILVER_NAMES = {
    "ordernumber": "order_number",
    "orderdatekey": "order_date_key",
    "customerkey": "customer_key",
    "productkey": "product_key",
    "orderquantity": "order_quantity",
}
LINE_KEY = ("order_number", "order_date_key", "customer_key", "product_key")
AMOUNT_COLUMNS = ("total_sales", "total_cost", "gross_profit")
PROFITABILITY_COLUMNS = (
    "profit_margin_pct",
    "markup_pct",
    "order_value_category",
    "profitability_status",
    "price_tier",
    "is_bulk_order",
)
CALENDAR_COLUMNS = ("quarter", "month_num", "day_of_week", "is_weekend", "season")
FLAG_COLUMNS = ("needs_attention", "high_value_transaction")


def with_silver_names(sales: DataFrame) -> DataFrame:
    """Rename the source columns of sales lines to their silver layer names."""
    return sales.withColumnsRenamed(SILVER_NAMES)


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add sales, cost and profit, using the line's own prices rather than the catalogue's."""
    quantity = F.col("order_quantity")
    with_totals = lines.withColumns(
        {
            "total_sales": (quantity * F.col("list_price")).cast(AMOUNT_TYPE),
            "total_cost": (quantity * F.col("product_cost")).cast(AMOUNT_TYPE),
        }
    )
    return with_totals.withColumn(
        "gross_profit", F.col("total_sales") - F.col("total_cost")
    )


def _profit_pct_of(denominator: str) -> Column:
    return F.when(
        F.col(denominator) > 0, percent("gross_profit", denominator)
    ).otherwise(0.0)


def with_margins(lines: DataFrame) -> DataFrame:
    """Add margin and markup percentages, using 0 where the denominator is null or not positive."""
    return lines.withColumns(
        {
            "profit_margin_pct": _profit_pct_of("total_sales"),
            "markup_pct": _profit_pct_of("total_cost"),
        }
    )


def with_profitability(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add margins, order value category, profitability status, price tier and bulk order flag."""
    return with_margins(lines).withColumns(
        {
            "order_value_category": rules.order_value.label(),
            "profitability_status": rules.profitability.label(),
            "price_tier": rules.price_tier.label(),
            "is_bulk_order": null_safe_flag(
                F.col("order_quantity") >= rules.bulk_quantity
            ),
        }
    )


def with_calendar(lines: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Add the quarter, month, weekday (Sunday is 1), weekend flag and season of `order_date`."""
    weekday = F.dayofweek("order_date")
    with_date_parts = lines.withColumns(
        {
            "quarter": F.quarter("order_date"),
            "month_num": F.month("order_date"),
            "day_of_week": weekday,
            "is_weekend": null_safe_flag(weekday.isin(SUNDAY, SATURDAY)),
        }
    )
    return with_date_parts.withColumn("season", rules.season.label())


def with_attention_flag(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Flag lines that are unprofitable or have a lapsing customer or slow-moving product."""
    needs_attention = (
        F.col("customer_segment").isin(*rules.lapsing_segments)
        | (F.col("performance_status") == SLOW_MOVER)
        | (F.col("profitability_status") == UNPROFITABLE)
    )
    return lines.withColumn("needs_attention", null_safe_flag(needs_attention))


def with_high_value_flag(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Flag high-value lines from customers in the top segments."""
    is_high_value = F.col("order_value_category") == HIGH_VALUE
    is_top_segment = F.col("customer_segment").isin(*rules.best_segments)
    return lines.withColumn(
        "high_value_transaction", null_safe_flag(is_high_value & is_top_segment)
    )
