"""Enrichment of sales lines with customer and product attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.operators.joins import (
    is_broadcastable,
    join_lookup,
    join_bucketed,
    measure_table_sizes,
)
from tallylake.operators.lines import (
    CALENDAR_COLUMNS,
    FLAG_COLUMNS,
    PROFITABILITY_COLUMNS,
    with_attention_flag,
    with_calendar,
    with_high_value_flag,
    with_profitability,
)
from tallylake.operators.snowflake import UNIFIED_COLUMNS, get_key_source
from tallylake.rules import DEFAULT_RULES, BusinessRules

SEGMENT_COLUMNS = (
    "total_orders",
    "lifetime_value",
    "avg_order_value",
    "days_since_last_purchase",
    "customer_tenure_days",
    "rfm_score",
    "customer_segment",
)
CLASS_COLUMNS = ("abc_classification", "performance_status", "revenue_contribution_pct")
ENRICHED_COLUMNS = (
    *UNIFIED_COLUMNS,
    *PROFITABILITY_COLUMNS,
    *CALENDAR_COLUMNS,
    *SEGMENT_COLUMNS,
    *CLASS_COLUMNS,
    *FLAG_COLUMNS,
)
ALL_PARTITIONS = 2**31 - 1


def build_enrichment_lookups(
    customers: DataFrame | None, products: DataFrame | None
) -> dict[str, DataFrame]:
    """Return lookup tables for segmented `customers` and classified `products`, by join key."""
    lookup_specs = {
        "customer_key": (customers, SEGMENT_COLUMNS),
        "product_key": (products, CLASS_COLUMNS),
    }
    return {
        key: df.select(key, *columns)
        for key, (df, columns) in lookup_specs.items()
        if df is not None
    }


def enrich(
    unified: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
    bucketed: DataFrame | None = None,
) -> DataFrame:
    """Add profitability, calendar, customer segment, product class and flag columns to each line.

    Null join keys never match, and a product with multiple rows in `products` duplicates its lines.
    The joins run first so that derived columns are never shuffled. `bucketed` holds the same lines
    bucketed by customer, which allows joining a large customer table without a shuffle.
    """
    lines = unified
    key_source = get_key_source(unified)
    lookups = build_enrichment_lookups(customers, products)
    measure_table_sizes([*lookups.values()])
    if bucketed is not None and not is_broadcastable(lookups["customer_key"]):
        lines = join_bucketed(
            unified, bucketed, lookups.pop("customer_key"), "customer_key"
        )
    for key, lookup in lookups.items():
        lines = join_lookup(lines, lookup, key, key_source)
    return with_line_rules(lines, rules)


def with_line_rules(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add profitability and calendar columns, plus flags whose segment and class inputs exist."""
    input_columns = set(lines.columns)
    if input_columns.issuperset((*UNIFIED_COLUMNS, *SEGMENT_COLUMNS, *CLASS_COLUMNS)):
        # This coalesce merges no partitions. It stops whole-stage codegen from fusing the joins and
        # rules for this many columns into one method, which would be too large to compile on the JVM.
        lines = lines.coalesce(ALL_PARTITIONS)
    lines = with_calendar(with_profitability(lines, rules), rules)
    if input_columns.issuperset(SEGMENT_COLUMNS):
        lines = with_high_value_flag(lines, rules)
        if input_columns.issuperset(CLASS_COLUMNS):
            lines = with_attention_flag(lines, rules)
    available_columns = set(lines.columns)
    return lines.select(
        *(column for column in ENRICHED_COLUMNS if column in available_columns)
    )
