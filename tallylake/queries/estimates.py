"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import sketches
from tallylake.operators.products import product_metrics
from tallylake.plans.direct import Detail, RawSales
from tallylake.rules import DEFAULT_RULES, BusinessRules
from tallylake.sources.files import materialize
from tallylake.sources.warehouse import Warehouse


def approx_unique_customers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct customers per month, per year and overall."""
    warehouse = warehouse or Warehouse.temporary(spark)
    unified = RawSales.read(spark, folder).unified(Detail.PRODUCT)
    monthly_sketches = sketches.monthly_customer_sketches(unified)
    return sketches.unique_customers(
        warehouse.gold.write("monthly_customer_sketches", monthly_sketches)
    )


def approx_line_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate line value percentiles for each category."""
    return sketches.line_value_percentiles(
        RawSales.read(spark, folder).unified(Detail.PRODUCT)
    )


def approx_rfm_quintiles(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate quintile boundaries of recency, frequency and monetary value over all customers."""
    return sketches.rfm_quantiles(RawSales.read(spark, folder, rules).customers())


def approx_abc_cutoffs(
    spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the revenue thresholds for classes A and B without ranking all products."""
    metrics = product_metrics(
        RawSales.read(spark, folder, rules).unified(Detail.PRODUCT)
    )
    return sketches.abc_cutoffs(
        materialize(metrics.select("total_revenue")), rules.abc_cuts
    )
