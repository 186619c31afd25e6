"""Customer trends over time: segment history, segment migration and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import safe_divide, sum_or_zero
from tallylake.functions.dates import month_index, month_start, subtract_months
from tallylake.operators.customers import dated_customer_lines, with_segment
from tallylake.rules import DEFAULT_RULES, BusinessRules


def segment_history(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES, months: int = 48
) -> DataFrame:
    """Compute month-end segment size and value for `months` months through the reporting month.

    The lines are scanned once and aggregated to one row per customer and active month. Running
    totals give a customer snapshot for each active month, which is forward-filled until the next.
    """
    last_month = month_index(F.lit(rules.reporting_date))
    month = F.greatest(month_index(F.col("order_date")), last_month - months + 1)
    active_months = (
        dated_customer_lines(lines)
        .filter(month <= last_month)
        .groupBy("customer_key", month.alias("month"))
        .agg(
            F.count("order_number").alias("orders"),
            F.sum("total_sales").alias("sales"),
            F.max("order_date").alias("last_purchase_date"),
        )
    )
    customer_window = Window.partitionBy("customer_key").orderBy("month")
    snapshots = active_months.withColumns(
        {
            "total_orders": F.sum("orders").over(customer_window),
            "lifetime_value": F.sum("sales").over(customer_window),
            "until": F.coalesce(F.lead("month").over(customer_window) - 1, last_month),
        }
    )
    month_ends = (
        snapshots.withColumn("month", F.explode(F.sequence("month", "until")))
        .withColumn("as_of", F.last_day(month_start(F.col("month"))))
        .withColumn(
            "days_since_last_purchase", F.datediff("as_of", "last_purchase_date")
        )
    )
    return (
        with_segment(month_ends, rules)
        .groupBy("as_of", "customer_segment")
        .agg(
            F.count("*").alias("customer_count"),
            sum_or_zero("lifetime_value").alias("segment_value"),
        )
    )


def _customer_snapshot_at(as_of: date) -> Column:
    """Build an aggregate struct of a customer's RFM metrics from lines on or before `as_of`."""

    def mask_after_cutoff(column: str) -> Column:
        return F.when(F.col("order_date") <= as_of, F.col(column))

    return F.struct(
        F.count(mask_after_cutoff("order_number")).alias("total_orders"),
        F.sum(mask_after_cutoff("total_sales")).alias("lifetime_value"),
        F.datediff(F.lit(as_of), F.max(mask_after_cutoff("order_date"))).alias(
            "days_since_last_purchase"
        ),
    )


def _snapshot_to_segment(
    customers: DataFrame, column: str, rules: BusinessRules
) -> DataFrame:
    """Replace a snapshot column with its segment, or null if the customer had no purchases yet."""
    segmented = with_segment(customers.select("*", f"{column}.*"), rules)
    segment = F.when(F.isnotnull("days_since_last_purchase"), F.col("customer_segment"))
    return segmented.withColumn(column, segment).select(*customers.columns)


def segment_migration(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES, months: int = 12
) -> DataFrame:
    """Compute the customer count and period revenue for each segment transition.

    Compares each customer's segment at the reporting date with that `months` months earlier.
    """
    start = subtract_months(rules.reporting_date, months)
    end = rules.reporting_date
    customers = (
        dated_customer_lines(lines)
        .filter(F.col("order_date") <= end)
        .groupBy("customer_key")
        .agg(
            _customer_snapshot_at(start).alias("from_segment"),
            _customer_snapshot_at(end).alias("to_segment"),
            F.sum(F.when(F.col("order_date") > start, F.col("total_sales"))).alias(
                "spent"
            ),
        )
    )
    for column in "from_segment", "to_segment":
        customers = _snapshot_to_segment(customers, column, rules)
    return customers.groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("customer_count"),
        sum_or_zero("spent").alias("period_revenue"),
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts by month of first purchase."""
    active_months = (
        dated_customer_lines(lines)
        .groupBy("customer_key", month_index(F.col("order_date")).alias("month"))
        .agg(F.sum("total_sales").alias("sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_key")))
    )
    cohorts = active_months.groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers"), sum_or_zero("sales").alias("revenue")
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return cohorts.withColumn("cohort_size", cohort_size).select(
        month_start(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_size",
        "active_customers",
        safe_divide("100 * active_customers", "cohort_size").alias("retention_pct"),
        "revenue",
    )
