"""Data profiling, quality checks and audits of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators import audits, quality
from tallylake.operators.cleaning import dedup_sales
from tallylake.operators.lines import with_amounts, with_silver_names
from tallylake.plans import silver
from tallylake.plans.direct import RawSales
from tallylake.sources.files import materialize
from tallylake.sources.schemas import SALES, SALES_COLUMNS
from tallylake.sources.tables import read_table, read_tables, read_tables_as_stored
from tallylake.sources.warehouse import Warehouse


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and stored schema of each raw table, one row per column."""
    return quality.table_profile(read_tables_as_stored(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows by business key in each raw table."""
    return quality.duplicate_keys(read_tables(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile columns with nulls; sales lines are counted after deduplication, before filling."""
    tables = read_tables(spark, folder)
    return quality.null_profile({**tables, SALES: dedup_sales(tables[SALES])})


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct foreign keys with no matching row in the referenced dimension."""
    return quality.orphan_keys(read_tables(spark, folder))


def negative_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count deduplicated lines with a negative quantity, price or cost."""
    return quality.negative_values(
        dedup_sales(read_table(spark, folder, SALES).drop("gender"))
    )


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize referential integrity and value range checks; failures are logged, not raised."""
    summary = materialize(
        quality.validation_summary(
            orphan_keys(spark, folder), negative_values(spark, folder)
        )
    )
    quality.log_validation_failures(summary)
    return summary


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts and revenue across deduplication and dimension join fan-out."""
    sales = RawSales.read(spark, folder).for_several_passes()
    return audits.revenue_reconciliation(
        {
            "raw": with_amounts(with_silver_names(sales.raw)),
            "deduplicated": with_amounts(with_silver_names(sales.kept)),
            "unified": sales.unified(),
            "enriched": sales.enriched(),
        }
    )


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate sales lines with conflicting amounts."""
    return audits.find_conflicting_duplicates(read_table(spark, folder, SALES))


def dimension_key_faults(spark: SparkSession, folder: str) -> DataFrame:
    """List missing and duplicate dimension keys referenced by sales lines, for remediation."""
    tables = read_tables(spark, folder)
    return audits.find_dimension_key_violations(
        dedup_sales(tables[SALES].drop("gender")), tables
    )


def sales_quarantine(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write accepted and quarantined raw lines separately; return both with failure reasons."""
    tables = silver.quarantine(
        read_tables(spark, folder), warehouse or Warehouse.temporary(spark)
    )
    accepted = tables[silver.ACCEPTED].withColumn("status", F.lit("accepted"))
    quarantined = tables[silver.QUARANTINED].withColumn("status", F.lit("quarantined"))
    all_lines = accepted.unionByName(quarantined, allowMissingColumns=True)
    return all_lines.select(*SALES_COLUMNS, "status", "reasons")
