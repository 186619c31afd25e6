"""The silver layer: validated, cleaned and classified sales lines, and the cleaned dimensions.

The jobs expect raw tables conformed to their declared schemas; see `sources.tables.conform_tables`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallylake.operators import audits, customers, insights, products, quality, trends
from tallylake.operators.cleaning import clean_dimensions
from tallylake.operators.enrichment import enrich
from tallylake.operators.joins import KeySource
from tallylake.operators.snowflake import DeduplicatedLines, Snowflake, get_key_source
from tallylake.rules import DEFAULT_RULES, BusinessRules
from tallylake.session import run_concurrently
from tallylake.sources import schemas
from tallylake.sources.files import materialize, storing_job
from tallylake.sources.schemas import SALES, Tables
from tallylake.sources.warehouse import Warehouse

UNIFIED = "fact_sales_unified"
ENRICHED = "fact_sales_enriched"
ACCEPTED = "accepted_sales_lines"
QUARANTINED = "quarantined_sales_lines"
DIMENSIONS = {
    "dim_customer": schemas.CUSTOMERS,
    "dim_region": schemas.REGIONS,
    "dim_product": schemas.PRODUCTS,
    "dim_product_subcategory": schemas.SUBCATEGORIES,
    "dim_product_category": schemas.CATEGORIES,
    "dim_date": schemas.DATES,
}
TABLES = (UNIFIED, ENRICHED, *DIMENSIONS)


class Classification(NamedTuple):
    """Customer segments and product classes computed from the same unified fact table."""

    customers: DataFrame
    products: DataFrame


def refresh(
    raw_tables: Tables,
    warehouse: Warehouse,
    rules: BusinessRules = DEFAULT_RULES,
    clean_lines: DataFrame | None = None,
    deduped_lines: DataFrame | None = None,
) -> Tables:
    """Build and return all eight silver tables, and write the quality and business reports.

    If given, the fact tables are built from `clean_lines`, which must already be materialized
    (e.g. after merging a feed). The quality reports always describe the raw tables. Pass
    `deduped_lines` if the deduplicated raw sales lines are already materialized.
    """
    quality.require_unique_dimensions(raw_tables, rules)
    with storing_job(warehouse.spark):
        dimensions = clean_dimensions(raw_tables)
        deduped = (
            _materialize_deduplicated_lines(raw_tables)
            if deduped_lines is None
            else DeduplicatedLines(deduped_lines, get_key_source(deduped_lines))
        )
        fact_lines, key_source = (
            (deduped.dealt, deduped.origin)
            if clean_lines is None
            else (clean_lines, None)
        )
        jobs = {
            "facts": lambda: refresh_facts(
                fact_lines, dimensions, warehouse, rules, key_source
            ),
            "quality": lambda: write_quality_reports(
                deduped.rows, raw_tables, warehouse
            ),
            "dimensions": lambda: write_dimensions(raw_tables, warehouse),
        }
        run_concurrently(warehouse.spark, jobs)
    return read_silver_tables(warehouse)


def _materialize_deduplicated_lines(raw_tables: Tables) -> DeduplicatedLines:
    return DeduplicatedLines.of(
        raw_tables[SALES], Snowflake.of(clean_dimensions(raw_tables)).first_shuffle_key
    ).stored()


def refresh_facts(
    deduped_lines: DataFrame,
    dimensions: Tables,
    warehouse: Warehouse,
    rules: BusinessRules = DEFAULT_RULES,
    key_source: KeySource | None = None,
) -> None:
    """Write the unified and enriched fact tables and the business reports from `deduped_lines`."""
    write_unified(deduped_lines, dimensions, warehouse, key_source)
    with storing_job(warehouse.spark):
        classification = classify(warehouse, rules)
        jobs = {
            "fact": lambda: write_enriched(warehouse, classification, rules),
            "reports": lambda: write_business_reports(warehouse, classification, rules),
        }
        run_concurrently(warehouse.spark, jobs)


def refresh_unified(raw_tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Validate the raw tables and write the unified fact table.

    Failed checks log a warning and do not drop any rows.
    """
    with storing_job(warehouse.spark):
        deduped = _materialize_deduplicated_lines(raw_tables)
        dimensions = clean_dimensions(raw_tables)
        jobs = {
            "fact": lambda: write_unified(
                deduped.dealt, dimensions, warehouse, deduped.origin
            ),
            "quality": lambda: write_quality_reports(
                deduped.rows, raw_tables, warehouse
            ),
        }
        return run_concurrently(warehouse.spark, jobs)["fact"]


def quarantine(raw_tables: Tables, warehouse: Warehouse) -> Tables:
    """Write valid raw lines to the accepted table and quarantine the rest with failure reasons."""
    with storing_job(warehouse.spark):
        validated = materialize(audits.validate_lines(raw_tables))
        return warehouse.silver.write_all(
            {
                ACCEPTED: validated.filter("reasons IS NULL").drop("reasons"),
                QUARANTINED: validated.filter("reasons IS NOT NULL"),
            }
        )


def refresh_enriched(
    warehouse: Warehouse, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the enriched fact table from the stored unified fact table."""
    with storing_job(warehouse.spark):
        return write_enriched(warehouse, classify(warehouse, rules), rules)


def read_silver_tables(warehouse: Warehouse) -> Tables:
    """Read all eight silver tables."""
    return {name: warehouse.silver.read(name) for name in TABLES}


def read_dimensions(warehouse: Warehouse) -> Tables:
    """Read the cleaned dimensions, keyed by raw table name."""
    return {source: warehouse.silver.read(name) for name, source in DIMENSIONS.items()}


def write_dimensions(raw_tables: Tables, warehouse: Warehouse) -> Tables:
    """Write the five cleaned dimensions and the unchanged date dimension."""
    cleaned = clean_dimensions(raw_tables)
    renamed = {name: cleaned[source] for name, source in DIMENSIONS.items()}
    return warehouse.silver.write_all(renamed)


def write_unified(
    deduped_lines: DataFrame,
    dimensions: Tables,
    warehouse: Warehouse,
    key_source: KeySource | None = None,
) -> DataFrame:
    """Join `deduped_lines` to the cleaned `dimensions` and write the unified fact table."""
    return write_unified_from_derived(
        deduped_lines,
        Snowflake.of(dimensions),
        key_source or get_key_source(deduped_lines),
        warehouse,
    )


def write_unified_from_derived(
    deduped_lines: DataFrame,
    snowflake: Snowflake,
    key_source: KeySource,
    warehouse: Warehouse,
) -> DataFrame:
    """Like `write_unified`, but for unmaterialized lines derived from `key_source`."""
    if not (warehouse.silver.allows_buckets and snowflake.has_many_customers):
        return warehouse.silver.write(
            UNIFIED, snowflake.unify(deduped_lines, key_source)
        )
    # The narrow rows are shuffled by customer anyway. Bucketing avoids reshuffling the wide rows.
    layer = warehouse.silver.in_buckets(key_source.tasks, "customer_key")
    return layer.write(UNIFIED, snowflake.unify_into_buckets(deduped_lines, key_source))


def classify(
    warehouse: Warehouse, rules: BusinessRules = DEFAULT_RULES
) -> Classification:
    """Materialize customer segments and product classes from the stored unified fact table."""
    unified = warehouse.silver.read(UNIFIED)
    metrics = products.product_metrics(unified)
    jobs = {
        "customers": lambda: materialize(customers.segment_customers(unified, rules)),
        "products": lambda: materialize(products.classify_products(metrics, rules)),
    }
    return Classification(**run_concurrently(warehouse.spark, jobs))


def write_enriched(
    warehouse: Warehouse,
    classification: Classification,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the enriched fact table.

    Extends the unified fact table with line-level rules, calendar attributes, customer segments,
    product classes and flags.
    """
    unified = warehouse.silver.read(UNIFIED)
    bucketed = warehouse.silver.read_buckets(UNIFIED)
    enriched = enrich(unified, *classification, rules, bucketed)
    return warehouse.silver.write(ENRICHED, enriched)


def write_quality_reports(
    deduped_lines: DataFrame, raw_tables: Tables, warehouse: Warehouse
) -> Tables:
    """Write the five data quality reports and log warnings for failed checks.

    Duplicates are counted in the raw tables; the other reports use `deduped_lines` for sales.
    """
    deduped_tables = {**raw_tables, SALES: deduped_lines}
    reports = warehouse.reports.write_all(
        {
            "duplicate_keys": quality.duplicate_keys(
                raw_tables, deduplicated={SALES: deduped_lines}
            ),
            "null_profile": quality.null_profile(deduped_tables),
            "orphan_keys": quality.orphan_keys(deduped_tables),
            "negative_values": quality.negative_values(deduped_lines),
        }
    )
    summary = quality.validation_summary(
        reports["orphan_keys"], reports["negative_values"]
    )
    reports["validation_summary"] = warehouse.reports.write(
        "validation_summary", summary
    )
    quality.log_validation_failures(reports["validation_summary"])
    return reports


def write_business_reports(
    warehouse: Warehouse,
    classification: Classification,
    rules: BusinessRules = DEFAULT_RULES,
) -> Tables:
    """Write the segment and ABC distributions, top products, YoY growth and seasonal sales."""
    unified = warehouse.silver.read(UNIFIED)
    return warehouse.reports.write_all(
        {
            "segment_distribution": customers.segment_distribution(
                classification.customers
            ),
            "abc_distribution": products.abc_distribution(classification.products),
            "top_products": products.top_products(classification.products),
            "yoy_growth": trends.yoy_growth(unified),
            "seasonal_sales": trends.seasonal_sales(unified, rules),
        }
    )


def write_insights(
    warehouse: Warehouse, rules: BusinessRules = DEFAULT_RULES
) -> Tables:
    """Write the final summary reports from the stored enriched fact table."""
    enriched = warehouse.silver.read(ENRICHED)
    return warehouse.reports.write_all(
        {
            "business_insights": insights.business_insights(enriched, rules),
            "segment_performance": insights.segment_performance(enriched),
            "category_performance": insights.category_performance(enriched),
            "top_cities": insights.top_cities(enriched),
        }
    )
