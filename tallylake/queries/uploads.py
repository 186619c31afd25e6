"""Queries for inspecting uploaded workbooks before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import audits
from tallylake.sources import workbooks
from tallylake.sources.schemas import PRODUCTS


def workbook_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """List each workbook's sheets with their sizes, and any unreadable files."""
    return workbooks.list_sheets(
        workbooks.decode(workbooks.read_archive(spark, folder))
    )


def workbook_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the table names, column names and column types used to ingest the workbooks."""
    decoded = workbooks.decode(workbooks.read_archive(spark, folder))
    return workbooks.infer_columns(decoded).drop("usual_position")


def workbook_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the product sheet of every workbook into one table with an inferred schema."""
    return workbooks.read_sheet(workbooks.read_archive(spark, folder), PRODUCTS)


def copied_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact duplicate uploads, whose rows would be ingested twice."""
    return audits.find_duplicate_uploads(workbooks.read_archive(spark, folder))
