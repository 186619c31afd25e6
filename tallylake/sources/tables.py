"""Read the raw tables and conform them to their declared schemas."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallylake.functions.text import quoted
from tallylake.session import run_concurrently
from tallylake.sources.schemas import FEED, FEED_SCHEMA, SCHEMAS, Tables

log = logging.getLogger(__name__)

# Column metadata key for a bronze column's original sheet header.
HEADER = "header"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a raw table or has an incompatible type."""


def table_path(folder: str, name: str) -> str:
    """Return a table's path in a source folder: a Parquet file or a folder of Parquet files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the fact table and its six dimensions with their declared schemas."""
    return {name: read_table(spark, folder, name) for name in SCHEMAS}


def read_tables_as_stored(spark: SparkSession, folder: str) -> Tables:
    """Read the fact table and its six dimensions, inferring their schemas from the files."""
    return run_concurrently(
        spark,
        {
            name: partial(spark.read.parquet, table_path(folder, name))
            for name in SCHEMAS
        },
    )


def read_checked_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the fact table and its six dimensions, validated against their declared schemas."""
    return conform_tables(read_tables_as_stored(spark, folder))


def write_tables(tables: Tables, folder: str) -> str:
    """Write source tables to `folder` and return its path. The tables must not already exist."""
    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))
    return folder


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed of new and corrected sales lines with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, FEED))


def conform_tables(tables: Tables) -> Tables:
    """Validate the seven raw tables and cast each to its declared schema."""
    return {
        name: conform(tables[name], schema, name) for name, schema in SCHEMAS.items()
    }


def conform(
    df: DataFrame, schema: StructType, name: str, strict: bool = True
) -> DataFrame:
    """Select the declared columns case-insensitively and cast them to the declared types.

    Extra columns are dropped, amounts are rounded to cents, and values that can't be cast become
    null. A column that is missing or has an incompatible type raises `SchemaMismatch`. With
    `strict=False`, it is logged and filled with nulls instead.
    """
    candidates = {
        target_field.name: [
            _cast_column(source_field, target_field.dataType)
            for source_field in df.schema
            if _normalize_column_name(source_field) == target_field.name
            and _is_convertible(source_field.dataType, target_field.dataType)
        ]
        for target_field in schema
    }
    missing_columns = [
        field.simpleString() for field in schema if not candidates[field.name]
    ]
    if missing_columns:
        message = f"{name} has no column that can serve as {', '.join(missing_columns)}"
        if strict:
            raise SchemaMismatch(message)
        log.warning(message)
    return df.select(
        [
            F.coalesce(*candidates[field.name], F.lit(None).cast(field.dataType)).alias(
                field.name
            )
            for field in schema
        ]
    )


def _normalize_column_name(field: StructField) -> str:
    return field.metadata.get(HEADER, field.name).replace(" ", "_").lower()


def _is_convertible(source_type: DataType, target_type: DataType) -> bool:
    if StringType() in (source_type, target_type):
        return True
    if isinstance(target_type, DateType):
        return isinstance(source_type, (DateType, TimestampType, TimestampNTZType))
    return isinstance(source_type, NumericType) and isinstance(target_type, NumericType)


def _cast_column(source_field: StructField, target_type: DataType) -> Column:
    value = F.col(quoted(source_field.name))
    if isinstance(source_field.dataType, FractionalType):
        integer_value = F.when(
            value.try_cast("bigint") == value, value.try_cast("bigint")
        )
        if isinstance(target_type, LongType):
            return integer_value
        if isinstance(target_type, StringType):
            return F.coalesce(integer_value.cast("string"), value.cast("string"))
    return (
        value if source_field.dataType == target_type else value.try_cast(target_type)
    )
