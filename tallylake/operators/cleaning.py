"""Sales line deduplication and text normalization for dimension tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.text import title_cased, trimmed, upper_cased
from tallylake.operators.joins import (
    SALTED_KEY,
    KeySource,
    repartition_with_salt,
    is_large,
)
from tallylake.rules import UNKNOWN
from tallylake.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    PRODUCTS,
    REGIONS,
    SALES,
    SALES_AMOUNTS,
    SALES_KEY,
    SUBCATEGORIES,
    Tables,
)

# Silver-layer normalization function for each text column, by dimension table.
TEXT_NORMALIZERS = {
    CUSTOMERS: {
        "customername": trimmed,
        "gender": upper_cased,
        "maritalstatus": upper_cased,
    },
    REGIONS: {"city": trimmed, "region": trimmed, "country": trimmed},
    PRODUCTS: {"product_name": trimmed, "color": title_cased},
    SUBCATEGORIES: {"productsubcategoryname": trimmed},
    CATEGORIES: {"productcategoryname": trimmed},
}
SALES_DEFAULTS = {"gender": UNKNOWN}

# Deduplication keeps the first row ordered by these columns, ascending with nulls last.
DEDUP_ORDER_COLUMNS = (*SALES_AMOUNTS, "gender")
CUSTOMER_FIRST_KEY = tuple(sorted(SALES_KEY, key=lambda key: key != "customerkey"))


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key in the given order, treating null as a regular key value.

    Spark also applies the rank filter before the shuffle, so a key with millions of duplicates
    shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def dedup_sales(sales: DataFrame) -> DataFrame:
    """Deterministically deduplicate sales lines by business key.

    Gender only breaks ties between duplicates with equal amounts, so callers that don't need it can
    drop it first to keep it out of the shuffle. Each output partition is sorted by customer, which
    makes downstream joins and aggregations by customer cheaper and stored fact tables much smaller.
    """
    lines, keys = colocate_duplicates(sales, sales)
    return dedup_by_key(lines, keys, _dedup_order(sales)).drop(SALTED_KEY)


def dedup_within_buckets(bucketed_lines: DataFrame) -> DataFrame:
    """Deduplicate lines already bucketed by part of their key, preserving the partitioning.

    Keeps the same rows as `dedup_sales`.
    """
    return dedup_by_key(
        bucketed_lines, (SALTED_KEY, *CUSTOMER_FIRST_KEY), _dedup_order(bucketed_lines)
    )


def mark_duplicates(sales: DataFrame) -> DataFrame:
    """Add a `duplicate` flag that is false only for the lines `dedup_sales` keeps.

    If a key may have too many duplicates to rank in one task, duplicates are found by subtracting
    the deduplicated lines from the input.
    """
    lines, keys = colocate_duplicates(sales, sales)
    if SALTED_KEY in keys:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*_dedup_order(sales))
        )
        return lines.withColumn("duplicate", row_number > 1).drop(SALTED_KEY)
    deduplicated = dedup_by_key(sales, keys, _dedup_order(sales))
    return deduplicated.withColumn("duplicate", F.lit(False)).union(
        sales.exceptAll(deduplicated).withColumn("duplicate", F.lit(True))
    )


def colocate_duplicates(
    lines: DataFrame, source_table: DataFrame
) -> tuple[DataFrame, Sequence[str]]:
    """Prepare `lines` from `source_table` for grouping by business key.

    Returns the lines and the grouping columns. Large inputs are repartitioned by customer into
    bounded partitions and gain a `SALTED_KEY` column, so they need only one in-memory sort. Sorting
    before the shuffle is only worthwhile when a key has millions of duplicates.
    """
    key_source = KeySource(source_table.select(*SALES_KEY))
    if not is_large(source_table) or key_source.has_crowd(*SALES_KEY):
        return lines, CUSTOMER_FIRST_KEY
    return repartition_with_salt(lines, "customerkey", key_source), (
        SALTED_KEY,
        *CUSTOMER_FIRST_KEY,
    )


def partition_by_customer(lines: DataFrame, source_table: DataFrame) -> DataFrame:
    """Repartition and sort distinct `lines` by customer if their `source_table` is large.

    Salting keeps the partition sizes bounded.
    """
    if not is_large(source_table):
        return lines
    repartitioned = repartition_with_salt(
        lines, "customerkey", KeySource(source_table.select(*SALES_KEY))
    )
    return repartitioned.drop(SALTED_KEY).sortWithinPartitions("customerkey")


def _dedup_order(sales: DataFrame) -> list[Column]:
    return [
        F.asc_nulls_last(column)
        for column in DEDUP_ORDER_COLUMNS
        if column in sales.columns
    ]


def fill_nulls(
    df: DataFrame, defaults: Mapping[str, str] = SALES_DEFAULTS
) -> DataFrame:
    """Fill nulls with per-column defaults, leaving empty strings unchanged."""
    return df.fillna(dict(defaults))


def clean_sales_lines(sales: DataFrame) -> DataFrame:
    """Deduplicate sales lines by business key, then fill in missing gender values."""
    return fill_nulls(dedup_sales(sales))


def standardize_text(
    df: DataFrame, normalizers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Apply each normalization function to its column."""
    return df.withColumns(
        {column: normalize(column) for column, normalize in normalizers.items()}
    )


def clean_dimensions(tables: Tables) -> dict[str, DataFrame]:
    """Normalize text in dimension tables, preserving duplicate rows, duplicate keys and nulls."""
    return {
        name: (
            standardize_text(df, TEXT_NORMALIZERS[name])
            if name in TEXT_NORMALIZERS
            else df
        )
        for name, df in tables.items()
        if name != SALES
    }
