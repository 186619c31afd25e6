"""Data quality checks. Each takes one pass per table, returns a small report and drops no rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import safe_divide, sum_or_zero
from tallylake.functions.text import quoted
from tallylake.operators.joins import (
    KeySource,
    is_large,
    repartition_if_large,
    union_all,
)
from tallylake.rules import BusinessRules
from tallylake.sources.schemas import (
    CHECKED_FOREIGN_KEYS,
    KEYS,
    SALES,
    SALES_AMOUNTS,
    ForeignKey,
    Tables,
)

log = logging.getLogger(__name__)


def _per_column_aggregates(aggs: Mapping[str, Column], metric_name: str) -> Column:
    """Pack per-column aggregates into an array of structs, to be exploded into one row per column."""
    return F.array(
        *(
            F.struct(F.lit(column).alias("column_name"), agg.alias(metric_name))
            for column, agg in aggs.items()
        )
    ).alias("columns")


def table_profile(tables: Tables) -> DataFrame:
    """Return each column's position and data type, with its table's row and column counts."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        columns = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.lit(data_type).alias("data_type"),
            )
            for position, (column, data_type) in enumerate(table.dtypes, start=1)
        ]
        return table.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*columns)),
            "row_count",
            F.lit(len(columns)).alias("column_count"),
        )

    return union_all(profile_table(name, table) for name, table in tables.items())


def table_preview(
    table: DataFrame, limit: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, or arbitrary rows if no ordering is given."""
    return (table.orderBy(*order_by) if order_by else table).limit(limit)


def duplicate_keys(
    tables: Tables,
    keys: Mapping[str, Sequence[str]] = KEYS,
    deduplicated: Tables | None = None,
) -> DataFrame:
    """Count the rows, distinct keys and duplicates in each table; null counts as a key value.

    Tables that the caller provides in `deduplicated` are only counted, not shuffled again.
    """

    def count_keys(name: str, table: DataFrame) -> DataFrame:
        if deduplicated and name in deduplicated:
            distinct_keys = deduplicated[name]
            total = table.agg(F.count("*")).scalar()
        else:
            if is_large(table) and not KeySource(table).has_crowd(*keys[name]):
                table = repartition_if_large(table, keys[name], table)
            distinct_keys = table.groupBy(*keys[name]).count()
            total = sum_or_zero("count")
        return distinct_keys.agg(
            F.lit(name).alias("table_name"),
            total.alias("total"),
            F.count("*").alias("distinct_keys"),
        )

    counts = union_all(count_keys(name, table) for name, table in tables.items())
    return counts.withColumn("duplicates", F.col("total") - F.col("distinct_keys"))


def require_unique_keys(tables: Tables) -> None:
    """Raise `ValueError` on duplicate keys, to fail fast rather than double-count revenue."""
    violations = duplicate_keys(tables).filter("duplicates > 0").collect()
    if violations:
        details = ", ".join(
            f"{row.table_name} ({row.duplicates})" for row in violations
        )
        raise ValueError(f"repeated keys in {details}")


def require_unique_dimensions(tables: Tables, rules: BusinessRules) -> None:
    """Apply `require_unique_keys` to the raw dimension tables, if enabled in `rules`."""
    if rules.require_unique_dimensions:
        require_unique_keys(
            {name: table for name, table in tables.items() if name != SALES}
        )


def null_profile(tables: Tables) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""

    def count_nulls(name: str, table: DataFrame) -> DataFrame:
        null_counts = {
            column: F.expr(f"count_if({quoted(column)} IS NULL)")
            for column in table.columns
        }
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            _per_column_aggregates(null_counts, "null_count"),
        )

    return (
        union_all(count_nulls(name, table) for name, table in tables.items())
        .select("table_name", "row_count", F.inline("columns"))
        .filter("null_count > 0")
        .withColumn("null_pct", safe_divide("100 * null_count", "row_count"))
        .drop("row_count")
    )


def orphan_keys(
    tables: Tables, foreign_keys: Iterable[ForeignKey] = CHECKED_FOREIGN_KEYS
) -> DataFrame:
    """Count each foreign key's distinct values missing from its parent table; null is one orphan."""

    def count_orphans(foreign_key: ForeignKey) -> DataFrame:
        child_keys = tables[foreign_key.child].select(foreign_key.column).distinct()
        parent_keys = tables[foreign_key.parent].select(
            F.col(foreign_key.parent_key).alias(foreign_key.column)
        )
        return child_keys.join(parent_keys, foreign_key.column, "left_anti").agg(
            F.lit(foreign_key.child).alias("child_table"),
            F.lit(foreign_key.column).alias("key_column"),
            F.count("*").alias("orphan_count"),
        )

    return union_all(map(count_orphans, foreign_keys))


def negative_values(df: DataFrame, columns: Sequence[str] = SALES_AMOUNTS) -> DataFrame:
    """Count the negative values in each column; zero and null are valid."""
    negative_counts = {column: F.count_if(F.col(column) < 0) for column in columns}
    return df.agg(_per_column_aggregates(negative_counts, "negative_count")).select(
        F.inline("columns")
    )


def validation_summary(
    orphan_report: DataFrame, negative_report: DataFrame
) -> DataFrame:
    """Summarize the `orphan_keys` and `negative_values` reports as one pass/fail row each."""
    checks = (
        ("referential_integrity", orphan_report, "orphan_count"),
        ("data_ranges", negative_report, "negative_count"),
    )
    return union_all(
        report.agg(
            F.lit(name).alias("check_name"), sum_or_zero(column).alias("violations")
        )
        for name, report, column in checks
    ).withColumn("passed", F.col("violations") == 0)


def log_validation_failures(summary: DataFrame) -> None:
    """Log each failed check in a `validation_summary`, which has only two rows to collect."""
    for check in summary.filter("NOT passed").collect():
        log.warning(
            "check %s failed with %d violations", check.check_name, check.violations
        )
