"""Audits that identify the records behind data quality failures and their revenue impact."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import sum_or_zero
from tallylake.operators.cleaning import mark_duplicates
from tallylake.operators.joins import KeySource, is_large, join_lookup, union_all
from tallylake.sources.files import materialize
from tallylake.sources.schemas import (
    SALES,
    SALES_AMOUNTS,
    SALES_KEY,
    SALES_FOREIGN_KEYS,
    Tables,
)

_LINE_SALES = "orderquantity * list_price"


def revenue_reconciliation(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stage's row count and `total_sales` sum, with changes from the previous stage."""
    totals = union_all(
        lines.agg(
            F.lit(name).alias("stage"),
            F.lit(position).alias("stage_order"),
            F.count("*").alias("row_count"),
            sum_or_zero("total_sales").alias("revenue"),
        )
        for position, (name, lines) in enumerate(stages.items(), start=1)
    )
    window = Window.orderBy("stage_order")
    return totals.withColumns(
        {
            "row_change": F.col("row_count") - F.lag("row_count").over(window),
            "revenue_change": F.col("revenue") - F.lag("revenue").over(window),
        }
    )


def find_conflicting_duplicates(sales: DataFrame) -> DataFrame:
    """Find business keys whose duplicates have different amounts, so it matters which is kept."""
    versions = sales.groupBy(*SALES_KEY, *SALES_AMOUNTS).agg(
        F.count("*").alias("copies")
    )
    return (
        versions.groupBy(*SALES_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min(F.expr(_LINE_SALES)).alias("lowest_sales"),
            F.max(F.expr(_LINE_SALES)).alias("highest_sales"),
        )
        .filter("versions > 1")
    )


def find_dimension_key_violations(sales: DataFrame, dimensions: Tables) -> DataFrame:
    """Find foreign keys that are missing or duplicated in their dimension, with their revenue.

    Expects `sales` to be deduplicated.
    """
    grain = ["dimension_table", "key_value"]
    key_structs = [
        F.struct(F.lit(fk.parent).alias(grain[0]), F.col(fk.column).alias(grain[1]))
        for fk in SALES_FOREIGN_KEYS
    ]
    referenced_keys = (
        sales.withColumn("sales", F.expr(_LINE_SALES))
        .select(F.inline(F.array(*key_structs)), "sales")
        .groupBy(*grain)
        .agg(F.count("*").alias("line_count"), sum_or_zero("sales").alias("revenue"))
    )
    dimension_key_counts = (
        union_all(
            dimensions[fk.parent].select(F.lit(fk.parent), fk.parent_key).toDF(*grain)
            for fk in SALES_FOREIGN_KEYS
        )
        .groupBy(*grain)
        .agg(F.count("*").alias("dimension_rows"))
    )
    return (
        referenced_keys.join(dimension_key_counts, grain, "left")
        .fillna({"dimension_rows": 0})
        .filter("dimension_rows != 1")
        .select(*grain, "dimension_rows", "line_count", "revenue")
    )


def find_duplicate_uploads(files: DataFrame) -> DataFrame:
    """Find byte-identical duplicate files, each with the first path that has the same content.

    Ingestion does not deduplicate files, and a duplicated dimension sheet multiplies revenue.
    """
    digests = materialize(
        files.filter(F.length("filebytes") > 0).select(
            "filepath", F.sha2("filebytes", 256).alias("sha256")
        )
    )
    digest_groups = digests.groupBy("sha256").agg(
        F.min("filepath").alias("copy_of"), F.count("*").alias("files_alike")
    )
    return (
        join_lookup(digests, digest_groups.filter("files_alike > 1"), "sha256")
        .filter("filepath != copy_of")
        .select("filepath", "copy_of", "files_alike", "sha256")
    )


def validate_lines(tables: Tables) -> DataFrame:
    """Return every raw sales line with its comma-separated quarantine `reasons` (null if valid).

    For a large dimension, lines are joined only to the keys missing from it, which are usually few
    enough to broadcast.
    """
    raw = tables[SALES]
    lines = mark_duplicates(raw)
    violations = {"duplicate": F.col("duplicate")}
    key_source = KeySource(raw)
    for fk, name in zip(
        SALES_FOREIGN_KEYS, ("product", "customer", "date"), strict=True
    ):
        keys = tables[fk.parent].select(fk.parent_key).distinct().toDF(fk.column)
        is_unknown = F.isnull(f"met_{name}")
        if is_large(tables[fk.parent]):
            referenced_keys = raw.select(fk.column).distinct()
            keys = materialize(
                referenced_keys.join(keys.hint("merge"), fk.column, "left_anti")
            )
            is_unknown = F.isnull(fk.column) | ~is_unknown
        lines = join_lookup(
            lines, keys.withColumn(f"met_{name}", F.lit(True)), fk.column, key_source
        )
        violations[f"unknown_{name}"] = is_unknown
    for amount_col, name in zip(
        SALES_AMOUNTS, ("quantity", "price", "cost"), strict=True
    ):
        violations[f"negative_{name}"] = F.col(amount_col) < 0
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in violations.items())
    )
    return lines.select(*raw.columns, F.nullif(reasons, F.lit("")).alias("reasons"))
