"""Mergeable quantile sketches with bounded relative error, stored as DataFrame rows.

A sketch counts values in buckets whose bounds grow geometrically (Masson et al., "DDSketch").
Merging sums the bucket counts, so sketches of partitions, sources or days combine exactly and in
any order. A sketch has at most about 230 rows per order of magnitude, regardless of input size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count a non-negative column's values by `keys` and `bucket`. Zeros go in the null bucket."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.log(BUCKET_GROWTH_FACTOR, value_col))
    ).alias("bucket")
    return df.filter(F.isnotnull(value_col)).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total `count` and one quantile column per name in `probabilities`.

    Each quantile is the smallest bucket value whose cumulative fraction reaches the probability.
    """
    window = Window.partitionBy(*keys)
    cdf = sketches.select(
        *keys,
        "count",
        (
            F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
        ).alias("share"),
        F.coalesce(
            2
            * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket")
            / (BUCKET_GROWTH_FACTOR + 1),
            F.lit(0.0),
        ).alias("value"),
    )
    return cdf.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(
            F.min(F.when(F.col("share") >= probability, F.col("value"))).alias(name)
            for name, probability in probabilities.items()
        ),
    )
