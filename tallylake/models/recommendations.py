"""Item-to-item recommendations based on sliding-window co-occurrence in purchase histories.

Every step is linear in the size of the purchase history. Customers are never scored against the
whole catalogue, and histories are never expanded into all product pairs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.joins import join_lookup, repartition_if_large, union_all
from tallylake.operators.ranking import Ranking
from tallylake.session import run_concurrently, shuffle_partitions
from tallylake.sources.files import ScratchSpace, materialize

# Smoothing term added to a product's buyer count to lower the confidence of low-support rules.
PRIOR_BUYERS = 10


def product_recommendations(
    lines: DataFrame,
    cutoff: date,
    top_k: int = 5,
    context_size: int = 3,
    min_support: int = 3,
    min_confidence: float = 0.05,
    block_size: int = 1000,
) -> DataFrame:
    """Return the `top_k` products that each customer had not bought by `cutoff`, ranked by score.

    Two products co-occur if they are at most `context_size` positions apart in a purchase history.
    A rule A -> B requires a co-occurrence for at least `min_support` of A's buyers and a fraction
    `min_confidence` of them, so each product has at most `2 * context_size / min_confidence` rules.
    Overall popularity breaks ties and provides fallback candidates, so a list is short only if the
    customer has bought nearly everything. `block_size` sets how many rows of a history one task
    processes and does not affect the result.
    """
    if block_size < context_size:
        raise ValueError("a block must hold at least the context")
    spark = lines.sparkSession
    history = materialize(
        lines.filter(F.col("order_date") <= cutoff)
        .dropna(subset=["customer_key", "product_key"])
        .groupBy("customer_key", "product_key")
        .agg(F.datediff(F.lit(cutoff), F.min("order_date")).alias("days_owned"))
    )
    with ScratchSpace(spark) as scratch:
        per_product = history.groupBy("product_key").agg(F.count("*").alias("buyers"))
        buyer_counts = scratch.materialize(per_product)
        pair_counts = _count_cooccurrences(history, context_size, block_size).filter(
            F.col("times") >= min_support
        )
        jobs = {
            "near": lambda: scratch.materialize(pair_counts),
            "popularity": lambda: materialize(_rank_by_popularity(buyer_counts)),
        }
        model = run_concurrently(spark, jobs)
        rules = materialize(
            _association_rules(model["near"], buyer_counts, min_confidence)
        )
    rule_matches = join_lookup(history, rules, "product_key", how="inner")
    fallback_ranks = _fallback_ranks(history, top_k, block_size)
    fallbacks = join_lookup(fallback_ranks, model["popularity"], "place", how="inner")
    return _top_unpurchased_products(history, rule_matches, fallbacks, top_k)


def _count_cooccurrences(
    history: DataFrame, context_size: int, block_size: int
) -> DataFrame:
    """Count the purchase histories in which each product pair (`low`, `high`) co-occurs.

    Each history is numbered chronologically and split into consecutive blocks. Each block overlaps
    the next by `context_size` rows, so that no pair is lost at a block boundary.
    """
    oldest_first = Ranking(
        "days_owned", ["draw", "product_key"], "position", ["customer_key"]
    )
    numbered = oldest_first.apply(
        history.withColumn("draw", F.xxhash64("customer_key", "product_key"))
    )
    primary_block = f"(position - 1) DIV {block_size}"
    first_block = f"greatest(position - 1 - {context_size}, 0) DIV {block_size}"
    window = Window.partitionBy("customer_key", "block").orderBy("position")
    next_products = F.array(
        *(F.lead("product_key", n).over(window) for n in range(1, context_size + 1))
    )
    blocks = numbered.selectExpr(
        "*", f"explode(sequence({first_block}, {primary_block})) AS block"
    )
    return (
        repartition_if_large(blocks, ["customer_key", "block"], history)
        .withColumn("following", next_products)
        .filter(f"block = {primary_block}")
        .select("product_key", F.explode("following").alias("other"))
        .filter("other IS NOT NULL")
        .groupBy(
            F.least("product_key", "other").alias("low"),
            F.greatest("product_key", "other").alias("high"),
        )
        .agg(F.count("*").alias("times"))
    )


def _association_rules(
    pair_counts: DataFrame, buyer_counts: DataFrame, min_confidence: float
) -> DataFrame:
    """Build association rules. `score` is confidence * 1e9 as an integer, so that sums are exact."""
    rules = pair_counts.selectExpr(
        "stack(2, low, high, high, low) AS (product_key, neighbour)", "times"
    )
    return (
        join_lookup(rules, buyer_counts, "product_key")
        .withColumn("confidence", F.col("times") / (F.col("buyers") + PRIOR_BUYERS))
        .filter(F.col("confidence") >= min_confidence)
        .selectExpr("product_key", "neighbour", "bigint(1e9 * confidence) AS score")
    )


def _rank_by_popularity(buyer_counts: DataFrame) -> DataFrame:
    """Rank products by buyer count (`place`) and score each by its share of all purchases."""
    ranking = Ranking("buyers", ["product_key"], "place", total="purchases")
    return ranking.apply(buyer_counts).selectExpr(
        "place", "product_key", "bigint(1e9 * buyers / purchases) AS score"
    )


def _fallback_ranks(history: DataFrame, top_k: int, block_size: int) -> DataFrame:
    """Generate ranks 1 to n + `top_k` for a customer with n products, so `top_k` are unpurchased."""
    max_ranks = history.groupBy("customer_key").agg(
        (F.count("*") + top_k).alias("last")
    )
    blocks = max_ranks.selectExpr(
        "*", f"explode(sequence(1, last, {block_size})) AS first"
    )
    repartitioned = blocks.repartition(
        shuffle_partitions(history.sparkSession), "customer_key", "first"
    )
    return repartitioned.selectExpr(
        "customer_key",
        f"explode(sequence(first, least(first + {block_size - 1}, last))) AS place",
    )


def _top_unpurchased_products(
    history: DataFrame, rule_matches: DataFrame, fallbacks: DataFrame, top_k: int
) -> DataFrame:
    candidates = union_all(
        [
            rule_matches.selectExpr(
                "customer_key", "neighbour AS product_key", "score", "false AS owned"
            ),
            fallbacks.selectExpr(
                "customer_key", "product_key", "score", "false AS owned"
            ),
            history.selectExpr(
                "customer_key", "product_key", "0 AS score", "true AS owned"
            ),
        ]
    )
    rank_window = Window.partitionBy("customer_key").orderBy(
        F.desc("score"), "product_key"
    )
    group_keys = "customer_key", "product_key"
    return (
        repartition_if_large(candidates, group_keys, history, times=3)
        .groupBy(*group_keys)
        .agg(F.sum("score").alias("score"), F.bool_or("owned").alias("owned"))
        .filter("NOT owned")
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .select("customer_key", "suggestion_rank", "product_key")
        .filter(F.col("suggestion_rank") <= top_k)
    )
