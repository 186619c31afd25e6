"""Market basket analysis: which products are ordered together.

All counts are exact and include baskets of every size. Very large baskets, such as catch-all order
numbers, are expanded into pairs only for products that appear in enough of them to reach the
minimum support from those baskets alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.components import connected_components
from tallylake.operators.joins import KeySource, join_lookup, union_all
from tallylake.session import run_concurrently, shuffle_partitions
from tallylake.sources.files import ScratchSpace, materialize

# Maximum number of products to collect into a single row.
BLOCK_SIZE = 256


class Baskets:
    """Materialized (`basket`, `product`) rows for counting frequent product pairs.

    Products with fewer than `min_support` rows are filtered out. Baskets of up to `block_size` rows
    are collected into an array; larger baskets keep one row per product. Baskets are grouped
    separately for each value of the `prefix_columns`.
    """

    def __init__(
        self,
        items: DataFrame,
        min_support: int,
        scratch: ScratchSpace,
        prefix_columns: Sequence[str] = (),
        block_size: int = BLOCK_SIZE,
    ):
        self._given = list(prefix_columns)
        self._key = [*prefix_columns, "basket"]
        self._item = [*prefix_columns, "product"]
        self._min_support = min_support
        self._block_size = block_size
        self._store = scratch.materialize
        frequent_items = (
            items.groupBy(self._item).count().filter(F.col("count") >= min_support)
        )
        items = self._store(
            join_lookup(items, self._store(frequent_items), self._item, how="left_semi")
        )
        large_baskets = self._store(
            items.groupBy(self._key).count().filter(F.col("count") > block_size)
        )
        self._large = None
        if not large_baskets.isEmpty():
            large_basket_items = join_lookup(
                items, large_baskets, self._key, how="inner"
            ).distinct()
            self._large = self._store(
                large_basket_items.withColumnRenamed("count", "size")
            )
            items = join_lookup(items, large_baskets, self._key, how="left_anti")
        products = F.sort_array(F.collect_set("product")).alias("products")
        self._small = self._store(items.groupBy(self._key).agg(products))

    def per_product(self) -> DataFrame:
        """Return each `product` with the number of `baskets` that contain it."""
        items = self._small.select(*self._given, F.explode("products").alias("product"))
        if self._large is not None:
            items = items.union(self._large.select(items.columns))
        return items.groupBy(items.columns).agg(F.count("*").alias("baskets"))

    def co_occurrences(self) -> DataFrame:
        """Return one row per basket and product pair, with `product` < `partner`.

        The result is complete for every pair that occurs in at least `min_support` baskets. Such a
        pair still co-occurs after each product's `min_support` - 1 largest baskets are deferred
        (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Pairs are therefore generated
        from the remaining baskets only, and candidates that can still reach the minimum support
        are looked up in the deferred baskets.
        """
        small_basket_pairs = self._small.select(
            "*", F.posexplode("products").alias("position", "product")
        ).selectExpr(
            *self._key,
            "product",
            "explode(slice(products, position + 2, size(products))) partner",
        )
        if self._large is None:
            return small_basket_pairs

        size_window = Window.partitionBy(self._item).orderBy(F.desc("size"), "basket")
        is_deferred = F.row_number().over(size_window) < self._min_support
        large_basket_items = self._store(
            self._large.withColumn("is_aside", is_deferred)
        )
        deferred_items = large_basket_items.filter("is_aside").select(
            *self._key, "product"
        )
        remaining_items = large_basket_items.filter("NOT is_aside")
        generated_pairs = self._store(
            small_basket_pairs.unionByName(self._pairs_block_by_block(remaining_items))
        )
        candidates = self._candidates(generated_pairs, deferred_items)

        def find_deferred_pairs(
            deferred_column: str, other_column: str, other_items: DataFrame
        ) -> DataFrame:
            lookup = deferred_items.withColumnRenamed("product", deferred_column)
            return join_lookup(
                candidates, lookup, [*self._given, deferred_column], how="inner"
            ).join(
                other_items.withColumnRenamed("product", other_column),
                [*self._key, other_column],
                "left_semi",
            )

        return union_all(
            [
                generated_pairs,
                find_deferred_pairs(
                    "product", "partner", other_items=large_basket_items
                ),
                find_deferred_pairs("partner", "product", other_items=remaining_items),
            ]
        )

    def _candidates(
        self, generated_pairs: DataFrame, deferred_items: DataFrame
    ) -> DataFrame:
        """Return the pairs that could reach the minimum support once deferred baskets are counted.

        All products rank baskets in the same order, so a pair's uncounted baskets are all deferred
        by one of its two products.
        """
        pair_columns = [*self._item, "partner"]
        pairs = self._store(generated_pairs.groupBy(pair_columns).count())
        key_source = KeySource(pairs)
        deferred_counts = self._store(deferred_items.groupBy(self._item).count())
        for side in "product", "partner":
            counts = deferred_counts.toDF(*self._given, side, f"{side}_aside")
            pairs = join_lookup(pairs, counts, [*self._given, side], key_source)
        support_upper_bound = F.col("count") + F.greatest(
            "product_aside", "partner_aside"
        )
        return self._store(
            pairs.filter(support_upper_bound >= self._min_support).select(pair_columns)
        )

    def _pairs_block_by_block(self, items: DataFrame) -> DataFrame:
        """Split large baskets into blocks and distribute pair generation across the cluster."""
        key = self._key
        blocks = (
            items.withColumn("blocks", F.ceil(F.col("size") / self._block_size))
            .groupBy(
                *key, "blocks", F.pmod(F.xxhash64("product"), "blocks").alias("block")
            )
            .agg(F.collect_list("product").alias("products"))
        )
        replicated_blocks = blocks.selectExpr(
            *key, "explode(sequence(0, blocks - 1)) AS block", "products AS partners"
        ).repartition(shuffle_partitions(items.sparkSession), *key, "block")
        return (
            replicated_blocks.join(blocks, [*key, "block"])
            .select(*key, F.explode("products").alias("product"), "partners")
            .select(*key, "product", F.explode("partners").alias("partner"))
            .filter("product < partner")
        )


def _basket_items(sales: DataFrame) -> DataFrame:
    """Return non-null (`basket`, `product`) rows, using the order number as the basket ID."""
    return sales.selectExpr("ordernumber AS basket", "productkey AS product").dropna()


def _count_baskets(items: DataFrame) -> int:
    return items.select("basket").distinct().count()


def products_bought_together(
    sales: DataFrame, min_shared_orders: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return product pairs with at least `min_shared_orders` orders in common, and their lift."""
    spark = sales.sparkSession
    items = _basket_items(sales)
    with ScratchSpace(spark) as scratch:
        baskets = Baskets(items, min_shared_orders, scratch, block_size=block_size)
        frequent_pairs = (
            baskets.co_occurrences()
            .groupBy(
                F.col("product").alias("product_a"), F.col("partner").alias("product_b")
            )
            .agg(F.count("*").alias("shared_orders"))
            .filter(F.col("shared_orders") >= min_shared_orders)
        )
        jobs = {
            "pairs": lambda: scratch.materialize(frequent_pairs),
            "orders": lambda: scratch.materialize(baskets.per_product()),
            "total": lambda: _count_baskets(items),
        }
        pairs, order_counts, total_baskets = run_concurrently(spark, jobs).values()
        key_source = KeySource(pairs)
        pairs = join_lookup(
            pairs, order_counts.toDF("product_a", "orders_a"), "product_a", key_source
        )
        pairs = join_lookup(
            pairs, order_counts.toDF("product_b", "orders_b"), "product_b", key_source
        )
        lift = (
            F.col("shared_orders")
            / F.col("orders_a")
            * total_baskets
            / F.col("orders_b")
        )
        columns = ("product_a", "product_b", "shared_orders", "orders_a", "orders_b")
        return materialize(pairs.select(*columns, lift.alias("lift")))


def frequent_product_sets(
    sales: DataFrame,
    max_size: int = 4,
    one_basket_in: int = 20_000,
    min_orders: int = 5,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return frequent itemsets of 2 to `max_size` products.

    An itemset must occur in at least 1 / `one_basket_in` of all baskets and in at least
    `min_orders` baskets. As in Eclat (Zaki, 2000), the frequent itemsets that extend a prefix by
    two products are the frequent pairs among the baskets containing that prefix. Each size
    therefore takes one pair count over the frequent itemsets of the previous size.
    """
    items = _basket_items(sales)
    prefix_columns = []
    results = []
    min_support = max(min_orders, -(-_count_baskets(items) // one_basket_in))
    with ScratchSpace(sales.sparkSession) as scratch:
        for size in range(2, max_size + 1):
            item_columns = [*prefix_columns, "product", "partner"]
            occurrences = Baskets(
                items, min_support, scratch, prefix_columns, block_size
            ).co_occurrences()
            if size < max_size:
                occurrences = scratch.materialize(occurrences)
            counts = occurrences.groupBy(*item_columns).agg(
                F.count("*").alias("order_count")
            )
            frequent_sets = materialize(
                counts.filter(F.col("order_count") >= min_support)
            )
            keys = F.concat_ws(",", *item_columns).alias("product_keys")
            results.append(
                frequent_sets.select(keys, F.lit(size).alias("set_size"), "order_count")
            )
            if size < max_size:
                prefix_columns = [*prefix_columns, f"member_{size - 1}"]
                frequent_occurrences = join_lookup(
                    occurrences, frequent_sets, item_columns, how="left_semi"
                )
                items = scratch.materialize(
                    frequent_occurrences.select(*item_columns, "basket").toDF(
                        *prefix_columns, "product", "basket"
                    )
                )
    return union_all(results)


def product_families(
    sales: DataFrame, min_shared_orders: int = 3, confidence_denominator: int = 20
) -> DataFrame:
    """Group associated products into connected components, each identified by its lowest key.

    Two products are linked if they share at least `min_shared_orders` orders and those make up at
    least 1 / `confidence_denominator` of each product's orders. A sold product with no links forms
    its own family.
    """
    pairs = products_bought_together(sales, min_shared_orders)
    edges = pairs.filter(
        F.col("shared_orders") * confidence_denominator
        >= F.greatest("orders_a", "orders_b")
    )
    members = materialize(
        sales.selectExpr("productkey AS node", "productkey AS root")
        .dropna()
        .unionByName(connected_components(edges.select("product_a", "product_b")))
        .groupBy(F.col("node").alias("product_key"))
        .agg(F.min("root").alias("family_key"))
    )
    sizes = members.groupBy("family_key").agg(F.count("*").alias("family_size"))
    return join_lookup(members, sizes, "family_key").select(
        *members.columns, "family_size"
    )
