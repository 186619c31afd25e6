"""Check market basket analysis and connected components against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tallylake.operators import baskets
from tallylake.operators.components import connected_components
from tests.samples import make_df, collect_tuples

SCHEMA = "ordernumber string, productkey bigint"


@pytest.fixture(scope="module")
def orders() -> dict[str, list[int]]:
    rng = random.Random(5)
    sizes = [rng.randint(1, 5) for _ in range(120)] + [7, 8, 9, 12, 12, 15, 20, 22, 24]
    return {
        f"SO{n}": sorted(rng.sample(range(-3, 21), size))
        for n, size in enumerate(sizes)
    }


@pytest.fixture(scope="module")
def sales(spark, orders):
    rows = [(order, item) for order, items in orders.items() for item in items]
    return make_df(
        spark, SCHEMA, rows + rows[:50] + [(None, 1), (None, 2), ("empty", None)] * 9
    )


def count_itemsets(orders: dict[str, list[int]], size: int) -> Counter:
    return Counter(
        itemset for items in orders.values() for itemset in combinations(items, size)
    )


@pytest.mark.parametrize("min_shared", [1, 3, 8])
def test_pairs_in_baskets_exceeding_block_size(sales, orders, min_shared):
    actual = baskets.products_bought_together(sales, min_shared, block_size=5).collect()
    item_counts = count_itemsets(orders, 1)
    expected = {
        pair: count
        for pair, count in count_itemsets(orders, 2).items()
        if count >= min_shared
    }
    assert sorted(row[:3] for row in actual) == sorted(
        (*pair, n) for pair, n in expected.items()
    )
    for a, b, shared_orders, orders_a, orders_b, lift in actual:
        assert (orders_a, orders_b) == (item_counts[a,], item_counts[b,])
        assert lift == pytest.approx(
            shared_orders * len(orders) / (orders_a * orders_b)
        )


def test_frequent_itemsets_in_baskets_exceeding_block_size(sales, orders):
    result = baskets.frequent_product_sets(
        sales, one_basket_in=30, min_orders=2, block_size=5
    )
    expected = [
        (",".join(map(str, itemset)), size, count)
        for size in (2, 3, 4)
        for itemset, count in count_itemsets(orders, size).items()
        if count >= 5
    ]
    assert any(size == 4 for _, size, _ in expected)
    assert sorted(collect_tuples(result)) == sorted(expected)


def test_oversized_orders_do_not_cause_pair_explosion(spark):
    """Enumerating all pairs in the two oversized orders would produce ten billion rows."""
    oversized_orders = spark.range(100_000).selectExpr(
        "explode(array('ALL', 'MISC')) AS ordernumber", "id AS productkey"
    )
    single_item_orders = spark.range(100_000).selectExpr("string(id)", "id")
    sales = oversized_orders.union(single_item_orders).union(
        make_df(spark, SCHEMA, [("SO1", 7), ("SO1", 9)])
    )
    result = baskets.products_bought_together(sales)
    assert collect_tuples(result) == [(7, 9, 3, 4, 4, 3 * 100_003 / 16)]


def test_oversized_orders_alone_do_not_reach_min_support(spark):
    """Every product is frequent, and enumerating all pairs would produce fifty billion rows."""
    oversized_orders = spark.range(1_000_000).selectExpr(
        "'ALL' || id % 10 ordernumber", "id DIV 10 productkey"
    )
    single_item_orders = spark.range(300_000).selectExpr("string(id)", "id DIV 3")
    orders = [(f"SO{n}", key) for n in range(3) for key in (7, 8, 9)] + [
        ("SO0", 5),
        ("SO1", 5),
    ]
    sales = oversized_orders.union(single_item_orders).union(
        make_df(spark, SCHEMA, orders)
    )
    result = baskets.frequent_product_sets(sales, one_basket_in=10**6, min_orders=13)
    assert sorted(collect_tuples(result)) == [
        ("7,8", 2, 13),
        ("7,8,9", 3, 13),
        ("7,9", 2, 13),
        ("8,9", 2, 13),
    ]


def test_components_of_long_chains_and_stars(spark):
    nodes = list(range(-50, 400))
    random.Random(2).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:440]
    ring = nodes[440:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(ring + ring),
    ]
    actual = collect_tuples(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    ]
    assert sorted(actual) == sorted(expected)
