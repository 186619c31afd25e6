"""Test range-partitioned ranking against an in-memory sort."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallylake.operators.ranking import Ranking, render_ranking_sql, top_n
from tests.samples import make_df, collect_tuples

SCHEMA = "shop string, id bigint, value decimal(38,2)"


def skewed_rows(count: int) -> list[tuple]:
    """Generate rows where a third share a shop and a third a value; some values tie as doubles."""
    rng = random.Random(3)
    return [
        (
            rng.choice(
                ["hot", "hot", "hot", None, "void", *[f"shop {row_id % 97}"] * 4]
            ),
            row_id or None,
            rng.choice(
                [Decimal(5)] * 3
                + [Decimal(rng.randint(-900, 900)) / 100] * 4
                + [None, 10**20 + Decimal(rng.randint(0, 50)) / 100]
            ),
        )
        for row_id in range(count)
    ]


def expected_ranking(rows: list[tuple], group_by_shop: bool) -> set[tuple]:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[1] or 0)
    ):
        groups[row[0] if group_by_shop else None].append(row)

    def sum_values(group_rows: list[tuple]) -> Decimal | None:
        values = [value for _, _, value in group_rows if value is not None]
        return sum(values) if values else None

    return {
        (*row, rank, sum_values(group_rows[:rank]), sum_values(group_rows))
        for group_rows in groups.values()
        for rank, row in enumerate(group_rows, start=1)
    }


@pytest.mark.parametrize("search_steps", [1, 5, 10])
@pytest.mark.parametrize("within", [[], ["shop"]])
def test_ranks_and_sums_match_in_memory_sort(spark, within, search_steps):
    rows = [
        (shop, key, None if shop == "void" else value)
        for shop, key, value in skewed_rows(900)
    ]
    ranking = Ranking("value", ["id"], "place", within, "so_far", "whole", search_steps)
    actual = collect_tuples(ranking.apply(make_df(spark, SCHEMA, rows).repartition(3)))
    assert len(actual) == len(rows)
    assert set(actual) == expected_ranking(rows, bool(within))


@pytest.mark.parametrize("within", [[], ["shop"]])
def test_skewed_groups_and_ties_are_split_across_slices(spark, within):
    skewed_df = make_df(spark, SCHEMA, skewed_rows(20_000))
    query = Ranking("value", ["id"], "place", within)._sliced("{rows}", "{rows}")
    slice_sizes_df = (
        spark.sql(render_ranking_sql(query, spark), rows=skewed_df)
        .groupBy(*within, "_slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 20_000 / 50


def test_empty_input_returns_no_rows(spark):
    assert (
        Ranking("value", ["id"], "place").apply(make_df(spark, SCHEMA, [])).collect()
        == []
    )


def test_top_n_sorts_null_values_last_and_null_tiebreakers_first(spark):
    df = make_df(
        spark, "id bigint, value bigint", [(1, None), (2, -5), (3, 7), (None, 7)]
    )
    assert collect_tuples(top_n(df, ["value"], ["id"], 3), "id") == [
        (None,),
        (3,),
        (2,),
    ]
