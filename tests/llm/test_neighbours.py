"""Check collision-counting nearest neighbour search against brute-force search."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallylake.llm import queries
from tallylake.llm.neighbours import CollisionIndex, IndexSettings, nearest_neighbours
from tests.llm.corpora import with_conflicting_columns
from tests.samples import make_df, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(result_df, ids: np.ndarray, vectors: np.ndarray) -> float:
    """Validate ranks and scores, and return recall@20 against brute-force search."""
    neighbours, hits = defaultdict(list), 0
    for query_id, _, vec_id, score in sorted(collect_tuples(result_df)):
        neighbours[query_id].append((-score, vec_id))
    assert sorted(neighbours) == sorted(ids[ids % 20 == 0])
    for query_id, top_k in neighbours.items():
        scores = dict(zip(ids, vectors @ vectors[ids == query_id][0]))
        del scores[query_id]
        assert len(top_k) == 20 and top_k == sorted(top_k)
        np.testing.assert_allclose(
            [-s for s, _ in top_k], [scores[i] for _, i in top_k], rtol=1e-12
        )
        hits += len({i for _, i in top_k} & set(sorted(scores, key=scores.get)[-20:]))
    return hits / (20 * len(neighbours))


def test_embedding_neighbours_query_recall(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet")
    result_df = queries.embedding_neighbours(spark, str(data_dir / "sf0.1"))
    vectors = np.array(table["embedding"].to_pylist())
    assert recall(result_df, table["vec_id"].to_numpy(), vectors) >= 0.95


def test_recall_with_unequal_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    settings = IndexSettings(shard_rows=700, block_rows=40)
    result_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20, settings)
    assert recall(result_df, np.arange(3000), vectors) >= 0.95


def test_search_verifies_small_fraction_of_shard(monkeypatch):
    vectors = np.random.default_rng(6).standard_normal((8000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(vectors, IndexSettings())
    verified_fractions = []
    original_verify = index._verify
    monkeypatch.setattr(
        index,
        "_verify",
        lambda *args: verified_fractions.append(args[1].mean())
        or original_verify(*args),
    )
    index.search(vectors[:50], [slice(i, i + 1) for i in range(50)], 20)
    assert max(verified_fractions) < 0.1


def test_handles_invalid_rows_ties_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (1, [-4.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), (4, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    result_df = nearest_neighbours(df, df.filter("vec_id NOT BETWEEN 1 AND 3"))
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -4.0),
    ]


def test_identical_vectors_are_ranked_by_id(spark):
    df = make_df(
        spark, EMBEDDINGS_SCHEMA, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(500)]
    )
    result_df = nearest_neighbours(
        df, df.filter("vec_id = 2"), 4, IndexSettings(shard_rows=100)
    )
    assert sorted(collect_tuples(result_df, "rank", "vec_id")) == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_no_candidates_returns_empty_result(spark, rows):
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    assert nearest_neighbours(df, df).isEmpty()
