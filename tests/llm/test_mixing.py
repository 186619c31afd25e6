"""Check mix targets against iterative redistribution, and the mix's usage, caps and text."""

from __future__ import annotations

from collections import Counter

import pytest

from tallylake.llm import mixing, queries
from tallylake.llm.mixing import MixRules, cyclic_weights, mix_sources, named_weights
from tests.llm.corpora import (
    documents,
    sort_null_safe,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.samples import collect_tuples

SMALL_BLOCKS = MixRules(block_words=16, shard_blocks=50)


def expected_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        rate = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_usage(usage_df, rows: list[tuple]) -> None:
    usage_rows = usage_df.collect()
    targets = expected_targets(rows)
    sampled_words = Counter()
    sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in rows
    ]
    assert sort_null_safe(
        (row.doc_id, row.size, row.source) for row in usage_rows
    ) == sort_null_safe(sizes)
    for row in usage_rows:
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.501)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutations_are_one_to_one(spark, size):
    positions = collect_tuples(
        spark.range(size).selectExpr(mixing.permutation_sql("id", f"{size}", 1))
    )
    assert sorted(positions) == list(zip(range(size)))
    assert size < 7 or positions != sorted(positions)


def test_source_mix_query_meets_all_targets(spark, corpus, corpus_rows):
    assert_usage(queries.source_mix(spark, corpus), corpus_rows)


def test_edge_case_mix_is_independent_of_partitioning(spark, without_broadcasts):
    rows = edge_case_documents() + [
        (1, generate_text(20_000, 1), "en", "Zeit"),
        (2, None, "en", "é"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mix = mix_sources(docs_df, cyclic_weights([5, 2, 1]), SMALL_BLOCKS)
    assert_usage(mix.usage(), rows)
    session = without_broadcasts.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    repartitioned_mix = mix_sources(
        documents(session, rows[::-1]), cyclic_weights([5, 2, 1]), SMALL_BLOCKS
    )
    assert sort_null_safe(collect_tuples(repartitioned_mix.pieces)) == sort_null_safe(
        collect_tuples(mix.pieces)
    )
    assert mix.documents().dtypes == docs_df.dtypes
    output_words, sampled_words = Counter(), Counter()
    for doc_id, text in collect_tuples(mix.documents(), "doc_id", "text"):
        output_words[doc_id] += len(split_words(text))
    for doc_id, n_words in collect_tuples(mix.usage(), "doc_id", "taken"):
        sampled_words[doc_id] += n_words
    assert output_words == sampled_words


def test_shards_contain_full_blocks_in_target_proportions(spark):
    sources = ["big"] * 90 + ["small"] * 20 + ["unwanted"] * 10
    rows = [
        (n, " ".join(f"{source}:{n}:{i}" for i in range(100)), "en", source)
        for n, source in enumerate(sources)
    ]
    mix = mix_sources(
        documents(spark, rows), named_weights({"big": 3, "small": 1}), SMALL_BLOCKS
    )
    blocks = {
        (row.shard, row.slot): " ".join(row.texts).split()
        for row in mix.blocks().collect()
    }
    assert sorted(blocks) == [divmod(slot, 50) for slot in range(len(blocks))]
    assert sum(len(words) != 16 for words in blocks.values()) <= 4
    word_counts = Counter(word for words in blocks.values() for word in words)
    assert Counter(
        (word.split(":")[0], count) for word, count in word_counts.items()
    ) == {
        ("big", 1): 9000,
        ("small", 1): 1000,
        ("small", 2): 1000,
    }
    small_per_shard = Counter(
        shard for (shard, _), words in blocks.items() if words[0].startswith("small")
    )
    assert (
        all(3 <= small_per_shard[shard] <= 24 for shard in range(15))
        and len(set(small_per_shard.values())) > 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = queries.build_production_mix(documents(spark, rows))
    assert collect_tuples(mix.usage(), "target", "taken") == [(0.0, 0)] * len(rows)
    assert mix.documents().isEmpty()
