"""Check SimHash fingerprints and their connected components against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallylake.llm import golay, queries, simhash
from tests.llm.corpora import (
    documents,
    sort_null_safe,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.samples import make_df, collect_tuples


def expected_fingerprint(text: str | None) -> int:
    words = split_words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def equivalence_classes(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def close_pairs(fingerprints: set[int], max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_components(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], expected_fingerprint(row[1])) for row in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = equivalence_classes(fingerprints, close_pairs(fingerprints, 2))
    return [
        (
            doc_id,
            fingerprint,
            min(
                {i for i, fp in doc_fingerprints if fp in components[fingerprint]}
                - {None},
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_word_and_neighbours_decode_to_one_or_six_codewords():
    words = np.random.default_rng(1).integers(2**23, size=2000)
    assert {len(set(row)) for row in golay.nearby_indices(words).tolist()} == {1, 6}


@pytest.mark.parametrize(
    "value", [0, 2**64 - 1, 0x0123456789ABCDEF, 0xF00DFACE12345678]
)
def test_fingerprints_within_hamming_distance_two_share_a_key(value):
    flipped = [value ^ (1 << i | 1 << j) for i in range(64) for j in range(i + 1)]
    original_keys, _ = golay.fuzzy_keys(np.array([value], np.uint64).view(np.int64))
    keys, source_indices = golay.fuzzy_keys(np.array(flipped, np.uint64).view(np.int64))
    assert len(original_keys) <= 33
    assert len(set(source_indices[np.isin(keys, original_keys)])) == len(flipped)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_dense_cluster_components_match_brute_force(spark, distance):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(2)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(n_bits), rng.randint(1, 5)))
        for centre, n_bits in zip(centres, (24, 63))
        for _ in range(700)
    }
    df = make_df(spark, "fingerprint bigint", zip(fingerprints))
    edges = collect_tuples(simhash.fingerprint_links(df, distance))
    assert equivalence_classes(fingerprints, edges) == equivalence_classes(
        fingerprints, close_pairs(fingerprints, distance)
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="2 bits"):
        simhash.fingerprint_links(spark.range(1).toDF("fingerprint"), 3)


def test_handles_edge_cases_and_near_duplicates(without_broadcasts):
    base = generate_text(3000, "base")
    rows = edge_case_documents() + [
        (n, f"{base} {generate_text(n, n)}") for n in range(12)
    ]
    rows += [
        (20, generate_text(200_000, "long")),
        (21, base.replace(" ", "\n  ").replace("k", "K")),
    ]
    docs = with_conflicting_columns(documents(without_broadcasts, rows))
    expected = expected_components(rows)
    actual = [
        (doc_id, fp % 2**64, min_id)
        for doc_id, fp, min_id in collect_tuples(simhash.find_near_duplicates(docs))
    ]
    assert sort_null_safe(actual) == sort_null_safe(expected)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    min_id_by_fp = {fp: min_id for _, fp, min_id in expected}
    components = set(
        equivalence_classes(
            set(min_id_by_fp), close_pairs(set(min_id_by_fp), 2)
        ).values()
    )
    representatives = [
        (min_id_by_fp[min(component)], "mine") for component in components
    ]
    assert sort_null_safe(
        collect_tuples(deduped_df, "doc_id", "key")
    ) == sort_null_safe(representatives)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus, corpus_rows):
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in expected_components(corpus_rows)
    ]
    assert sorted(collect_tuples(queries.simhash_components(spark, corpus))) == sorted(
        expected
    )
