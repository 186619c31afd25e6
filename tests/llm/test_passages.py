"""Check compact windows against a full Cartesian tree and deduplication on injected passages."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm import excerpts, passages, queries
from tallylake.llm.corpus import read_corpus, workspace
from tallylake.sources.files import ScratchSpace
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.samples import make_df, collect_tuples


def tree_nodes(values: list[int], left: int, right: int) -> list[tuple]:
    if left > right:
        return []
    root = min(range(left, right + 1), key=values.__getitem__)
    subtrees = tree_nodes(values, left, root - 1), tree_nodes(values, root + 1, right)
    return [*subtrees[0], (left, root, right), *subtrees[1]]


def shingles(text: str) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 8))
def test_compact_windows_match_wide_cartesian_tree_nodes(values, width):
    starts = np.arange(len(values) - width + 1)
    actual = passages.compact_windows(np.array(values, np.uint64) << 32, starts, width)
    nodes = tree_nodes(values, 0, len(values) - 1)
    expected = [
        (left, root, right) for left, root, right in nodes if right - left >= width - 1
    ]
    assert list(map(tuple, actual.T.tolist())) == expected


def test_removes_injected_duplicates_and_handles_edge_cases(without_broadcasts):
    exact = generate_text(50, "exact")
    short = generate_text(35, "short")
    near = generate_text(400, "near")
    edited = " ".join("new" if i % 48 == 47 else w for i, w in enumerate(near.split()))
    reworded = " ".join("new" if i % 8 == 7 else w for i, w in enumerate(near.split()))
    rows = edge_case_documents() + [
        (1, f"A {exact} B {short} C {near} D"),
        (2, f"{generate_text(60, 2)} E {exact} F"),
        (3, f"{generate_text(60, 3)} {short} {generate_text(60, 33)}"),
        (4, f"G {edited} H"),
        (5, reworded),
        (6, f"{generate_text(90, 6)} {generate_text(90, 6)}"),
        (7, f"{generate_text(200_000, 7)} I {exact.replace(' ', chr(10))}"),
    ]
    deduped = collect_tuples(
        passages.cut_passages(
            with_conflicting_columns(documents(without_broadcasts, rows))
        )
    )
    assert len(deduped) == len(rows)
    changed = {
        doc_id: (text.decode(), sources)
        for doc_id, _, spans, text, sources in deduped
        if spans
    }
    near_remaining, near_sources = changed.pop(4)
    assert len(near_remaining) < 0.15 * len(edited) and near_sources == [1]
    assert changed == {
        2: (f"{generate_text(60, 2)} E  F", [1]),
        7: (f"{generate_text(200_000, 7)} I ", [1]),
        None: ("", [-6]),
    }


def test_earlier_partial_matches_do_not_mask_exact_duplicates(spark):
    passage = generate_text(56, "hidden").split()
    rows = [
        (1, " ".join([generate_text(60, 1), *passage[:36], generate_text(60, 11)])),
        (2, " ".join([generate_text(60, 2), *passage[20:], generate_text(60, 22)])),
        (3, " ".join(["A", *passage, "B"])),
        *(
            (doc_id, " ".join([f"C{doc_id}", *passage, f"D{doc_id}"]))
            for doc_id in range(4, 300)
        ),
    ]
    deduped = dict(
        collect_tuples(
            passages.remove_passages(documents(spark, rows)), "doc_id", "text"
        )
    )
    assert deduped == dict(rows[:3]) | {
        doc_id: f"C{doc_id}  D{doc_id}" for doc_id in range(4, 300)
    }


def test_earlier_partial_matches_do_not_mask_near_duplicates(without_broadcasts):
    rows, expected = [], {}
    for case in range(0, 200, 10):
        passage = generate_text(56, ("hidden", case)).split()
        rows += [
            (
                case + 1,
                " ".join(
                    [
                        generate_text(60, (case, 1)),
                        *passage[:36],
                        generate_text(60, (case, 11)),
                    ]
                ),
            ),
            (
                case + 2,
                " ".join(
                    [
                        generate_text(60, (case, 2)),
                        *passage[20:],
                        generate_text(60, (case, 22)),
                    ]
                ),
            ),
            (case + 3, " ".join(passage)),
            (case + 4, " ".join([*passage[:28], "new", *passage[29:]])),
        ]
        expected[case + 4] = [case + 3]
    deduped = collect_tuples(passages.cut_passages(documents(without_broadcasts, rows)))
    sources_by_doc = {
        doc_id: sources for doc_id, _, spans, _, sources in deduped if spans
    }
    assert all(
        expected[doc_id] == sources for doc_id, sources in sources_by_doc.items()
    )
    assert len(sources_by_doc) >= 0.95 * len(expected)


def test_removed_passage_remains_source_of_its_exact_duplicates(spark):
    rows, expected = [], {}
    for case, (tail, head) in zip(range(0, 200, 10), [(30, 30), (47, 3)] * 10):
        first = generate_text(60, ("first", case)).split()
        second = generate_text(60, ("second", case)).split()
        boundary_span = first[-tail:] + second[:head]
        rows += enumerate(
            map(" ".join, [first, second, first + second, boundary_span]), case + 1
        )
        expected[case + 4] = case + 3
    deduped = collect_tuples(passages.cut_passages(documents(spark, rows)))
    sources_by_empty_doc = {
        doc_id: sources for doc_id, _, _, text, sources in deduped if not text
    }
    assert all(
        source in sources_by_empty_doc.get(doc_id, [])
        for doc_id, source in expected.items()
    )


def test_detects_near_duplicates_with_inserted_or_deleted_word(spark):
    rows = []
    for case in range(0, 4000, 4):
        insert_base = generate_text(50, ("inserted", case)).split()
        delete_base = generate_text(51, ("deleted", case)).split()
        texts = [
            insert_base,
            [*insert_base[:25], "new", *insert_base[25:49]],
            delete_base,
            delete_base[:25] + delete_base[26:],
        ]
        rows += enumerate(map(" ".join, texts), case)
    matches = dict(
        collect_tuples(
            passages.find_similar_passages(documents(spark, rows)),
            "doc_id",
            "source_id",
        )
    )
    assert all(source_id == doc_id - 1 for doc_id, source_id in matches.items())
    for variant in (1, 3):
        assert sum(doc_id % 4 == variant for doc_id in matches) >= 960


@pytest.mark.parametrize("block_rows", [2, excerpts.BLOCK_ROWS])
def test_excerpt_search_matches_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(excerpts, "BLOCK_ROWS", block_rows)
    # Build synthetic texts by randomly combining and editing a few lines, one of them repetitive.
    rng, rows, earlier_windows, expected = random.Random(1), [], [], []
    lines = [generate_text(size, size).split() for size in (20, 30, 43, 60)] + [
        generate_text(7, 7).split() * 5
    ]
    for doc_id in range(60):
        words = sum(rng.choices(lines, k=3), [])
        for i in rng.sample(range(len(words)), 3):
            words[i : i + rng.randint(0, 1)] = rng.choice(
                [[], ["new"], [f"new{doc_id}"]]
            )
        windows = [
            shingles(" ".join(words[i : i + 50])) for i in range(len(words) - 49)
        ]
        windows = [set(map(hash, window)) for window in windows]
        rows.append(
            (bytes([doc_id]), 0, " ".join(words).encode(), list(range(len(windows))))
        )
        expected += (
            doc_id
            for a in windows
            if any(len(a & b) / len(a | b) >= 0.8 for b in earlier_windows)
        )
        earlier_windows += windows
    excerpts_df = make_df(
        spark, "key binary, start int, text binary, open array<int>", rows
    )
    with workspace(spark) as scratch:
        matches = excerpts.find_sources(
            excerpts_df, passages.DEFAULT_RULES, scratch
        ).collect()
    assert sorted(row.key[0] for row in matches) == expected and len(expected) > 100
    assert all(row.source < row.key and row.similarity >= 0.8 for row in matches)


def test_small_blocks_are_batched_without_cross_block_matches(monkeypatch):
    texts_cls = excerpts.Texts
    texts_calls = []
    blocks = []
    monkeypatch.setattr(
        excerpts,
        "Texts",
        lambda column: texts_calls.append(column) or texts_cls(column),
    )
    for i in range(100):
        probe_text, candidate_text = (
            generate_text(50, seed).encode() for seed in (i, i - i % 2)
        )
        probe = {
            "key": bytes([1, i]),
            "start": 0,
            "rank": 0,
            "text": probe_text,
            "open": [0],
        }
        candidate = {"key": bytes([0, i]), "size": 46, "text": candidate_text}
        blocks.append({"probes": [probe], "holders": [candidate], "blocks": 1})
    batches = iter([pa.RecordBatch.from_pylist(blocks)])
    (matches,) = map(
        pa.table, excerpts._search_batches(passages.DEFAULT_RULES, batches)
    )
    assert matches["source"].to_pylist() == [bytes([0, i]) for i in range(0, 100, 2)]
    assert len(texts_calls) == 2


def test_identical_probes_are_compared_once_and_match_only_earlier_sources(monkeypatch):
    original_alike, compared = excerpts._alike, []
    monkeypatch.setattr(
        excerpts,
        "_alike",
        lambda *args: compared.extend(args[2]) or original_alike(*args),
    )
    text = generate_text(51, "boilerplate").encode()
    probes = [
        {"key": bytes([i]), "start": i, "rank": 0, "text": text, "open": [i % 2]}
        for i in range(100)
    ]
    candidates = [{"key": bytes([40]), "size": 46, "text": text}]
    block = pa.RecordBatch.from_pylist(
        [{"probes": probes, "holders": candidates, "blocks": 2}]
    )
    matches, unmatched = map(
        pa.table, excerpts._search_batches(passages.DEFAULT_RULES, iter([block]))
    )
    expected_starts = [i + i % 2 * (text.index(b" ") + 1) for i in range(41, 100)]
    assert matches.sort_by("key")["start"].to_pylist() == expected_starts
    assert unmatched.select(list(probes[0])).to_pylist() == probes[:41]
    assert len(compared) == 1


def test_does_not_materialize_one_row_per_window(spark, monkeypatch):
    original_materialize = ScratchSpace.materialize
    row_counts = []

    def materialize_and_count(scratch, df):
        materialized_df = original_materialize(scratch, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ScratchSpace, "materialize", materialize_and_count)
    rows = [(doc_id, generate_text(5000, doc_id % 5)) for doc_id in range(10)]
    deduped = collect_tuples(
        passages.remove_passages(documents(spark, rows)), "doc_id", "text"
    )
    assert sorted(deduped) == rows[:5]
    assert max(row_counts) <= 100


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 11), st.integers(0, 11), st.booleans()), max_size=40
    ),
    st.integers(1, 6),
)
def test_sliding_window_jaccard_matches_set_based_reference(hash_specs, width):
    # Shift by 31 bits so that pairs of distinct hashes share the same upper 32 bits.
    hashes = (
        np.array([(a, a if is_same else b) for a, b, is_same in hash_specs], np.uint64)
        << 31
    )
    doc_hashes, source_hashes = hashes.reshape(-1, 2).T
    rules = passages.PassageRules(min_words=width, shingle_words=1, similarity=0.3)
    starts = np.arange(len(doc_hashes) - width + 1)
    results = passages._compute_jaccard(doc_hashes, source_hashes, starts, rules)
    for start, similarity, first_match, last_match in zip(
        starts, *results, strict=True
    ):
        doc_set, source_set = set(doc_hashes[start : start + width]), set(
            source_hashes[start : start + width]
        )
        assert similarity == len(doc_set & source_set) / len(doc_set | source_set)
        if similarity >= rules.similarity:
            match_positions = [
                i for i in range(start, start + width) if doc_hashes[i] in source_set
            ]
            assert (first_match, last_match) == (
                match_positions[0],
                match_positions[-1],
            )


def test_empty_input_returns_empty_result(spark):
    assert passages.cut_passages(documents(spark, [])).isEmpty()


def test_removes_all_exact_duplicates_and_no_dissimilar_passages(
    spark, corpus, corpus_rows
):
    texts = {doc_id: text.encode() for doc_id, text, *_ in sorted(corpus_rows)}
    removal_masks = {
        doc_id: np.zeros(len(text), bool) for doc_id, text in texts.items()
    }
    matches_df = passages.find_similar_passages(read_corpus(spark, corpus))
    for doc_id, start, end, source_id, similarity in collect_tuples(matches_df):
        removal_masks[doc_id][start:end] = True
        span_shingles = shingles(texts[doc_id][start:end].decode())
        assert source_id < doc_id and similarity >= 0.8
        assert len(span_shingles & shingles(texts[source_id].decode())) >= 0.75 * len(
            span_shingles
        )
    first_doc_by_hash = {}
    for doc_id, text in texts.items():
        words = text.split()
        word_spans = [match.span() for match in re.finditer(rb"\S+", text)]
        for i in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(hash(tuple(words[i : i + 50])), doc_id)
                != doc_id
            ):
                assert removal_masks[doc_id][
                    word_spans[i][0] : word_spans[i + 49][1]
                ].all()
    summary = collect_tuples(
        queries.passage_dedup(spark, corpus), "doc_id", "n_removed"
    )
    assert dict(summary) == {
        doc_id: mask.sum() for doc_id, mask in removal_masks.items()
    }
