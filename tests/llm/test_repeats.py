"""Check the multi-string BWT against suffix sorting, and repeat removal against n-gram counts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm import bwt, queries, repeats
from tallylake.llm.corpus import attach
from tallylake.sources.files import materialize
from tests.llm.corpora import (
    documents,
    sort_null_safe,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import collect_tuples


def expected_cuts(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    windows = [
        [hash(text[i : i + min_bytes]) for i in range(len(text) - min_bytes + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    cuts = []
    for row, text, doc_windows in zip(rows, texts, windows):
        keep_mask = bytearray(b"\1" * len(text))
        for i in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            keep_mask[i : i + min_bytes] = bytes(min_bytes)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        cuts.append((row[0], len(text), spans, bytes(compress(text, keep_mask))))
    return sort_null_safe(cuts)


def word_ngrams(text: str | None, size: int) -> list[tuple]:
    matches = list(re.finditer(rb"\S+", (text or "").encode()))
    words = [match[0] for match in matches]
    return [
        (
            hash(tuple(words[i : i + size])),
            matches[i].start(),
            matches[i + size - 1].end(),
        )
        for i in range(len(matches) - size + 1)
    ]


def expected_word_spans(
    rows: list[tuple], min_bytes: int, min_words: int
) -> list[tuple]:
    # Longer n-grams add no coverage, except that unigrams miss the whitespace between words.
    lengths = {min_words, max(min_words, 2)}
    ngrams = [
        [ngram for length in lengths for ngram in word_ngrams(row[1], length)]
        for row in rows
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram, _, _ in doc_ngrams)
    expected = []
    for index, length, spans, _ in expected_cuts(
        list(enumerate(row[1] for row in rows)), min_bytes
    ):
        mask = bytearray(b"\1" * length)
        for ngram, start, end in ngrams[index]:
            if counts[ngram] > 1:
                mask[start:end] = bytes(end - start)
        for start, end in spans:
            mask[start:end] = b"\1" * (end - start)
        expected.append(
            (rows[index][0], [match.span() for match in re.finditer(b"\0+", mask)])
        )
    return sort_null_safe(expected)


def collect_cuts(df) -> list[tuple]:
    return sort_null_safe(
        (doc_id, n_bytes, list(map(tuple, spans)), kept_bytes)
        for doc_id, n_bytes, spans, kept_bytes in collect_tuples(df)
    )


def columns_of(strings: list[str]) -> np.ndarray:
    width = max(map(len, strings)) + 1
    return np.array(
        [list(s[::-1].encode().ljust(width, b"\0")) for s in strings], np.uint8
    ).T


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text("abc", max_size=12), min_size=1, max_size=8), max_size=4)
)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, collections):
    spill_dir = tmp_path_factory.mktemp("tape")
    transforms = bwt.build_bwt(list(map(columns_of, collections)), str(spill_dir))
    for (symbols, lcp), strings in zip(transforms, collections, strict=True):
        suffixes = sorted(
            (string[i:], string_id, ord(string[i - 1]) if i else bwt.END_MARKER)
            for string_id, string in enumerate(strings)
            for i in range(len(string) + 1)
        )
        expected_lcp = [
            len(commonprefix([prev[0], curr[0]])) for prev, curr in pairwise(suffixes)
        ]
        assert symbols.tolist() == [prev_symbol for _, _, prev_symbol in suffixes]
        assert lcp.tolist() == [0, *expected_lcp, 0]
    assert not any(spill_dir.iterdir())


def test_collections_share_one_file(tmp_path):
    transforms = bwt.build_bwt([columns_of(["banana", "an"])] * 20, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 1
    assert len(list(transforms)) == 20


def test_handles_edge_cases_and_threshold_boundary(without_broadcasts):
    at_threshold = "".join(random.Random(1).choices("abcdef", k=400))
    below_threshold = generate_text(200, 2).encode().hex()[:399]
    rows = edge_case_documents() + [
        (1, f"1{at_threshold}1"),
        (2, at_threshold),
        (3, f"3{below_threshold}3"),
        (4, f"4{below_threshold}4"),
        (5, "z" * 400),
        (6, "y" * 401),
        (7, f"{generate_text(90, 7)} and again {generate_text(90, 7)}"),
        (8, at_threshold[:200]),
        (9, at_threshold[200:]),
        (11, f"before {'x' * 500_000} between {'né ' * 300} after"),
        (
            10,
            f"{generate_text(100_000, 'long')} {generate_text(80, 'no id')} {generate_text(90_000, 'longer')}",
        ),
    ]
    actual = collect_cuts(
        repeats.cut_repeats(
            with_conflicting_columns(documents(without_broadcasts, rows))
        )
    )
    assert actual == expected_cuts(rows, 400)
    spans = {row[0]: row[2] for row in actual}
    assert [spans[i] for i in (1, 2, 6)] == [[(1, 401)], [(0, 400)], [(0, 401)]]
    assert not any(spans[i] for i in (3, 5, 8))


@pytest.mark.parametrize("size", [8, 61])
def test_splitting_oversized_groups_preserves_all_repeats(spark, size):
    rng = random.Random(size)
    base = rng.choices("ab", k=300)
    rows = [
        (doc_id, "".join(rng.choice("cde") if rng.random() < 0.03 else c for c in base))
        for doc_id in range(120)
    ]
    result = repeats.cut_repeats(documents(spark, rows), size, collection_size=3)
    assert collect_cuts(result) == expected_cuts(rows, size)


def test_removal_respects_utf8_character_boundaries(spark):
    shared = generate_text(100, "shared")
    rows = [
        (1, f"aä{shared}äb"),
        (2, f"cĤ{shared}öd"),
        (3, shared),
        (4, None),
        (5, "own"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = repeats.remove_repeats(docs)
    assert result.dtypes == docs.dtypes
    assert sorted(collect_tuples(result, "doc_id", "text", "n_chars")) == [
        (1, "ab", 2),
        (2, "cd", 2),
        (4, "", 0),
        (5, "own", 3),
    ]


def test_removes_repeated_word_ngrams_and_long_substrings(without_broadcasts):
    rng, size = random.Random(3), 7
    tokens = [
        word + space
        for word in ("a", "bb", "c", "d" * 20)
        for space in (" ", "\n", " \t")
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(90))) for _ in range(60)]
    texts += ["", " ", "x " * size, "y " * (size + 1), f"one {'z' * 401} word"]
    words = [list(re.finditer(r"\S+", text)) for text in texts]
    ngrams = [
        [doc_words[i : i + size] for i in range(len(doc_words) - size + 1)]
        for doc_words in words
    ]
    counts = Counter(
        tuple(word[0] for word in ngram)
        for doc_ngrams in ngrams
        for ngram in doc_ngrams
    )
    rows, expected = list(enumerate(texts)), {}
    for doc_id, length, spans, _ in expected_cuts(rows, 400):
        repeated = (
            ngram
            for ngram in ngrams[doc_id]
            if counts[tuple(word[0] for word in ngram)] > 1
        )
        keep_mask = bytearray(b"\1" * length)
        for start, end in spans + [
            (ngram[0].start(), ngram[-1].end()) for ngram in repeated
        ]:
            keep_mask[start:end] = bytes(end - start)
        if any(keep_mask) or not length:
            expected[doc_id] = "".join(compress(texts[doc_id], keep_mask))
    result = repeats.remove_repeats(documents(without_broadcasts, rows), min_words=size)
    assert sorted(collect_tuples(result, "doc_id", "text")) == sorted(expected.items())


def test_query_reports_repeats_below_removal_threshold(spark, tmp_path):
    short, below_min_words = (
        " ".join(f"{size}w{i}" for i in range(size)) for size in (51, 49)
    )
    long = generate_text(120, "long")
    wrapped = generate_text(120, "wrapped")
    texts = [
        f"A {short} B",
        f"C {short} D",
        below_min_words,
        below_min_words,
        long,
        long,
        None,
    ]
    texts += [wrapped, wrapped.replace(" ", "\n")]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.repeat_dedup(spark, str(tmp_path)).orderBy("doc_id")
    assert collect_tuples(result, "n_removed", "n_kept_repeated") == [
        *[(0, len(short))] * 2,
        *[(0, 0)] * 2,
        *[(len(long.encode()), 0)] * 2,
        (0, 0),
        *[(0, len(wrapped.encode()))] * 2,
    ]


@pytest.mark.parametrize("min_words", [1, 7])
def test_retained_word_spans_match_brute_force(tiny_broadcasts, min_words):
    # Synthetic data: exact duplicates that are fully removed, and excerpts with altered whitespace.
    rng = random.Random(4)
    words = generate_text(300, "quoted").split()
    rows = edge_case_documents() + [(1, " ".join(words)), (2, " ".join(words))]
    rows.append((3, "x " * 99 + " x\t" * 9))
    for doc_id in range(4, 60):
        excerpt_words = words[rng.randrange(300) :][: rng.randrange(30)]
        excerpt = "".join(
            word + rng.choice([" "] * 9 + ["\n"]) for word in excerpt_words
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id % 9, doc_id)} {excerpt}{generate_text(doc_id % 5, -doc_id)}",
            )
        )
    cuts_df = repeats.cut_repeats(
        documents(tiny_broadcasts, rows), 61, min_words=min_words
    )
    assert collect_cuts(cuts_df.drop("word_spans")) == expected_cuts(rows, 61)
    actual = [
        (i, list(map(tuple, spans)))
        for i, spans in collect_tuples(cuts_df, "doc_id", "word_spans")
    ]
    assert sort_null_safe(actual) == expected_word_spans(rows, 61, min_words)


def test_only_texts_with_repeats_are_shuffled(tiny_broadcasts, monkeypatch):
    join_row_counts = []

    def spy_attach(df, *args):
        join_row_counts.append(df.count())
        return attach(df, *args)

    monkeypatch.setattr("tallylake.llm.corpus.attach", spy_attach)
    rows = [(doc_id, generate_text(150, doc_id % 290)) for doc_id in range(300)] + [
        (None, None)
    ]
    result = repeats.cut_repeats(materialize(documents(tiny_broadcasts, rows)))
    assert collect_cuts(result) == expected_cuts(rows, 400)
    assert join_row_counts == [20, 20]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_cuts(repeats.cut_repeats(documents(spark, rows))) == expected_cuts(
        rows, 400
    )


def test_query_matches_brute_force(spark, corpus, corpus_rows):
    n_kept_repeated = {
        doc_id: sum(end - start for start, end in spans)
        for doc_id, spans in expected_word_spans(corpus_rows, 400, 50)
    }
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_kept_repeated[doc_id],
        )
        for doc_id, size, spans, kept_bytes in expected_cuts(corpus_rows, 400)
    ]
    assert sorted(collect_tuples(queries.repeat_dedup(spark, corpus))) == sorted(
        expected
    )
