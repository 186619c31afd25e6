"""Tests for quality metrics, quantile sketch accuracy and outlier thresholds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tallylake.llm import quantiles, queries
from tallylake.llm.quality_rules import filter_quality, evaluate_quality
from tests.llm.corpora import (
    documents,
    sort_null_safe,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.samples import make_df, collect_tuples

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_counts(doc_id: int | None, text: str | None, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_counts_match_reference_on_edge_cases(without_broadcasts):
    nine_words = "a b c d e f g h i"
    rows = edge_case_documents() + [
        (1, "a\n \n \na\r\na\n\na"),
        (2, f"{nine_words} {generate_text(42, 2)} {nine_words}"),
        (3, f"{nine_words} {generate_text(41, 3)} {nine_words}"),
        (4, "x " * 9),
        (5, "#*$%&|<> \x00\x1c\x85  " + "w" * 50),
        (6, generate_text(19, 6)),
        (7, generate_text(20, 7)),
        (8, f"{generate_text(200_000, 8)} {nine_words} {nine_words} #"),
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(documents(without_broadcasts, rows))
    )
    assert sort_null_safe(collect_tuples(quality_df, *BASE_COLUMNS)) == sort_null_safe(
        expected_counts(*row) for row in rows
    )
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 3000), np.zeros(1000))
    rows = [(n % 7, value) for n, value in enumerate(values.tolist())]
    df = make_df(spark, "day int, value double", rows)
    merged = quantiles.merge(quantiles.build_sketch(df, ["day"], "value"), [])
    probabilities = {"low": 0.2, "middle": 0.5, "high": 0.99}
    count, *estimates = quantiles.estimate_quantiles(merged, [], probabilities).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 4000 and estimates == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


def test_thresholds_adapt_to_language_and_source(spark):
    def make_tabular_text(seed: int) -> str:
        return generate_text(100, seed).replace(" ", " | ")

    rows = [(n, generate_text(200, n), "en", "news") for n in range(400)]
    rows += [(n, make_tabular_text(n), "en", "tables") for n in range(400, 500)]
    rows += [(n, make_tabular_text(n), None, None) for n in range(500, 600)]
    rows += [
        (600, make_tabular_text(600), "en", "news"),
        (601, make_tabular_text(601), "en", "rare"),
    ]
    rows += [
        (602, make_tabular_text(602), None, "rare"),
        (603, generate_text(200, 603).upper(), "xx", "rare"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_quality(docs)
    assert filtered_df.columns == docs.columns
    assert set(range(604)) - {
        doc_id for (doc_id,) in collect_tuples(filtered_df, "doc_id")
    } == {600, 601, 603}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_tuples(evaluate_quality(documents(spark, rows)), "kept") == [
        (False,)
    ] * len(rows)


def test_query_verdicts_agree_with_quality_labels(
    spark, corpus, corpus_rows, quality_labels
):
    actual = collect_tuples(
        queries.quality_verdicts(spark, corpus), *BASE_COLUMNS, "kept"
    )
    assert sorted(row[:-1] for row in actual) == sorted(
        expected_counts(*row) for row in corpus_rows
    )
    confusion_matrix = Counter(
        (quality_labels.get(row[0]), row[-1]) for row in actual if not row[-2]
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
