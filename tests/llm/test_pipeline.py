"""End-to-end tests of the corpus pipeline on the sample corpus, edge cases and empty input."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tallylake.llm.corpus import read_corpus
from tallylake.sources.files import materialize
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.samples import make_df, collect_tuples


def test_each_stage_consumes_previous_stage_output(spark, corpus, quality_labels):
    docs = source_df = read_corpus(spark, corpus)
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus))
        assert docs.dtypes == source_df.dtypes
        results.append(collect_tuples(docs, "doc_id", "text"))
    filtered, deduped, trimmed = map(dict, results[:3])
    mixed = results[3]
    misclassified = [
        doc_id
        for doc_id, label in quality_labels.items()
        if label != (doc_id in filtered)
    ]
    assert len(misclassified) <= 0.02 * len(quality_labels)
    assert deduped.items() < filtered.items() and len(set(deduped.values())) == len(
        deduped
    )
    assert trimmed.keys() <= deduped.keys()
    assert (
        0
        < sum(text != deduped[doc_id] for doc_id, text in trimmed.items())
        < len(trimmed) / 4
    )
    assert all(
        set(split_words(text)) <= set(split_words(trimmed[doc_id]))
        for doc_id, text in mixed
    )
    word_counts = [
        sum(len(split_words(text)) for _, text in rows)
        for rows in (trimmed.items(), mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=10)
    first_pieces = corpus_pipeline.run(spark, corpus).filter("piece = 0")
    assert sorted(collect_tuples(first_pieces, "doc_id")) == sorted(
        (doc_id,) for doc_id, _ in mixed
    )


@pytest.mark.parametrize(
    "rows", [[], [*edge_case_documents(), (1, generate_text(30_000, "long"))]]
)
def test_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = make_df(spark, "doc_id bigint, quality int", [(None, None)])
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
        )
    }
    assert packed_ids <= {row[0] for row in rows} and (1 in packed_ids) == bool(rows)


def test_removes_repeated_passage_of_short_words(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    assert len(passage) < 400
    docs = documents(spark, [(1, f"a {passage} b"), (2, f"c {passage} d"), (3, "own")])
    result = corpus_pipeline.cut_repeated_text(spark, docs, str(tmp_path))
    assert sorted(collect_tuples(result, "doc_id", "text")) == [
        (1, "a  b"),
        (2, "c  d"),
        (3, "own"),
    ]
