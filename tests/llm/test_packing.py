"""Check token ids against direct tokenization and sequence packing against best-fit decreasing."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallylake.llm import packing, queries
from tallylake.llm.tokens import tokenize
from tests.llm.corpora import (
    documents,
    sort_null_safe,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_df, collect_tuples


def expected_pieces(rows: list[tuple], tokenizer_path, max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece = ids[start : start + max_length]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return sort_null_safe(pieces)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in remaining_capacities if free >= length), default=None
        )
        if best_fit is None:
            remaining_capacities.append(capacity - length)
        else:
            remaining_capacities[remaining_capacities.index(best_fit)] -= length
    return len(remaining_capacities)


def count_sequences(packed_df, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within `capacity`."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id] <= capacity - length
        end_offsets[sequence_id] += length
    return len(end_offsets)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, tokenizer_dir, name):
    edge_case_text = (
        "It's  ΟΔΟΣ é ́x İ a<|endoftext|>b 12 34\x1c\x00   'll " + "w" * 99
    )
    rows = edge_case_documents() + [
        (1, edge_case_text),
        (2, "a " * 63),
        (3, "a " * 64),
        (4, generate_text(30_000, 4)),
    ]
    rows.append((5, "^ 2^8 ^^ x^"))
    pieces_df = tokenize(
        with_conflicting_columns(documents(spark, rows)), str(tokenizer_dir / name), 64
    )
    assert sort_null_safe(collect_tuples(pieces_df)) == expected_pieces(
        rows, tokenizer_dir / name, 64
    )


def test_sequences_contain_pieces_at_assigned_offsets(spark, tokenizer_dir):
    tokenizer_path = tokenizer_dir / "word_bpe_49k.json"
    packed_df = packing.pack_pieces(
        tokenize(documents(spark, edge_case_documents()), str(tokenizer_path), 128), 128
    )
    assert packed_df.count() == len(
        expected_pieces(edge_case_documents(), tokenizer_path, 128)
    )
    sequences = dict(
        collect_tuples(packing.build_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == count_sequences(packed_df, 128)
    for sequence_id, offset, ids in collect_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_evolutionary_packing_outperforms_best_fit_decreasing(spark):
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, 60)
    second = rng.integers(250, 260, 60)
    lengths = np.concatenate([first, second, 1000 - first - second]).tolist()
    packed_df = packing.pack_pieces(make_df(spark, "length int", zip(lengths)), 1000)
    assert 60 <= count_sequences(packed_df, 1000) < best_fit_decreasing(lengths, 1000)


def test_identical_pieces_are_distributed_across_groups(spark):
    pieces_df = spark.range(600).selectExpr(
        "5 AS length", "'mine' AS item", "'old' AS offset"
    )
    packed_df = packing.pack_pieces(
        pieces_df, 10, packing.EvolutionConfig(group_pieces=100)
    )
    assert packed_df.columns == ["length", "item", "sequence_id", "offset"]
    assert packed_df.count() == 600 and 300 <= count_sequences(packed_df, 10) <= 303


def test_empty_input_null_length_and_oversized_piece(spark):
    assert queries.packing_layout(documents(spark, [])).isEmpty()
    assert collect_tuples(
        packing.pack_pieces(make_df(spark, "length int", [(None,)]), 10), "offset"
    ) == [(0,)]
    with pytest.raises(ValueError, match="11 tokens"):
        packing.pack_pieces(make_df(spark, "length int", [(11,)]), 10)


def test_query_packs_all_pieces_no_worse_than_best_fit_decreasing(
    spark, corpus, corpus_rows, tokenizer_dir
):
    packed_df = queries.packed_sequences(spark, corpus)
    pieces = expected_pieces(corpus_rows, tokenizer_dir / "word_bpe_49k.json", 2048)
    actual = collect_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert sorted(actual) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    lengths = [piece[3] for piece in pieces]
    assert count_sequences(packed_df, 2048) <= best_fit_decreasing(lengths, 2048)
