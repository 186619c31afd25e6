"""Check bucketed hash grouping against a dictionary-based reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tallylake.llm import lots
from tallylake.llm.corpus import workspace
from tests.samples import make_df, collect_tuples

HASH_POSITION_DTYPE = np.dtype([("hash", "i8"), ("at", "i4")])


@pytest.mark.parametrize("lot_bytes", [300, lots.LOT_BYTES])
def test_duplicate_hashes_map_to_first_occurrence(spark, monkeypatch, lot_bytes):
    monkeypatch.setattr(lots, "LOT_BYTES", lot_bytes)
    rng = random.Random(1)
    occurrences = defaultdict(list)
    hashes = [
        (rng.randbytes(16), rng.choices(range(-500, 500), k=n % 20)) for n in range(100)
    ]
    hashes += [
        hashes[19],
        (bytes(16), [2**63 - 1, -(2**63), -(2**63)]),
        (b"\xff" * 16, [7] * 500),
    ]
    for key, values in hashes:
        for position, value in enumerate(values):
            occurrences[value].append((key, position))
    rows = [
        (
            key,
            lots.make_records(
                HASH_POSITION_DTYPE, np.array(values), np.arange(len(values))
            ).tobytes(),
        )
        for key, values in hashes
    ]

    def build_columns(duplicates):
        current = {
            "key": duplicates.keys.take(duplicates.owners),
            "at": duplicates.records["at"],
        }
        first = {
            "source": duplicates.sources(np.arange(len(current["at"]))),
            "there": duplicates.holders["at"],
        }
        return current | first | {"is_later": duplicates.is_later}

    schema = "key binary, at int, source binary, there int, is_later boolean"
    with workspace(spark) as scratch:
        records_df = make_df(spark, "key binary, records binary", rows)
        actual = collect_tuples(
            lots.map_duplicates(
                records_df, HASH_POSITION_DTYPE, build_columns, schema, scratch
            )
        )
    duplicate_groups = [group for group in occurrences.values() if len(group) > 1]
    pairs = [
        (occurrence, min(group)) for group in duplicate_groups for occurrence in group
    ]
    assert sorted(actual) == sorted(
        (*current, *first, current[0] != first[0]) for current, first in pairs
    )


def test_bucket_count_scales_with_data_size(spark, monkeypatch):
    monkeypatch.setattr(lots, "LOT_BYTES", 1000)
    for n_rows in (100, 10_000):
        df = spark.range(n_rows).selectExpr("id AS key", "repeat('x', 100) AS text")
        assert lots.BucketedTable(df, "text").count * 1000 >= n_rows * 100
