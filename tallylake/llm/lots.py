"""Two-phase aggregation by hash, for documents with too many hashes to explode into rows.

Documents are partitioned by key into size-bounded *lots*, and hashes into the same number of
*buckets*. Each lot pre-aggregates its hashes and emits one row of packed records per bucket. These
partial aggregates are merged by bucket, and the totals are shuffled back by lot. A bucket therefore
receives each hash at most once per lot, regardless of skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import find_run_starts
from tallylake.llm.tasks import Columns, map_numbered_groups
from tallylake.sources.files import ScratchSpace

LOT_BYTES = 2**22
BUCKETS_PER_TASK = 4

# A row key as two big-endian integers, which sort in the same order as its bytes.
KEY_DTYPE = np.dtype([("high", ">u8"), ("low", ">u8")])
OCCURRENCE_DTYPE = np.dtype(
    [("hash", "i8"), ("high", "u8"), ("low", "u8"), ("at", "i4"), ("count", "i4")]
)


def make_records(kind: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array of dtype `kind` from one array per field."""
    return np.asarray(np.rec.fromarrays(fields, dtype=kind))


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the records between each pair of consecutive offsets into one binary value."""
    buffers = map(
        pa.py_buffer, (records.itemsize * offsets.astype(np.int64), records.tobytes())
    )
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])


def unpack_records(
    values: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary values, returning the records and the index of each one's source value."""
    counts = pc.binary_length(values).to_numpy() // kind.itemsize
    return np.frombuffer(b"".join(values.to_pylist()), kind), np.arange(
        len(values)
    ).repeat(counts)


class BucketResponses:
    """The response records returned to a lot, indexed by their unique `hash`."""

    def __init__(self, records: np.ndarray):
        self._records = records
        self._index = pd.Index(records["hash"].copy())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes that have a response, and the matching records."""
        indices = self._index.get_indexer(hashes.view(np.int64))
        hits = np.flatnonzero(indices >= 0)
        return hits, self._records.take(indices[hits])


class BucketedTable:
    """A materialized table hashed by `key` into lots, whose count scales with `column`'s bytes."""

    def __init__(self, rows: DataFrame, column: str):
        min_lots = (rows.agg(F.sum(F.octet_length(column))).first()[0] or 1) / LOT_BYTES
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self._tasks = cores * math.ceil(min_lots / (cores * BUCKETS_PER_TASK))
        self.count = self._tasks * math.ceil(min_lots / self._tasks)
        self._rows = rows.withColumn("lot", self.number_of(F.xxhash64("key")))

    def number_of(self, hash_col: Column) -> Column:
        """Return the lot or bucket id for a hash."""
        return F.pmod(hash_col, F.lit(self.count)).cast("int")

    def tally(self, func: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Pre-aggregate each lot by `hash` and pack the records into one `parcel` per `bucket`."""
        num_buckets = self.count

        def aggregate_lot(rows: pa.Table) -> Iterator[Columns]:
            records = func(rows)
            bucket_ids, payloads = _pack_by_destination(
                records, records["hash"] % num_buckets
            )
            lot_ids = np.full(len(bucket_ids), rows["lot"][0].as_py())
            yield {"lot": lot_ids, "bucket": bucket_ids, "parcel": payloads}

        schema = "lot int, bucket int, parcel binary"
        return map_numbered_groups(
            self._rows, "lot", self._tasks, aggregate_lot, schema
        )

    def reply(
        self,
        partials: DataFrame,
        kind: np.dtype,
        func: Callable[[np.ndarray, pa.Table], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Reduce each bucket with `func` and pack the responses into one `parcel` per `lot`.

        `func` receives the bucket's records and its rows with a null `parcel`. It returns the
        positions of the records that get a response, and those responses.
        """

        def reduce_bucket(group: pa.Table) -> Iterator[Columns]:
            payloads, other_rows = _split_payloads_and_rows(group)
            records, row_ids = unpack_records(payloads["parcel"], kind)
            indices, responses = func(records, other_rows)
            lot_ids, packed = _pack_by_destination(
                responses, payloads["lot"].to_numpy()[row_ids[indices]]
            )
            yield {"lot": lot_ids, "parcel": packed}

        return map_numbered_groups(
            partials, "bucket", self._tasks, reduce_bucket, "lot int, parcel binary"
        )

    def map(
        self,
        responses: DataFrame,
        kind: np.dtype,
        func: Callable[[pa.Table, BucketResponses], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each lot and its responses, skipping lots that have none."""

        def process_lot(group: pa.Table) -> Iterator[Columns]:
            payloads, rows = _split_payloads_and_rows(group)
            if len(payloads):
                yield from func(
                    rows, BucketResponses(unpack_records(payloads["parcel"], kind)[0])
                )

        combined = self._rows.unionByName(responses, allowMissingColumns=True)
        return map_numbered_groups(combined, "lot", self._tasks, process_lot, schema)


class DuplicateRecords(NamedTuple):
    """Records with a duplicate hash, their key indices (`owners`) and first occurrences (`holders`)."""

    keys: pa.Array
    owners: np.ndarray
    records: np.ndarray
    holders: np.ndarray

    @property
    def is_later(self) -> np.ndarray:
        """A mask of the records whose hash first occurs in a different document."""
        doc_keys = unpack_records(self.keys, KEY_DTYPE)[0].take(self.owners)
        return (doc_keys["high"] != self.holders["high"]) | (
            doc_keys["low"] != self.holders["low"]
        )

    def sources(self, indices: np.ndarray) -> pa.Array:
        """Return the row key of the first occurrence for each record at `indices`."""
        halves = (self.holders[half][indices] for half in KEY_DTYPE.names)
        return pack_records(
            make_records(KEY_DTYPE, *halves), np.arange(len(indices) + 1)
        )


def map_duplicates(
    rows: DataFrame,
    kind: np.dtype,
    func: Callable[[DuplicateRecords], Columns],
    schema: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Apply `func` to records with a duplicate `hash`, passing all those of a key in one call.

    `rows` must be materialized, with a row `key` and packed `records` ordered by `at` within each
    hash. The first occurrence of a hash is the one with the smallest key, then the smallest `at`.
    """
    bucketed = BucketedTable(rows, "records")
    first_occurrences = bucketed.reply(
        bucketed.tally(partial(_local_first_occurrences, kind)),
        OCCURRENCE_DTYPE,
        _global_first_occurrences,
    )

    def process_lot(table: pa.Table, responses: BucketResponses) -> Iterator[Columns]:
        keys = table["key"].combine_chunks().dictionary_encode()
        records, row_ids = unpack_records(table["records"], kind)
        hits, occurrences = responses.find(records["hash"])
        key_ids = keys.indices.to_numpy().astype(np.int64)[row_ids[hits]]
        yield func(
            DuplicateRecords(keys.dictionary, key_ids, records.take(hits), occurrences)
        )

    return bucketed.map(
        scratch.materialize(first_occurrences), OCCURRENCE_DTYPE, process_lot, schema
    )


def _split_payloads_and_rows(group: pa.Table) -> tuple[pa.Table, pa.Table]:
    return group.filter(group["parcel"].is_valid()), group.filter(
        group["parcel"].is_null()
    )


def _pack_by_destination(
    records: np.ndarray, dest_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct destination ids and the packed records for each."""
    order = dest_ids.astype(np.min_scalar_type(dest_ids.max(initial=0))).argsort(
        kind="stable"
    )
    run_starts = find_run_starts(dest_ids[order])
    return dest_ids[order[run_starts]], pack_records(
        records.take(order), np.append(run_starts, len(order))
    )


def _local_first_occurrences(kind: np.dtype, rows: pa.Table) -> np.ndarray:
    rows = rows.sort_by("key")
    records, row_ids = unpack_records(rows["records"], kind)
    order = records["hash"].argsort()
    run_starts = find_run_starts(records["hash"][order])
    first_indices = np.minimum.reduceat(order, run_starts)
    keys = unpack_records(rows["key"], KEY_DTYPE)[0].take(row_ids[first_indices])
    earliest = records.take(first_indices)
    counts = np.diff(run_starts, append=len(order))
    return make_records(
        OCCURRENCE_DTYPE,
        earliest["hash"],
        keys["high"],
        keys["low"],
        earliest["at"],
        counts,
    )


def _global_first_occurrences(
    holders: np.ndarray, _: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    codes = pd.factorize(holders["hash"])[0]
    duplicates = np.flatnonzero(np.bincount(codes, holders["count"])[codes] > 1)
    order = duplicates[
        np.lexsort(
            [holders["low"][duplicates], holders["high"][duplicates], codes[duplicates]]
        )
    ]
    run_starts = find_run_starts(codes[order])
    return order, holders.take(
        order[run_starts].repeat(np.diff(run_starts, append=len(order)))
    )
