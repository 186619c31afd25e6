"""Near-duplicate detection using SimHash fingerprints bucketed by Golay-code fuzzy keys.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Fingerprints are
joined on their fuzzy keys (see `golay`) and verified by Hamming distance. A key fixes 45 of the 64
bits, which bounds bucket size for any corpus. Tasks emit a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallylake.llm import golay
from tallylake.llm.arrays import lengths_to_offsets
from tallylake.llm.corpus import (
    attach,
    id_in,
    keyed_rows,
    keyed_texts,
    dedup_keyed_rows,
    workspace,
)
from tallylake.llm.tasks import Columns, map_batches, map_texts
from tallylake.operators.components import connected_components
from tallylake.operators.joins import join_lookup
from tallylake.sources.files import materialize

SEED = 42
# Up to this bucket size, pairwise comparison is cheaper than sorting.
SMALL_BUCKET_SIZE = 64
BIT_FLIP_MASKS = np.array([0, *(1 << bit for bit in range(64))], np.uint64)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the `doc_id`, signed `fingerprint` and `component_id` of each row in `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, and each component is
    identified by its smallest id. Texts that are null or have no words get fingerprint zero and
    are matched as usual. Duplicate rows are preserved. Rows with a null id are also matched, but
    `component_id` is null only if the component has no other id. Other columns are ignored.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        id_in("key").alias("doc_id"),
        "fingerprint",
        id_in("first_key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id and preserving all columns."""
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("key = first_key")
        .select("key")
    )
    return dedup_keyed_rows(
        attach(keyed_rows(docs), canonical_keys, "left_semi")
    ).select("doc.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bitwise majority of the ASCII-lowercased shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`node`, `root`) between distinct `fingerprint` values.

    The edges form the same connected components as all pairs within `max_distance` would.
    """
    if not 0 <= max_distance <= golay.GUARANTEED_DISTANCE:
        raise ValueError(
            f"fuzzy keys find distances of 0 to {golay.GUARANTEED_DISTANCE} bits"
        )

    def compute_fuzzy_keys(batch: pa.RecordBatch) -> Columns:
        fuzzy_keys, source_fingerprints = golay.fuzzy_keys(
            batch["fingerprint"].to_numpy()
        )
        return {"fuzzy_key": fuzzy_keys, "fingerprint": source_fingerprints}

    keyed_fingerprints = map_batches(
        fingerprints.select("fingerprint"),
        compute_fuzzy_keys,
        "fuzzy_key bigint, fingerprint bigint",
    )
    buckets = keyed_fingerprints.groupBy("fuzzy_key").agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidate_buckets = buckets.filter("size(members) > 1").select("members")
    edges = map_batches(
        candidate_buckets, partial(_verify, max_distance), "node bigint, root bigint"
    )
    return edges.distinct()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, and its component's minimum key as `first_key`."""

    def compute_fingerprints(rows, texts) -> Columns:
        return {
            "key": rows["key"],
            "fingerprint": [fingerprint(t, shingle_words) for t in texts],
        }

    with workspace(docs.sparkSession) as scratch:
        doc_fingerprints = scratch.materialize(
            map_texts(
                keyed_texts(docs),
                compute_fingerprints,
                "key binary, fingerprint bigint",
            )
        )
        distinct_fingerprints = scratch.materialize(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
        )
        roots = connected_components(
            fingerprint_links(distinct_fingerprints, max_distance)
        )
        members = scratch.materialize(
            join_lookup(
                distinct_fingerprints, roots.toDF("fingerprint", "root"), "fingerprint"
            ).withColumn("root", F.coalesce("root", "fingerprint"))
        )
        canonical_keys = members.groupBy("root").agg(F.min("key").alias("first_key"))
        component_lookup = join_lookup(members, canonical_keys, "root").select(
            "fingerprint", "first_key"
        )
        return materialize(
            join_lookup(doc_fingerprints, component_lookup, "fingerprint")
        )


def _verify(max_distance: int, batch: pa.RecordBatch) -> Columns:
    members = batch["members"].flatten().to_numpy()
    bits = members.view(np.uint64)
    edges = [np.empty((2, 0), np.int64)]
    for pairs in _candidates(bits, batch["members"].value_lengths().to_numpy()):
        distances = np.bitwise_count(bits[pairs[0]] ^ bits[pairs[1]])
        edges.append(members[pairs[:, distances <= max_distance]])
    return _spanning_forest(np.hstack(edges))


def _candidates(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield candidate index pairs per contiguous bucket. Pair count is linear in bucket size."""
    offsets = lengths_to_offsets(bucket_sizes)
    bucket_ends = np.repeat(offsets[1:], bucket_sizes)
    positions = np.flatnonzero(
        np.repeat(bucket_sizes <= SMALL_BUCKET_SIZE, bucket_sizes)
    )
    for gap in range(1, SMALL_BUCKET_SIZE):
        positions = positions[positions + gap < bucket_ends[positions]]
        yield np.stack([positions, positions + gap])
    for bucket in np.flatnonzero(bucket_sizes > SMALL_BUCKET_SIZE):
        yield offsets[bucket] + _pairs_by_midpoint(
            fingerprints[offsets[bucket] : offsets[bucket + 1]]
        )


def _pairs_by_midpoint(fingerprints: np.ndarray) -> np.ndarray:
    """Group fingerprints within one bit of a common midpoint and pair each with its group's first.

    If the midpoint is itself one of the fingerprints, it comes first in its group.
    """
    midpoints = (BIT_FLIP_MASKS[:, None] ^ fingerprints).ravel()
    _, first_indices, group_ids = np.unique(
        midpoints, return_index=True, return_inverse=True
    )
    pairs = np.stack([first_indices[group_ids], np.arange(len(midpoints))]) % len(
        fingerprints
    )
    return pairs[:, pairs[0] != pairs[1]]


def _spanning_forest(edges: np.ndarray) -> Columns:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
