"""Exact substring deduplication: remove all occurrences of every long duplicated byte string.

A *window* is a substring of `min_bytes` bytes. It is duplicated if its suffix shares a prefix of
that length with an adjacent suffix in sorted order, which `bwt` computes for a collection of
strings. A single Burrows-Wheeler transform (BWT) of the whole corpus could not be distributed, so
the corpus is partitioned into small collections that keep identical windows together:

1. Each window selects a content-defined *core*, about five sixths of its length. Consecutive
   windows with the same core form a *fragment*. A unique core cannot be part of a duplicate.
2. Identical fragments are deduplicated and weighted by their occurrence count.
3. Skewed cores (too many distinct fragments) are split by extending them, until none remain.
4. Fragments are grouped into collections without splitting a core. Each core is encoded as a short
   label, so a collection takes about 135 steps regardless of document length.

Cores are compared by 128-bit digest; all other bytes are compared by the BWT itself.

Duplicate word sequences are found the same way, after encoding each word as its 64-bit hash.
That search skips a core if the byte-level pass has already removed all of its fragments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallylake.llm import bwt
from tallylake.llm.arrays import (
    GOLDEN_GAMMA,
    coverage_mask,
    lengths_to_offsets,
    expand_ranges,
    slices_by_size,
    sliding_argmin,
)
from tallylake.llm.corpus import attach, attach_sparse, keyed_texts, workspace
from tallylake.llm.spans import cut_spans, remove_spans
from tallylake.llm.tasks import Columns, map_partitions, map_texts
from tallylake.llm.texts import WORD_CODE_BYTES, Texts
from tallylake.operators.joins import join_lookup, union_all
from tallylake.session import shuffle_partitions
from tallylake.sources.files import ScratchSpace, materialize

COLLECTION_SIZE = 2048
COLLECTIONS_PER_FILE = 64
# Zones per window. The zone containing the minimizer (lowest-hash 8-byte gram) determines the core.
ZONES = 6
WINDOWS_PER_BATCH = 2**15
# A core label is a reserved marker symbol followed by the core's three-digit id in the collection.
MARK, FIRST_LETTER, LABEL_LENGTH = 1, 2, 4

# Split a fragment into the windows that extend far to the left of the core, and the rest. In each
# half, the core is extended with the bytes common to all of that half's windows.
SPLIT_FRAGMENT_SQL = """
    inline(filter(array(
        if(length(before) >= leftward, named_struct(
            'core', unhex(md5(concat(X'00', core, substr(before, -leftward)))),
            'reach', reach - leftward,
            'before', substr(before, 1, length(before) - leftward),
            'after', substr(after, 1, reach - leftward),
            'start', start), NULL),
        if(length(after) >= rightward, named_struct(
            'core', unhex(md5(concat(X'01', core, substr(after, 1, rightward)))),
            'reach', reach - rightward,
            'before', substr(before, skipped + 1),
            'after', substr(after, rightward + 1),
            'start', start + skipped), NULL)
    ), half -> half IS NOT NULL))
"""


@dataclass(frozen=True)
class _WindowSizes:
    """Sizes derived from the window length."""

    window: int
    in_words: bool = False

    def spell(self, texts: Texts) -> Texts:
        return texts.word_codes if self.in_words else texts

    @property
    def octets(self) -> int:
        return self.window - 7

    @property
    def zone(self) -> int:
        return -(-self.octets // ZONES)

    @property
    def reach(self) -> int:
        """Number of bytes in a window outside its core."""
        return self.zone - 1

    @property
    def core(self) -> int:
        return self.window - self.reach


def cut_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    collection_size: int = COLLECTION_SIZE,
    min_words: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings, returning `doc_id`, `n_bytes`, removed `spans` and `kept` bytes.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also starts elsewhere in
    the input, including in the same text or at an overlapping position. Null text is treated as
    empty. Each row is a separate document regardless of id, so duplicate rows count as duplicate
    text. Other columns are ignored. `collection_size` limits how many strings a task sorts at once
    and does not affect the result.

    If `min_words` is set, `word_spans` lists the input ranges that lie in a duplicate sequence of
    at least that many words but are kept because it has too few bytes or differs in whitespace.
    """
    spans = _find_repeated_spans(docs, _WindowSizes(min_bytes), collection_size)
    columns = ["doc.doc_id", "n_bytes", "spans", "kept"]
    if min_words is not None:
        word_spans = _find_repeated_word_spans(
            docs, min_words, collection_size, spans
        ).dropDuplicates(["key"])
        spans = materialize(
            spans.join(word_spans.toDF("key", "word_spans"), "key", "full")
        )
        columns.append(F.coalesce("word_spans", F.array()).alias("word_spans"))
    return cut_spans(docs.select("doc_id", "text"), spans).select(columns)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove duplicate substrings at character boundaries, dropping documents that become empty.

    If `min_words` is set, also remove every duplicate sequence of at least that many words,
    regardless of its byte length or the whitespace between its words.
    """
    spans = _find_repeated_spans(docs, _WindowSizes(min_bytes), COLLECTION_SIZE)
    if min_words is not None:
        word_spans = _find_repeated_word_spans(docs, min_words, COLLECTION_SIZE, spans)
        spans_by_key = union_all([spans, word_spans]).groupBy("key")
        spans = materialize(
            spans_by_key.agg(F.flatten(F.collect_list("spans")).alias("spans"))
        )
    return remove_spans(docs, spans)


def _find_repeated_word_spans(
    docs: DataFrame, min_words: int, collection_size: int, byte_spans: DataFrame
) -> DataFrame:
    """Return the byte ranges of duplicate word sequences not already covered by `byte_spans`."""
    shape = _WindowSizes(min_words * WORD_CODE_BYTES, in_words=True)
    removed_spans = byte_spans.withColumnRenamed("spans", "removed")
    word_spans = attach(
        _find_repeated_spans(docs, shape, collection_size, removed_spans), removed_spans
    )
    return map_texts(
        attach_sparse(keyed_texts(docs), materialize(word_spans), "inner"),
        _word_spans_to_byte_spans,
        "key binary, spans array<struct<start: bigint, end: bigint>>",
    )


def _find_repeated_spans(
    docs: DataFrame,
    shape: _WindowSizes,
    collection_size: int,
    removed_spans: DataFrame | None = None,
) -> DataFrame:
    if shape.window < 8:
        raise ValueError("repeats must have at least 8 bytes, or a word")
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    with workspace(spark) as scratch:
        annotated_texts = (
            texts if removed_spans is None else attach_sparse(texts, removed_spans)
        )
        candidates = _candidates(annotated_texts, shape, scratch)
        fragments = map_texts(
            attach_sparse(texts, candidates, "inner"),
            partial(_fragment_bytes, shape),
            "core binary, before binary, after binary, key binary, start int, copies int",
        ).withColumn("reach", F.lit(shape.reach))
        balanced_fragments = _split_skewed_cores(fragments, collection_size, scratch)
        unique_windows = map_partitions(
            balanced_fragments.repartition(
                shuffle_partitions(spark), "core"
            ).sortWithinPartitions("core"),
            partial(_search_collections, collection_size, scratch.folder()),
            "key binary, start int, windows int",
        )
        candidate_windows = candidates.selectExpr(
            "key", "inline(fragments)"
        ).selectExpr("key", "start", "windows * copies AS windows")
        return materialize(
            _windows_to_spans(candidate_windows, unique_windows, shape.window)
        )


def _candidates(
    texts: DataFrame, shape: _WindowSizes, scratch: ScratchSpace
) -> DataFrame:
    """Collect, per row key, the `fragments` whose core is duplicated and not yet fully removed."""
    schema = (
        "key binary, start int, windows int, lead int, copies int, core_hash bigint,"
        " is_open boolean"
    )
    fragments = scratch.materialize(
        map_texts(texts, partial(_build_fragments, shape), schema)
    )
    core_counts = fragments.groupBy("core_hash").agg(
        F.sum("copies").alias("count"), F.max("is_open").alias("is_open")
    )
    duplicate_cores = scratch.materialize(
        core_counts.filter("count > 1 AND is_open").select("core_hash")
    )
    candidates = scratch.materialize(
        join_lookup(fragments, duplicate_cores, "core_hash", how="left_semi")
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("start", "windows", "lead", "copies")).alias(
                "fragments"
            )
        )
    )
    scratch.release(fragments, duplicate_cores)
    return candidates


def _split_skewed_cores(
    fragments: DataFrame, max_per_core: int, scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate fragments and split cores until each has at most `max_per_core` fragments.

    Each iteration halves the `reach` of the skewed cores.
    """
    balanced_parts = []
    while True:
        distinct_fragments = scratch.materialize(
            fragments.groupBy("core", "reach", "before", "after")
            .agg(
                F.sum("copies").alias("copies"),
                F.min(F.struct("key", "start")).alias("first"),
            )
            .selectExpr("* EXCEPT (first)", "first.*")
        )
        core_counts = distinct_fragments.groupBy("core").count()
        skewed_cores = scratch.materialize(
            core_counts.filter(F.col("count") > max_per_core).select("core")
        )
        if skewed_cores.isEmpty():
            return union_all([*balanced_parts, distinct_fragments])
        balanced_parts.append(
            join_lookup(distinct_fragments, skewed_cores, "core", how="left_anti")
        )
        fragments = (
            join_lookup(distinct_fragments, skewed_cores, "core", how="left_semi")
            .selectExpr(
                "*",
                "int((reach + 1) DIV 2) AS leftward",
                "reach + 1 - leftward AS rightward",
                "greatest(length(before) + 1 - leftward, 0) AS skipped",
            )
            .selectExpr("key", "copies", SPLIT_FRAGMENT_SQL)
        )


def _windows_to_spans(
    candidate_windows: DataFrame, unique_windows: DataFrame, min_bytes: int
) -> DataFrame:
    """Subtract the unique windows from the candidates and return the byte spans the rest cover.

    Adjacent runs merge because their boundary deltas cancel out.
    """
    signed_runs = candidate_windows.withColumn("sign", F.lit(1)).unionByName(
        unique_windows.withColumn("sign", F.lit(-1))
    )
    deltas = signed_runs.selectExpr(
        "key", "stack(2, start, sign, start + windows, -sign) AS (at, step)"
    )
    boundaries = (
        deltas.groupBy("key", "at").agg(F.sum("step").alias("step")).filter("step != 0")
    )
    return boundaries.groupBy("key").agg(
        F.expr(
            f"""zip_with(
            sort_array(collect_list(at) FILTER (WHERE step > 0)),
            sort_array(collect_list(at) FILTER (WHERE step < 0)),
            (first, beyond) -> struct(first AS start, beyond + {min_bytes - 1} AS end)) AS spans"""
        )
    )


def _word_spans_to_byte_spans(rows: pa.RecordBatch, texts: Texts) -> Columns:
    """Convert spans of word codes to spans of retained bytes.

    Partially covered codes are ignored, since they may have matched by chance.
    """
    span_counts = rows["spans"].value_lengths().to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), span_counts)
    code_starts, code_ends = map(np.asarray, rows["spans"].flatten().flatten())
    first_words = (
        texts.word_offsets[text_indices]
        + (code_starts + WORD_CODE_BYTES - 1) // WORD_CODE_BYTES
    )
    last_words = texts.word_offsets[text_indices] + code_ends // WORD_CODE_BYTES - 1
    has_full_word = first_words <= last_words
    byte_ranges = (
        texts.words[0][first_words[has_full_word]],
        texts.words[1][last_words[has_full_word]],
    )
    starts, ends = texts.runs(
        coverage_mask(*byte_ranges, len(texts.data)) & _retained_byte_mask(rows, texts)
    )
    list_offsets = np.searchsorted(starts, texts.offsets)
    text_starts = texts.offsets[:-1].repeat(np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return {"key": rows["key"], "spans": pa.ListArray.from_arrays(list_offsets, spans)}


def _retained_byte_mask(rows: pa.RecordBatch, texts: Texts) -> np.ndarray:
    """Return a mask of the bytes outside each text's `removed` spans."""
    text_starts = texts.offsets[:-1].repeat(
        rows["removed"].value_lengths().fill_null(0)
    )
    starts, ends = map(np.asarray, rows["removed"].flatten().flatten())
    return ~coverage_mask(text_starts + starts, text_starts + ends, len(texts.data))


def _overlaps_retained_bytes(
    rows: pa.RecordBatch,
    texts: Texts,
    starts: np.ndarray,
    ends: np.ndarray,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Check each word-code range for retained bytes in the words it overlaps or borders."""
    first_words = np.maximum(
        (starts - 1) // WORD_CODE_BYTES, texts.word_offsets[text_indices]
    )
    last_words = np.minimum(
        ends // WORD_CODE_BYTES, texts.word_offsets[text_indices + 1] - 1
    )
    retained_starts, retained_ends = texts.runs(_retained_byte_mask(rows, texts))
    num_runs_started = np.searchsorted(retained_starts, texts.words[1][last_words])
    return num_runs_started > np.searchsorted(
        retained_ends, texts.words[0][first_words], "right"
    )


def _runs_by_core(shape: _WindowSizes, texts: Texts) -> tuple[np.ndarray, ...]:
    """Return the start, core start, window count and text index of each run sharing a core."""
    start_limits = np.maximum(texts.offsets[1:] - shape.window + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[start_limits] = True
    num_windows = max(len(texts.data) - shape.window + 1, 0)
    run_batches = [np.empty((2, 0), np.int64)]
    for batch_start in range(0, num_windows, WINDOWS_PER_BATCH):
        scan_start = max(batch_start - 1, 0)
        batch_end = min(batch_start + WINDOWS_PER_BATCH, num_windows)
        byte_ngrams = texts.octets[scan_start : batch_end + shape.octets - 1]
        minimizers = sliding_argmin(byte_ngrams * GOLDEN_GAMMA, shape.octets)
        core_starts = (
            minimizers
            - (minimizers - np.arange(batch_end - scan_start))
            // shape.zone
            * shape.zone
        )
        run_starts = np.flatnonzero(
            (np.diff(core_starts, prepend=-1) != 0) | is_boundary[scan_start:batch_end]
        )
        run_starts = run_starts[scan_start + run_starts >= batch_start]
        run_batches.append(scan_start + np.stack([run_starts, core_starts[run_starts]]))
    starts, core_starts = np.hstack(run_batches)
    window_counts = np.diff(starts, append=num_windows)
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    in_bounds = starts < start_limits[text_indices]
    return (
        starts[in_bounds],
        core_starts[in_bounds],
        window_counts[in_bounds],
        text_indices[in_bounds],
    )


def _build_fragments(
    shape: _WindowSizes, rows: pa.RecordBatch, plain: Texts
) -> Columns:
    """Build the fragments for a batch. `lead` is the offset of the core from the first window.

    Consecutive identical fragments, as in periodic text, collapse to one row with a `copies` count.
    """
    texts = shape.spell(plain)
    starts, core_starts, window_counts, text_indices = _runs_by_core(shape, texts)
    ends = starts + window_counts - 1 + shape.window
    has_retained_bytes = np.ones(len(starts), bool)
    if "removed" in rows.column_names:
        has_retained_bytes = _overlaps_retained_bytes(
            rows, plain, starts, ends, text_indices
        )
    core_hashes = texts.slice_hashes(core_starts, core_starts + shape.core)
    same_core_indices = np.flatnonzero(
        (np.diff(core_hashes) == 0) & (np.diff(text_indices) == 0)
    )
    current_bytes, next_bytes = (
        texts.slices(starts[idx], ends[idx])
        for idx in (same_core_indices, same_core_indices + 1)
    )
    is_new = np.ones(len(starts), bool)
    is_new[same_core_indices + 1] = np.fromiter(
        map(ne, current_bytes, next_bytes), bool
    )
    new_indices = np.flatnonzero(is_new)
    return {
        "key": rows["key"].take(text_indices[new_indices]),
        "start": starts[new_indices] - texts.offsets[text_indices[new_indices]],
        "windows": window_counts[new_indices],
        "lead": core_starts[new_indices] - starts[new_indices],
        "copies": np.diff(new_indices, append=len(starts)),
        "core_hash": core_hashes[new_indices].view(np.int64),
        "is_open": np.logical_or.reduceat(has_retained_bytes, new_indices),
    }


def _fragment_bytes(shape: _WindowSizes, rows: pa.RecordBatch, texts: Texts) -> Columns:
    texts = shape.spell(texts)
    text_indices = np.repeat(np.arange(len(texts)), rows["fragments"].value_lengths())
    starts, window_counts, core_offsets, copies = map(
        np.asarray, rows["fragments"].flatten().flatten()
    )
    absolute_starts = texts.offsets[text_indices] + starts
    core_starts = absolute_starts + core_offsets
    core_ends = absolute_starts + core_offsets + shape.core
    return {
        "core": list(map(xxh3_128_digest, texts.slices(core_starts, core_ends))),
        "before": list(texts.slices(absolute_starts, core_starts)),
        "after": list(
            texts.slices(core_ends, absolute_starts + window_counts - 1 + shape.window)
        ),
        "key": rows["key"].take(text_indices),
        "start": starts,
        "copies": copies,
    }


def _search_collections(
    size: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for collections in batched(
        _split_into_collections(batches, size), COLLECTIONS_PER_FILE
    ):
        longest_repeats = bwt.find_longest_repeats(
            list(map(_encode_collection, collections)), folder
        )
        for repeat_lengths, fragments in zip(longest_repeats, collections, strict=True):
            yield _find_unique_windows(fragments, repeat_lengths)


def _split_into_collections(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split fragments sorted by core into collections.

    The last collection of each batch is carried over, as its final core may continue in the next.
    """
    pending = []
    for batch in batches:
        fragments = pa.concat_batches([*pending, batch])
        core_counts = np.bincount(_encode_core_ids(fragments))
        offsets = lengths_to_offsets(core_counts)
        collections = [
            fragments[offsets[s.start] : offsets[s.stop]]
            for s in slices_by_size(core_counts, size)
        ]
        pending = collections[-1:]
        yield from collections[:-1]
    yield from pending


def _encode_core_ids(fragments: pa.RecordBatch) -> np.ndarray:
    return fragments["core"].dictionary_encode().indices.to_numpy()


def _find_unique_windows(
    fragments: pa.RecordBatch, repeat_lengths: np.ndarray
) -> Columns:
    """Return the runs of windows that occur once, i.e. whose suffix array interval has weight 1."""
    before = Texts(fragments["before"])
    after = Texts(fragments["after"])
    lengths = np.diff(before.offsets) + LABEL_LENGTH + np.diff(after.offsets)
    window_lengths = fragments["reach"].to_numpy() + LABEL_LENGTH
    suffix_lengths = np.arange(1, len(repeat_lengths) + 1)[:, None]
    is_window = (window_lengths <= suffix_lengths) & (suffix_lengths <= lengths)
    is_unique = (
        is_window
        & (repeat_lengths < window_lengths)
        & (fragments["copies"].to_numpy() == 1)
    )
    fragment_indices, boundaries = np.nonzero(np.diff(is_unique.T, prepend=False))
    fragment_indices = fragment_indices[::2]
    run_starts = boundaries[::2]
    run_ends = boundaries[1::2]
    return {
        "key": fragments["key"].take(fragment_indices),
        "start": (fragments["start"].to_numpy() + lengths)[fragment_indices] - run_ends,
        "windows": run_ends - run_starts,
    }


def _encode_collection(fragments: pa.RecordBatch) -> np.ndarray:
    """Encode fragments as a BWT input matrix, using an alphabet of only the bytes they contain."""
    before = Texts(fragments["before"])
    after = Texts(fragments["after"])
    core_ids = _encode_core_ids(fragments)
    is_used = (
        np.bincount(np.concatenate([before.bytes, after.bytes]), minlength=256) > 0
    )
    byte_to_symbol = np.cumsum(is_used) - 1 + FIRST_LETTER
    before_lengths = np.diff(before.offsets)
    after_lengths = np.diff(after.offsets)
    fragment_indices = np.arange(len(core_ids))
    width = (before_lengths + LABEL_LENGTH + after_lengths).max() + 1
    symbols = np.full(
        len(core_ids) * width, bwt.END_MARKER, np.min_scalar_type(byte_to_symbol[-1])
    )
    label_starts = (fragment_indices + 1) * width - after_lengths - LABEL_LENGTH
    symbols[expand_ranges(label_starts - before_lengths, before_lengths)] = (
        byte_to_symbol[before.bytes]
    )
    symbols[label_starts] = MARK
    for digit in range(1, LABEL_LENGTH):
        symbols[label_starts + digit] = (
            FIRST_LETTER + (core_ids >> 7 * (digit - 1)) % 128
        )
    symbols[expand_ranges(label_starts + LABEL_LENGTH, after_lengths)] = byte_to_symbol[
        after.bytes
    ]
    return np.ascontiguousarray(symbols.reshape(-1, width).T[::-1])
