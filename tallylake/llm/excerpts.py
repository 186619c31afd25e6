"""Exact similarity search for near-duplicate passages in document excerpts.

Each excerpt has its document's `key`, the byte offset `start` of its `text` in that document, and
`open`, the starting word indices of its unresolved passages (those without a source yet). The size
of a passage is its number of distinct shingles.

The search uses prefix filtering: a similar passage can miss only a few of those shingles, so it
must contain one of the rarest few (the probes). Each unresolved passage is compared with the
distinct earlier candidates that contain them (`holders`) until one matches or none remain.
Documents that share only a common line are never compared, as the surrounding shingles are rarer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    LOW_32_MASK,
    coverage_mask,
    coverage_counts,
    lengths_to_offsets,
    expand_ranges,
    rolling_hashes,
    find_run_starts,
    slices_by_size,
    sliding_argmin,
)
from tallylake.llm.lots import BucketedTable, BucketResponses, make_records
from tallylake.llm.tasks import Columns, map_partitions, iter_text_chunks
from tallylake.llm.texts import Texts
from tallylake.operators.joins import join_lookup
from tallylake.session import shuffle_partitions
from tallylake.sources.files import ScratchSpace

if TYPE_CHECKING:
    from tallylake.llm.passages import PassageRules

# The probes and candidates of a shingle are joined in blocks of about this many rows.
BLOCK_ROWS = 256
# Probe selection allocates a row of shingles per word, so it uses smaller text chunks.
PROBE_CHUNK_BYTES = 2**17
# Sized so that the hashes of a text chunk fit in the CPU cache.
CHUNK_BYTES = 2**18
PASSAGES_PER_BATCH = 2048
# Small blocks are batched together, up to this many probe and candidate rows.
ROWS_PER_BATCH = 1024
# Batch sizes, in probe-candidate pairs, for upper-bound checks and for full comparisons.
BOUNDS_AT_ONCE, PAIRS_AT_ONCE = 4096, 64

# Per-shingle fields: occurrence count, minimum size of the passages containing it, whether any of
# them is unresolved, and its minimum probe rank.
SHINGLE_COUNT_DTYPE = np.dtype(
    [("hash", "i8"), ("count", "i4"), ("least", "i4"), ("is_open", "?")]
)
SHINGLE_TOTAL_DTYPE = np.dtype([("hash", "i8"), ("count", "i8"), ("least", "i4")])
PROBED_DTYPE = np.dtype([("hash", "i8"), ("rank", "i4")])
CANDIDATE_SCHEMA = "key binary, shingle bigint, size int, text binary"
PROBE_SCHEMA = (
    "key binary, start int, shingle bigint, rank int, text binary, open array<int>"
)
SEARCH_RESULT_SCHEMA = (
    f"{PROBE_SCHEMA}, passage int, end int, source binary, similarity double"
)


def find_sources(
    excerpts: DataFrame, rules: PassageRules, scratch: ScratchSpace
) -> DataFrame:
    """Return a row per unresolved passage that matches a passage in an excerpt with a smaller key.

    Each row has the `key`, the shared byte range `start` to `end`, one matching `source` and the
    `similarity`.
    """
    excerpts = scratch.materialize(excerpts.dropDuplicates(["key", "start"]))
    bucketed = BucketedTable(excerpts, "text")
    partial_counts = scratch.materialize(
        bucketed.tally(partial(_count_shingles, rules))
    )
    totals = bucketed.reply(partial_counts, SHINGLE_COUNT_DTYPE, _merge_shingle_counts)
    probes = scratch.materialize(
        bucketed.map(
            totals, SHINGLE_TOTAL_DTYPE, partial(_generate_probes, rules), PROBE_SCHEMA
        )
    )
    candidates = scratch.materialize(
        _build_candidates(bucketed, partial_counts, probes, rules)
    )
    scratch.release(excerpts, partial_counts)
    blocks = scratch.materialize(_group_into_blocks(candidates, "holders", scratch))
    # Block 0 resolves nearly all of a large near-duplicate cluster, which then skips other blocks.
    results = _match_probes(probes, blocks.where("block = 0"), rules, scratch)
    unresolved = results.where("source IS NULL").select(probes.columns)
    if not unresolved.isEmpty():
        results = results.unionByName(
            _match_probes(unresolved, blocks.where("block > 0"), rules, scratch)
        )
    return (
        results.where("source IS NOT NULL")
        .groupBy("key", "passage")
        .agg(F.min(F.struct("source", "start", "end", "similarity")).alias("earliest"))
        .select("key", "earliest.*")
    )


def extract_excerpts(
    texts: Texts, first_starts: np.ndarray, last_starts: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return the text index, byte offset within that text, and bytes of each run of passages."""
    text_ids = texts.word_owners[first_starts]
    starts = texts.words[0][first_starts]
    ends = texts.words[1][last_starts + rules.min_words - 1]
    return text_ids, starts - texts.offsets[text_ids], list(texts.slices(starts, ends))


def count_distinct_shingles(shingles: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct shingles in the window of length `width` starting at each position."""
    return coverage_counts(
        _first_counted_starts(shingles, width),
        np.arange(len(shingles)) + 1,
        len(shingles),
    )


def _build_candidates(
    bucketed: BucketedTable, tallies: DataFrame, probes: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the distinct contexts of the probed shingles, each with its smallest document key."""
    requests = probes.groupBy("shingle").agg(F.min("rank").alias("rank"))
    requests = requests.withColumn("bucket", bucketed.number_of(F.col("shingle")))
    probed = bucketed.reply(
        tallies.unionByName(requests, allowMissingColumns=True),
        SHINGLE_COUNT_DTYPE,
        _find_probed_shingles,
    )
    return (
        bucketed.map(
            probed, PROBED_DTYPE, partial(_extract_contexts, rules), CANDIDATE_SCHEMA
        )
        .groupBy("shingle", "text")
        .agg(F.min("key").alias("key"), F.min("size").alias("size"))
        .select("key", "shingle", "size", "text")
    )


def _group_into_blocks(rows: DataFrame, name: str, scratch: ScratchSpace) -> DataFrame:
    """Hash each shingle's rows into `blocks` lists, each sorted by key. Block 0 is never empty."""
    row_hash = F.shiftright(F.xxhash64("key", "text"), 1)
    block_counts = rows.groupBy("shingle").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"),
        F.min(row_hash).alias("lowest"),
    )
    return (
        join_lookup(
            rows, scratch.materialize(block_counts.where("blocks > 1")), "shingle"
        )
        .fillna({"blocks": 1, "lowest": 0})
        .groupBy(
            "shingle",
            "blocks",
            F.pmod(row_hash - F.col("lowest"), "blocks").alias("block"),
        )
        .agg(F.sort_array(F.collect_list(F.struct(*rows.columns))).alias(name))
    )


def _match_probes(
    probes: DataFrame, blocks: DataFrame, rules: PassageRules, scratch: ScratchSpace
) -> DataFrame:
    """Return passages matched in `blocks`, plus null-source rows for probes to retry elsewhere."""
    probe_blocks = _group_into_blocks(probes, "probes", scratch).selectExpr(
        "shingle", "block AS part", "probes"
    )
    pairs = probe_blocks.join(blocks.hint("merge"), "shingle").repartition(
        shuffle_partitions(probes.sparkSession), "shingle", "part", "block"
    )
    return scratch.materialize(
        map_partitions(pairs, partial(_search_batches, rules), SEARCH_RESULT_SCHEMA)
    )


def _first_counted_starts(shingles: np.ndarray, width: int) -> np.ndarray:
    """For each shingle, return the start of the earliest passage where it is a first occurrence."""
    starts = np.maximum(np.arange(len(shingles)) - width + 1, 0)
    # Repeats within a passage are rare. A cheap sort by (upper 32 hash bits, position) finds them.
    packed = np.sort(
        (shingles & ~LOW_32_MASK) | np.arange(len(shingles), dtype=np.uint64)
    )
    is_close = np.zeros(len(shingles) + 1, bool)
    is_close[1:-1] = np.diff(packed) < width
    likely_repeats = (packed[is_close[:-1] | is_close[1:]] & LOW_32_MASK).view(np.int64)
    order = likely_repeats[np.argsort(shingles[likely_repeats], kind="stable")]
    repeats = np.flatnonzero(np.diff(shingles[order]) == 0)
    starts[order[repeats + 1]] = np.maximum(
        starts[order[repeats + 1]], order[repeats] + 1
    )
    return starts


def _unresolved_starts(rows: pa.RecordBatch, texts: Texts) -> np.ndarray:
    """Return the starting word indices of unresolved passages, relative to the whole batch."""
    starts = rows["open"]
    return (
        np.repeat(texts.word_offsets[:-1], starts.value_lengths())
        + starts.flatten().to_numpy()
    )


def _min_passage_sizes(
    shingles: np.ndarray, texts: Texts, rules: PassageRules
) -> np.ndarray:
    """Return the minimum size of the passages containing each shingle."""
    sizes = count_distinct_shingles(shingles, rules.width)
    width = rules.width
    sizes[texts.words_left < rules.min_words] = width
    sizes = np.append(np.full(width - 1, width), sizes)
    return sizes[sliding_argmin(sizes.astype(np.uint64) << 32, width)]


def _count_shingles(rules: PassageRules, lot: pa.Table) -> np.ndarray:
    chunks = []
    for rows, texts in iter_text_chunks(lot.to_batches(), CHUNK_BYTES):
        shingles = rolling_hashes(texts.word_hashes, rules.shingle_words)
        starts, is_complete = (
            _unresolved_starts(rows, texts),
            texts.words_left >= rules.shingle_words,
        )
        is_unresolved = coverage_mask(starts, starts + rules.width, len(shingles))
        columns = (
            shingles.view(np.int64),
            _min_passage_sizes(shingles, texts, rules),
            is_unresolved,
        )
        chunks.append([column[is_complete] for column in columns])
    shingles, sizes, is_unresolved = map(np.concatenate, zip(*chunks))
    order = shingles.argsort()
    run_starts = find_run_starts(shingles[order])
    return make_records(
        SHINGLE_COUNT_DTYPE,
        shingles[order[run_starts]],
        np.diff(run_starts, append=len(order)),
        np.minimum.reduceat(sizes[order], run_starts),
        np.logical_or.reduceat(is_unresolved[order], run_starts),
    )


def _merge_shingle_counts(
    tallies: np.ndarray, _: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts into totals for repeated shingles in each lot's unresolved passages."""
    codes, shingles = pd.factorize(tallies["hash"])
    counts = np.bincount(codes, tallies["count"]).astype(np.int64)
    min_sizes = np.full(len(shingles), tallies["least"].max())
    np.minimum.at(min_sizes, codes, tallies["least"].copy())
    indices = np.flatnonzero(tallies["is_open"] & (counts[codes] > 1))
    selected = codes[indices]
    return indices, make_records(
        SHINGLE_TOTAL_DTYPE, shingles[selected], counts[selected], min_sizes[selected]
    )


def _find_probed_shingles(
    tallies: np.ndarray, wanted: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the count records whose shingle is probed, and their rank records."""
    ranks = make_records(
        PROBED_DTYPE, wanted["shingle"].to_numpy(), wanted["rank"].to_numpy()
    )
    return BucketResponses(ranks).find(tallies["hash"])


def _generate_probes(
    rules: PassageRules, lot: pa.Table, totals: BucketResponses
) -> Iterator[Columns]:
    """Yield each repeated shingle with the unresolved passages in which it is among the rarest."""
    unresolved = lot.filter(pc.greater(pc.list_value_length(lot["open"]), 0))
    for rows, texts in iter_text_chunks(unresolved.to_batches(), PROBE_CHUNK_BYTES):
        yield _choose_probes(rules, rows, texts, totals)


def _choose_probes(
    rules: PassageRules, rows: pa.RecordBatch, texts: Texts, totals: BucketResponses
) -> Columns:
    """Select a shingle as a probe if a candidate missing all `rank` rarer ones could match."""
    shingles = rolling_hashes(texts.word_hashes, rules.shingle_words)
    first_starts = _first_counted_starts(shingles, rules.width)
    num_shingles = len(shingles)
    starts = _unresolved_starts(rows, texts)
    covered = np.flatnonzero(coverage_mask(starts, starts + rules.width, num_shingles))
    hits, stats = totals.find(shingles[covered])
    repeated = covered[hits]
    counts = np.zeros(num_shingles, np.int64)
    min_sizes = np.full(num_shingles, rules.width)
    counts[repeated], min_sizes[repeated] = stats["count"], stats["least"]
    sizes = coverage_counts(first_starts, np.arange(num_shingles) + 1, num_shingles)
    starts = starts[
        (coverage_counts(first_starts[repeated], repeated + 1, num_shingles) / sizes)[
            starts
        ]
        >= rules.similarity
    ]
    # Break ties by hash so that neighbouring passages select the same shingles.
    sort_keys = counts + (shingles >> 48) / 2**16
    rank = np.arange(rules.width)
    selected = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(starts), PASSAGES_PER_BATCH):
        batch = starts[offset : offset + PASSAGES_PER_BATCH, None]
        positions = (
            batch
            + np.where(
                first_starts[batch + rank] <= batch, sort_keys[batch + rank], np.inf
            ).argsort()
        )
        max_similarity = (sizes[batch] - rank) / np.maximum(
            min_sizes[positions] + rank, sizes[batch]
        )
        passages, ranks = np.nonzero(
            (counts[positions] > 0) & (max_similarity >= rules.similarity)
        )
        selected.append(
            np.stack([ranks, batch[passages, 0], positions[passages, ranks]])
        )
    selected = np.hstack(selected)
    ranks, starts, positions = selected[:, np.lexsort(selected)]
    run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
    bounds = np.append(run_starts, len(positions))
    text_ids, byte_offsets, excerpts = extract_excerpts(
        texts, starts[run_starts], starts[bounds[1:] - 1], rules
    )
    return {
        "key": rows["key"].take(text_ids),
        "start": rows["start"].to_numpy()[text_ids] + byte_offsets,
        "shingle": shingles[positions[run_starts]].view(np.int64),
        "rank": np.minimum.reduceat(ranks, run_starts),
        "text": excerpts,
        "open": pa.ListArray.from_arrays(
            bounds, starts - starts[run_starts].repeat(np.diff(bounds))
        ),
    }


def _extract_contexts(
    rules: PassageRules, lot: pa.Table, probed: BucketResponses
) -> Iterator[Columns]:
    """Yield the text spanning each probed shingle's passages, if any is small enough to match."""
    for rows, texts in iter_text_chunks(lot.to_batches(), CHUNK_BYTES):
        shingles = rolling_hashes(texts.word_hashes, rules.shingle_words)
        positions, probes = probed.find(shingles)
        sizes = _min_passage_sizes(shingles, texts, rules)
        max_similarity = (rules.width - probes["rank"]) / (
            sizes[positions] + probes["rank"]
        )
        is_complete = texts.words_left[positions] >= rules.shingle_words
        positions = positions[is_complete & (max_similarity >= rules.similarity)]
        first_starts = np.maximum(
            positions - rules.width + 1,
            texts.word_offsets[texts.word_owners[positions]],
        )
        last_starts = positions + np.minimum(
            texts.words_left[positions] - rules.min_words, 0
        )
        text_ids, _, contexts = extract_excerpts(
            texts, first_starts, last_starts, rules
        )
        yield {
            "key": rows["key"].take(text_ids),
            "shingle": shingles[positions].view(np.int64),
            "size": sizes[positions],
            "text": contexts,
        }


class _ShingleContexts:
    """The text surrounding each shingle, padded to fixed-width rows, with each row's block id."""

    def __init__(self, rows: pa.Array, blocks: np.ndarray, rules: PassageRules):
        self.rows = rows
        self.blocks = blocks
        self.width = rules.width
        self.texts = Texts(self.rows.field("text"))
        shingles = rolling_hashes(self.texts.word_hashes, rules.shingle_words)
        offsets = self.texts.word_offsets[:, None]
        columns = np.arange(2 * rules.width - 1)
        self.is_inside = offsets[:-1] + columns + rules.shingle_words <= offsets[1:]
        positions = offsets[:-1] + columns * self.is_inside
        self.shingles = shingles[positions]
        first_starts = (
            _first_counted_starts(shingles, rules.width)[positions] - offsets[:-1]
        )
        self.since = np.where(
            self.is_inside, np.maximum(first_starts, 0), rules.width
        ).astype(np.int32)
        self.sizes = self.count(np.arange(len(self.rows)), self.is_inside)

    def count(self, rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Count the distinct shingles selected by `mask` in each passage of the given rows."""
        prefix_sums = np.zeros((len(rows), 2 * self.width), np.int32)
        np.cumsum(mask, axis=1, out=prefix_sums[:, 1:])
        min_starts = np.maximum(
            np.arange(2 * self.width - 1, dtype=np.int32) - self.width + 1, 0
        )
        row, repeat_col = np.nonzero(mask & (self.since[rows] > min_starts))
        ends = np.minimum(self.since[rows[row], repeat_col], self.width)
        offsets = row * self.width
        repeats = coverage_counts(
            offsets + min_starts[repeat_col], offsets + ends, len(rows) * self.width
        )
        return (
            prefix_sums[:, self.width :]
            - prefix_sums[:, : self.width]
            - repeats.reshape(-1, self.width)
        )

    def members(self, rows: np.ndarray) -> np.ndarray:
        """Return an indicator matrix per row that marks the distinct shingles of each passage."""
        starts = np.arange(self.width, dtype=np.int32)[:, None]
        is_first = (self.since[rows, None] <= starts) & (
            starts <= np.arange(2 * self.width - 1)
        )
        return is_first.astype(np.float32)


class _ShingleOccurrences:
    """A membership index of which probe shingles each candidate in the same block contains."""

    def __init__(self, probes: _ShingleContexts, holders: _ShingleContexts):
        def salt_by_block(contexts: _ShingleContexts) -> pa.Array:
            return pa.array(
                (contexts.shingles + contexts.blocks.astype(np.uint64)[:, None]).ravel()
            )

        # Dictionary codes follow order of appearance, so each block's codes are contiguous.
        encoded = salt_by_block(probes).dictionary_encode()
        self._numbers = encoded.indices.to_numpy().reshape(probes.shingles.shape)
        block_starts = np.flatnonzero(np.diff(probes.blocks, prepend=-1))
        low = np.minimum.reduceat(self._numbers.min(axis=1), block_starts)[
            holders.blocks, None
        ]
        high = np.maximum.reduceat(self._numbers.max(axis=1), block_starts)[
            holders.blocks, None
        ]
        codes = (
            pc.index_in(salt_by_block(holders), encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        codes = codes.reshape(holders.shingles.shape)
        offsets = lengths_to_offsets(high - low + 1)
        self._origins = offsets[:-1, None] - low
        self._has = np.zeros(offsets[-1], bool)
        self._has[(self._origins + codes)[(low <= codes) & (codes <= high)]] = True

    def of(self, probes: np.ndarray, holders: np.ndarray) -> np.ndarray:
        """For each pair, return a mask of the probe's shingles that occur in the candidate."""
        return self._has[self._origins[holders] + self._numbers[probes]]


def _search_batches(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    names = [column.split()[0] for column in SEARCH_RESULT_SCHEMA.split(", ")]
    for batch in batches:
        row_counts = sum(
            batch[side].value_lengths().to_numpy() for side in ("probes", "holders")
        )
        for chunk in slices_by_size(row_counts, ROWS_PER_BATCH):
            for result in _search_blocks(batch[chunk], rules):
                yield {
                    name: result.get(name, pa.nulls(len(result["key"])))
                    for name in names
                }


def _search_blocks(blocks: pa.RecordBatch, rules: PassageRules) -> Iterator[dict]:
    """Yield passages with their earliest matching candidate, then the probes still unresolved.

    Identical probes in a block differ only in how many candidates precede them, so the search runs
    once per group, on the probe with the most candidates.
    """
    sides = blocks["probes"], blocks["holders"]
    probe_rows, candidate_rows = (side.flatten() for side in sides)
    probe_blocks, candidate_blocks = (
        np.arange(len(blocks)).repeat(side.value_lengths()) for side in sides
    )
    ranges = np.stack(
        _earlier_candidate_ranges(
            probe_rows, probe_blocks, candidate_rows, candidate_blocks
        )
    )
    in_range = coverage_mask(*ranges, len(candidate_rows))
    candidates = _ShingleContexts(
        candidate_rows.filter(in_range), candidate_blocks[in_range], rules
    )
    range_starts, range_ends = lengths_to_offsets(in_range)[ranges]
    start_lists = probe_rows.field("open")
    is_unresolved = np.zeros((len(probe_rows), rules.width), bool)
    is_unresolved[
        np.arange(len(probe_rows)).repeat(start_lists.value_lengths()),
        start_lists.flatten(),
    ] = True

    text_codes = probe_rows.field("text").dictionary_encode().indices.to_numpy()
    group_keys = probe_rows.field("rank").to_numpy(), text_codes, probe_blocks
    order = np.lexsort([-range_ends, *group_keys])
    run_starts = find_run_starts(*(column[order] for column in group_keys))
    unique_ids = order[run_starts]
    group_ids = np.searchsorted(run_starts, order.argsort(), "right") - 1
    probes = _ShingleContexts(
        probe_rows.take(unique_ids), probe_blocks[unique_ids], rules
    )
    search_mask = np.logical_or.reduceat(is_unresolved[order], run_starts)
    if matches := _find_earliest_matches(
        probes,
        candidates,
        range_starts[unique_ids],
        range_ends[unique_ids],
        search_mask,
        rules,
    ):
        group, passage, candidate, first_shared, last_shared, similarity = map(
            np.concatenate, zip(*matches)
        )
        match_ids = np.full(search_mask.shape, len(candidate))
        match_ids[group, passage] = np.arange(len(candidate))
        is_matched = is_unresolved & (
            np.append(candidate, len(candidate_rows))[match_ids][group_ids]
            < range_ends[:, None]
        )
        is_unresolved &= ~is_matched
        probe, start = np.nonzero(is_matched)
        match = match_ids[group_ids[probe], start]
        texts = probes.texts
        word_offset = texts.word_offsets[group]
        byte_offset = (
            probe_rows.field("start").to_numpy()[probe] - texts.offsets[group[match]]
        )
        yield {
            "key": probe_rows.field("key").take(probe),
            "passage": byte_offset + texts.words[0][word_offset + passage][match],
            "start": byte_offset + texts.words[0][word_offset + first_shared][match],
            "end": byte_offset
            + texts.words[1][word_offset + last_shared + rules.shingle_words - 1][
                match
            ],
            "source": candidates.rows.field("key").take(candidate[match]),
            "similarity": similarity[match],
        }
    remaining = np.flatnonzero(
        is_unresolved.any(axis=1) & (blocks["blocks"].to_numpy()[probe_blocks] > 1)
    )
    if len(remaining):
        starts = np.nonzero(is_unresolved[remaining])[1]
        unresolved = pa.ListArray.from_arrays(
            lengths_to_offsets(is_unresolved[remaining].sum(axis=1)), starts
        )
        rows = probe_rows.take(remaining)
        yield {field.name: rows.field(field.name) for field in rows.type} | {
            "open": unresolved
        }


def _find_earliest_matches(
    probes: _ShingleContexts,
    holders: _ShingleContexts,
    range_starts: np.ndarray,
    range_ends: np.ndarray,
    search_mask: np.ndarray,
    rules: PassageRules,
) -> list[tuple[np.ndarray, ...]]:
    """Return the first `_alike` match for each selected passage in its probe's candidate range.

    All probes scan their candidates in lockstep, doubling the step size, until they are resolved.
    """
    occurrences = _ShingleOccurrences(probes, holders)
    cursors = range_starts.copy()
    is_unresolved = search_mask.copy()
    ranks = probes.rows.field("rank").to_numpy()
    min_sizes = holders.rows.field("size").to_numpy()
    matches, step = [], 1
    while len(
        active := np.flatnonzero(is_unresolved.any(axis=1) & (cursors < range_ends))
    ):
        step = min(2 * step, max(BOUNDS_AT_ONCE // len(active), 1))
        counts = np.minimum(range_ends[active] - cursors[active], step)
        probe_ids = active.repeat(counts)
        candidate_ids = expand_ranges(cursors[active], counts)
        cursors[active] += counts
        may_match = (rules.width - ranks[probe_ids]) / (
            min_sizes[candidate_ids] + ranks[probe_ids]
        ) >= rules.similarity
        probe_ids = probe_ids[may_match]
        candidate_ids = candidate_ids[may_match]
        # Overlap with a candidate's whole context is an upper bound for each of its passages.
        max_overlap = probes.count(probe_ids, occurrences.of(probe_ids, candidate_ids))
        union = probes.sizes[probe_ids] + np.maximum(
            min_sizes[candidate_ids, None] - max_overlap, 0
        )
        is_pending = max_overlap / union >= rules.similarity
        pairs = np.arange(len(probe_ids))
        while len(
            pairs := pairs[
                (is_pending[pairs] & is_unresolved[probe_ids[pairs]]).any(axis=1)
            ]
        ):
            first_pairs = pairs[np.diff(probe_ids[pairs], prepend=-1) != 0]
            for offset in range(0, len(first_pairs), PAIRS_AT_ONCE):
                batch = first_pairs[offset : offset + PAIRS_AT_ONCE]
                batch_mask = is_pending[batch] & is_unresolved[probe_ids[batch]]
                matches.append(
                    _alike(
                        probes,
                        holders,
                        probe_ids[batch],
                        candidate_ids[batch],
                        batch_mask,
                        rules,
                    )
                )
                is_unresolved[matches[-1][:2]] = False
            is_pending[first_pairs] = False
    return matches


def _earlier_candidate_ranges(
    probes: pa.Array,
    probe_blocks: np.ndarray,
    holders: pa.Array,
    candidate_blocks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each probe, return the half-open range of candidates in its block with a smaller key."""
    keys = pa.concat_arrays([side.field("key") for side in (probes, holders)])
    ranks = pc.rank(keys, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    offsets = probe_blocks * len(keys)
    sort_keys = candidate_blocks * len(keys) + ranks[len(offsets) :]
    return np.searchsorted(sort_keys, offsets), np.searchsorted(
        sort_keys, offsets + ranks[: len(offsets)]
    )


def _alike(
    probes: _ShingleContexts,
    holders: _ShingleContexts,
    ours: np.ndarray,
    theirs: np.ndarray,
    wanted: np.ndarray,
    rules: PassageRules,
) -> tuple[np.ndarray, ...]:
    """Return the `wanted` passages whose best match in the candidate meets the Jaccard threshold.

    `ours` and `theirs` are the probe and candidate indices of each pair. The returned arrays are
    the probe, passage start, candidate, first and last shared shingle positions, and similarity.
    """
    is_equal = holders.shingles[theirs, :, None] == probes.shingles[ours, None, :]
    membership = holders.members(theirs) @ is_equal.astype(np.float32)
    pair, start = np.nonzero(wanted)
    overlap = (probes.members(ours) @ membership.swapaxes(1, 2))[pair, start].astype(
        float
    )
    probe, candidate = ours[pair], theirs[pair]
    overlap *= holders.is_inside[candidate, rules.width - 1 :]
    similarity = overlap / (
        probes.sizes[probe, start, None] + holders.sizes[candidate] - overlap
    )
    closest = similarity.argmax(axis=1)
    best_score = similarity[np.arange(len(pair)), closest]
    is_shared = (
        sliding_window_view(membership, rules.width, axis=2)[pair, closest, start] > 0
    )
    first = start + is_shared.argmax(axis=1)
    last = start + rules.width - 1 - is_shared[:, ::-1].argmax(axis=1)
    is_match = best_score >= rules.similarity
    return tuple(
        column[is_match]
        for column in (probe, start, candidate, first, last, best_score)
    )
