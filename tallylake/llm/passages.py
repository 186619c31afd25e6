"""Detect near-duplicate passages across documents using compact windows.

Each text is tokenized into word shingles. For a given hash function, each node of the text's
Cartesian tree is a *compact window* (left, centre, right): every subsequence of the window that
includes the centre has the centre's hash as its min-hash (Feng and Deng, "Allign"). Only nodes wide
enough to contain a passage are needed, about one per 24 tokens.

1. Join each window to the first window in the corpus with the same min-hash.
2. Use an interval join to keep passages that collide with one earlier passage on enough hashes.
3. Verify each candidate pair by the Jaccard similarity of its shingles. This finds most duplicates.
4. A first occurrence that shares only a few words can mask a later, better match, and an inserted
   or deleted word splits the votes between two shifts. Unmatched passages that collide on enough
   hashes are therefore searched for among all colliding passages, at any shift (`excerpts`).
5. An approximate match may miss the ends of an exact duplicate. Remaining passages that collide on
   all hashes are therefore also compared exactly with all others that do, including removed ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    LOW_32_MASK,
    coverage_mask,
    coverage_counts,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    rolling_hashes,
    find_run_starts,
    sliding_argmin,
)
from tallylake.llm.corpus import attach_sparse, id_in, keyed_texts, workspace
from tallylake.llm.excerpts import (
    CHUNK_BYTES,
    extract_excerpts,
    find_sources,
    count_distinct_shingles,
)
from tallylake.llm.lots import (
    DuplicateRecords,
    map_duplicates,
    pack_records,
    make_records,
    unpack_records,
)
from tallylake.llm.spans import cut_spans, remove_spans
from tallylake.llm.tasks import Columns, map_texts
from tallylake.llm.texts import Texts
from tallylake.operators.joins import join_lookup
from tallylake.sources.files import ScratchSpace, materialize

PAIRS_PER_BATCH = 2048

# A window's min-hash and centre. Its minimum-length passages start in the range [first, beyond).
WINDOW_DTYPE = np.dtype(
    [("hash", "i8"), ("at", "i4"), ("first", "i4"), ("beyond", "i4")]
)
VOTE_DTYPE = np.dtype([("first", "i4"), ("beyond", "i4"), ("is_later", "?")])
# A passage's digest and byte range. The range is empty if the passage is only a candidate source.
DIGEST_DTYPE = np.dtype([("hash", "i8"), ("at", "i4"), ("end", "i4")])
PAIR_SCHEMA = "struct<source: binary, shift: int, first: int, count: int>"
MATCH_SCHEMA = "key binary, start int, end int, source binary, similarity double"


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for near-duplicate passage detection.

    Two passages of `min_words` words match if their shingles reach a Jaccard similarity of
    `similarity`. They are compared if at least `votes` of `hashes` min-hashes agree, at any shifts.
    With the defaults, recall is 97% for pairs exactly at the threshold, whether words were
    replaced, inserted or deleted, and a longer passage has many chances to be detected.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    votes: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "a passage needs a shingle, and votes cannot outnumber hashes"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


DEFAULT_RULES = PassageRules()


def find_similar_passages(
    docs: DataFrame, rules: PassageRules = DEFAULT_RULES
) -> DataFrame:
    """Find passages with an exact or near duplicate in an earlier document. Results may overlap.

    Each row has `doc_id`, the half-open byte range `start` to `end`, the earlier `source_id`, and
    the minimum `similarity` over the range. Documents are ordered by id, nulls last, with ties
    broken by a hash of the text. Rows with the same id and hash count as one document. Texts that
    are null or shorter than a passage produce no matches. Duplicates within a single text are
    ignored, as are other columns.
    """
    doc_id = id_in("key").alias("doc_id")
    source_id = id_in("source").alias("source_id")
    with workspace(docs.sparkSession) as scratch:
        matches = _find_matches(docs, rules, scratch)
        deduplicated = matches.select(
            "key", "start", "end", source_id, "similarity"
        ).distinct()
        return materialize(
            deduplicated.select(doc_id, "start", "end", "source_id", "similarity")
        )


def cut_passages(docs: DataFrame, rules: PassageRules = DEFAULT_RULES) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans`, `kept` bytes and `source_ids`."""
    trimmed = cut_spans(docs.select("doc_id", "text"), _aggregate_matches(docs, rules))
    source_ids = F.coalesce("source_ids", F.array()).alias("source_ids")
    return trimmed.select("doc.doc_id", "n_bytes", "spans", "kept", source_ids)


def remove_passages(docs: DataFrame, rules: PassageRules = DEFAULT_RULES) -> DataFrame:
    """Remove passages found in earlier documents, dropping documents that are fully removed."""
    return remove_spans(docs, _aggregate_matches(docs, rules))


def compact_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return left, centre and right rows for Cartesian tree nodes spanning at least `width` tokens.

    These nodes are the minima of the sliding windows of that width at `starts`. Their ancestors are
    at least as wide, so the tree can be built from these nodes alone. Hashes are ranked by their
    upper 32 bits, with ties resolved to the leftmost position.
    """
    minima = sliding_argmin(hashes, width)[starts]
    centres = minima[np.diff(minima, prepend=-1) != 0]
    ranks = (hashes[centres] & ~LOW_32_MASK) | centres.astype(np.uint64)
    next_smaller = len(ranks) - 1 - _previous_smaller_indices(ranks[::-1])[::-1]
    bounds = np.append(centres, [len(hashes), -1])
    return np.stack(
        [
            bounds[_previous_smaller_indices(ranks)] + 1,
            centres,
            bounds[next_smaller] - 1,
        ]
    )


def _previous_smaller_indices(ranks: np.ndarray) -> np.ndarray:
    """Return the index of each rank's previous smaller value, or -1, using binary lifting."""
    # Level n holds the minimum of the 2 ** n ranks ending at each index. The leading zero is a
    # sentinel that stops the search.
    levels = [np.append(np.uint64(0), ranks)]
    while (stride := 2 ** (len(levels) - 1)) * 2 < len(ranks):
        levels.append(np.zeros_like(levels[0]))
        np.minimum(levels[-2][:-stride], levels[-2][stride:], out=levels[-1][stride:])
    positions = np.arange(len(ranks))
    while levels:
        positions -= (levels.pop()[positions] > ranks) * 2 ** len(levels)
    return positions - 1


def _aggregate_matches(docs: DataFrame, rules: PassageRules) -> DataFrame:
    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    ids = F.array_compact(F.transform(F.collect_set("source"), id_in))
    source_ids = F.sort_array(F.array_distinct(ids)).alias("source_ids")
    with workspace(docs.sparkSession) as scratch:
        return materialize(
            _find_matches(docs, rules, scratch).groupBy("key").agg(spans, source_ids)
        )


def _find_matches(
    docs: DataFrame, rules: PassageRules, scratch: ScratchSpace
) -> DataFrame:
    """Return passages that match an earlier source. A passage may appear more than once."""
    results = _verify_candidates(keyed_texts(docs), rules, scratch)
    digests = results.filter("length(records) > 0").select("key", "records")
    exact_matches = scratch.materialize(
        map_duplicates(
            digests, DIGEST_DTYPE, _find_exact_repeats, MATCH_SCHEMA, scratch
        )
    )
    excerpts = results.filter("text IS NOT NULL").select("key", "start", "text", "open")
    near_matches = find_sources(excerpts, rules, scratch)
    verified_matches = results.filter("source IS NOT NULL").select(
        exact_matches.columns
    )
    return verified_matches.unionByName(exact_matches).unionByName(near_matches)


def _verify_candidates(
    texts: DataFrame, rules: PassageRules, scratch: ScratchSpace
) -> DataFrame:
    """Run `_verify` on the texts that contain a passage with enough min-hash votes."""
    with ScratchSpace(texts.sparkSession) as stage_scratch:
        collisions = _collisions(texts, rules, stage_scratch)
        exploded_pairs = collisions.selectExpr("key", "inline(pairs)")
        pairs = (
            _with_source_shingles(exploded_pairs, texts, rules, stage_scratch)
            .groupBy("key")
            .agg(
                F.collect_list(F.struct("first", "count", "source", "shingles")).alias(
                    "pairs"
                )
            )
        )
        candidates = attach_sparse(texts, collisions.drop("pairs"), "inner")
        return scratch.materialize(
            map_texts(
                candidates.join(pairs.hint("merge"), "key", "left"),
                partial(_verify, rules),
                f"{MATCH_SCHEMA}, records binary, text binary, open array<int>",
            )
        )


def _find_exact_repeats(digests: DuplicateRecords) -> Columns:
    """Return unresolved passages that have an exact duplicate in an earlier `source`."""
    matches = np.flatnonzero(
        digests.is_later & (digests.records["at"] < digests.records["end"])
    )
    return {
        "key": digests.keys.take(digests.owners[matches]),
        "start": digests.records["at"][matches],
        "end": digests.records["end"][matches],
        "source": digests.sources(matches),
        "similarity": np.ones(len(matches)),
    }


def _collisions(
    texts: DataFrame, rules: PassageRules, scratch: ScratchSpace
) -> DataFrame:
    """Return each key's `votes` (its windows with a duplicate min-hash) and candidate `pairs`.

    A pair covers `count` consecutive passages starting at word `first`, which collide with the
    passages offset by `shift` words in `source`.
    """
    schema = f"key binary, votes binary, pairs array<{PAIR_SCHEMA}>"
    with ScratchSpace(texts.sparkSession) as stage_scratch:
        windows = stage_scratch.materialize(
            map_texts(
                texts,
                partial(_windows, rules),
                "key binary, records binary",
                CHUNK_BYTES,
            )
        )
        collisions = map_duplicates(
            windows, WINDOW_DTYPE, partial(_count_votes, rules), schema, stage_scratch
        )
        return scratch.materialize(collisions)


def _count_votes(rules: PassageRules, shared: DuplicateRecords) -> Columns:
    doc_idx = shared.owners
    windows = shared.records
    is_later = shared.is_later
    doc_range = np.arange(len(shared.keys) + 1)
    order = doc_idx.argsort(kind="stable")
    votes = make_records(
        VOTE_DTYPE, windows["first"], windows["beyond"], is_later
    ).take(order)
    votes_by_key = pack_records(votes, np.searchsorted(doc_idx[order], doc_range))

    shifts, later_idx = shared.holders["at"] - windows["at"], np.flatnonzero(is_later)
    group_keys = shifts, shared.holders["low"], shared.holders["high"], doc_idx
    later_idx = later_idx[np.lexsort([column[later_idx] for column in group_keys])]
    group_starts = find_run_starts(*(column[later_idx] for column in group_keys))
    groups = group_starts.repeat(np.diff(group_starts, append=len(later_idx)))
    groups, starts, counts = _find_overlaps(
        groups, windows.take(later_idx), rules.votes
    )
    window_idx = later_idx[groups]
    pairs = pa.StructArray.from_arrays(
        [shared.sources(window_idx), shifts[window_idx], starts, counts],
        ["source", "shift", "first", "count"],
    )
    pairs = pa.ListArray.from_arrays(
        np.searchsorted(doc_idx[window_idx], doc_range), pairs
    )
    candidates = np.unique(_find_overlaps(doc_idx, windows, rules.votes)[0])
    return {
        "key": shared.keys.take(candidates),
        "votes": votes_by_key.take(candidates),
        "pairs": pairs.take(candidates),
    }


def _find_overlaps(
    groups: np.ndarray, windows: np.ndarray, min_depth: int
) -> tuple[np.ndarray, ...]:
    """Find runs of passage starts covered by at least `min_depth` windows of the same group.

    Uses a sweep-line interval join. Returns each run's group, first start and number of starts.
    """
    opening, closing = (
        ((groups << 32) + windows[edge]) << 1 for edge in ("first", "beyond")
    )
    events = np.sort(np.append(opening, closing + 1))
    is_covered = np.cumsum(1 - 2 * (events & 1)) >= min_depth
    edges = (events[np.diff(is_covered, prepend=False)] >> 1).reshape(-1, 2)
    starts, ends = edges[edges[:, 0] < edges[:, 1]].T
    return *np.divmod(starts, 2**32), ends - starts


def _with_source_shingles(
    pairs: DataFrame, texts: DataFrame, rules: PassageRules, scratch: ScratchSpace
) -> DataFrame:
    """Add the source `shingles` to each pair, reading each distinct source range only once."""
    source_range = F.expr("struct(source AS key, first + shift AS first, count)")
    pairs = scratch.materialize(pairs.withColumn("stretch", source_range))
    ranges_by_key = (
        pairs.select("stretch")
        .distinct()
        .groupBy(F.col("stretch.key").alias("key"))
        .agg(F.collect_list("stretch").alias("stretches"))
    )
    shingles = map_texts(
        attach_sparse(texts, ranges_by_key, "inner"),
        partial(_read_shingle_ranges, rules),
        "stretch struct<key: binary, first: int, count: int>, shingles binary",
    )
    return join_lookup(
        pairs, scratch.materialize(shingles.dropDuplicates(["stretch"])), "stretch"
    )


def _windows(rules: PassageRules, rows: pa.RecordBatch, texts: Texts) -> Columns:
    """Compute each text's compact windows, merging adjacent windows with the same min-hash.

    Without merging, repetitive text would produce one window per word.
    """
    shingles = rolling_hashes(texts.word_hashes, rules.shingle_words)
    passage_starts = np.flatnonzero(texts.words_left >= rules.min_words)
    windows_by_seed = []
    for seed in mix64(np.arange(1, rules.hashes + 1, dtype=np.uint64)):
        hashes = mix64(shingles ^ seed)
        windows = compact_windows(hashes, passage_starts, rules.width)
        windows_by_seed.append(np.vstack([windows, hashes[windows[1]].view(np.int64)]))
    left, centre, right, minhash = np.hstack(windows_by_seed)
    doc_idx = texts.word_owners[centre]
    doc_offsets = texts.word_offsets[doc_idx]
    left = np.maximum(left, doc_offsets)
    right = np.minimum(right, texts.word_offsets[doc_idx + 1] - rules.shingle_words)
    starts = np.maximum(left, centre - rules.width + 1) - doc_offsets
    ends = np.minimum(centre, right - rules.width + 1) + 1 - doc_offsets
    run_starts = np.flatnonzero((np.diff(minhash, prepend=0) != 0) | (starts == 0))
    fields = minhash[run_starts], (centre - doc_offsets)[run_starts], starts[run_starts]
    windows = make_records(WINDOW_DTYPE, *fields, np.maximum.reduceat(ends, run_starts))
    order = doc_idx[run_starts].argsort(kind="stable")
    bounds = np.searchsorted(doc_idx[run_starts][order], np.arange(len(texts) + 1))
    return {"key": rows["key"], "records": pack_records(windows.take(order), bounds)}


def _read_shingle_ranges(
    rules: PassageRules, rows: pa.RecordBatch, texts: Texts
) -> Columns:
    """Return the shingle hashes of each range, zero-padded where it falls outside its text."""
    shingles = rolling_hashes(texts.word_hashes, rules.shingle_words)
    ranges = rows["stretches"].flatten()
    lengths = ranges.field("count").to_numpy() + rules.width - 1
    doc_idx = np.repeat(
        np.repeat(np.arange(len(texts)), rows["stretches"].value_lengths()), lengths
    )
    positions = expand_ranges(ranges.field("first").to_numpy(), lengths)
    word_counts = np.diff(texts.word_offsets)[doc_idx]
    in_bounds = (positions >= 0) & (positions + rules.shingle_words <= word_counts)
    values = (
        shingles.take(texts.word_offsets[doc_idx] + positions, mode="clip") * in_bounds
    )
    parts = np.split(values, lengths_to_offsets(lengths)[1:-1])
    return {"stretch": ranges, "shingles": [part.tobytes() for part in parts]}


def _verify(rules: PassageRules, rows: pa.RecordBatch, texts: Texts) -> Columns:
    """Return verified matches, digests of candidate exact duplicates, and excerpts to search."""
    shingles = rolling_hashes(texts.word_hashes, rules.shingle_words)
    pairs = rows["pairs"].flatten()
    counts = pairs.field("count").to_numpy()
    pair_starts = np.repeat(
        texts.word_offsets[:-1], rows["pairs"].value_lengths().fill_null(0)
    )
    pair_starts += pairs.field("first").to_numpy()

    lengths = counts + rules.width - 1
    positions = expand_ranges(pair_starts, lengths)
    source_shingles = np.frombuffer(Texts(pairs.field("shingles")).data, np.uint64)
    starts = expand_ranges(lengths_to_offsets(lengths)[:-1], counts)
    similarity, first_shared, last_shared = _compute_jaccard(
        shingles[positions], source_shingles, starts, rules
    )
    matches = np.flatnonzero(similarity >= rules.similarity)
    pair_idx = np.repeat(np.arange(len(counts)), counts)[matches]
    run_starts = np.flatnonzero(np.diff(matches + pair_idx, prepend=-2) != 1)
    match_starts = positions[np.minimum.reduceat(first_shared[matches], run_starts)]
    match_ends = (
        positions[np.maximum.reduceat(last_shared[matches], run_starts)]
        + rules.shingle_words
    )
    match_columns = _byte_ranges(rows, texts, match_starts, match_ends) | {
        "source": pairs.field("source").take(pair_idx[run_starts]),
        "similarity": np.minimum.reduceat(similarity[matches], run_starts),
    }

    votes, doc_idx = unpack_records(rows["votes"], VOTE_DTYPE)
    edges = texts.word_offsets[doc_idx] + np.stack([votes["first"], votes["beyond"]])
    total_votes = coverage_counts(*edges, len(shingles))
    earlier_votes = coverage_counts(*edges[:, votes["is_later"]], len(shingles))
    kept_word_cumsum = lengths_to_offsets(
        ~coverage_mask(match_starts, match_ends, len(shingles) + rules.min_words - 1)
    )
    has_kept_words = (
        kept_word_cumsum[rules.min_words :] > kept_word_cumsum[: len(shingles)]
    )
    is_unmatched = has_kept_words & (earlier_votes >= rules.votes)
    is_unmatched[positions[starts[matches]]] = False
    # Exclude passages identical to their source, since the source already represents them.
    mismatch_cumsum = lengths_to_offsets(shingles[positions] != source_shingles)
    is_distinct = total_votes >= rules.votes
    is_distinct[
        positions[
            starts[mismatch_cumsum[starts + rules.width] == mismatch_cumsum[starts]]
        ]
    ] = False

    digests = rolling_hashes(texts.word_hashes, rules.min_words).view(np.int64)
    needs_exact_check = has_kept_words & (earlier_votes >= rules.hashes)
    digest_idx = np.flatnonzero(
        needs_exact_check | (is_distinct & (total_votes >= rules.hashes))
    )
    spans = np.stack(
        [texts.words[0][digest_idx], texts.words[1][digest_idx + rules.min_words - 1]]
    )
    spans = (spans - texts.offsets[texts.word_owners[digest_idx]]) * needs_exact_check[
        digest_idx
    ]
    records = make_records(DIGEST_DTYPE, digests[digest_idx], *spans)
    records_by_text = pack_records(
        records, np.searchsorted(digest_idx, texts.word_offsets)
    )
    digest_columns = {"key": rows["key"], "records": records_by_text}

    parts = (
        match_columns,
        digest_columns,
        _build_excerpts(rows, texts, is_distinct, is_unmatched, rules),
    )
    table = pa.concat_tables(map(pa.table, parts), promote_options="default")
    return dict(zip(table.column_names, table.columns))


def _byte_ranges(
    rows: pa.RecordBatch, texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> dict:
    doc_idx = texts.word_owners[starts]
    return {
        "key": rows["key"].take(doc_idx),
        "start": texts.words[0][starts] - texts.offsets[doc_idx],
        "end": texts.words[1][ends - 1] - texts.offsets[doc_idx],
    }


def _build_excerpts(
    rows: pa.RecordBatch,
    texts: Texts,
    is_selected: np.ndarray,
    is_unmatched: np.ndarray,
    rules: PassageRules,
) -> dict:
    """Merge overlapping selected passages into excerpts, listing unmatched starts in `open`."""
    selected = np.flatnonzero(is_selected)
    unmatched = np.flatnonzero(is_unmatched)
    run_starts = np.flatnonzero(np.diff(selected, prepend=-rules.width) >= rules.width)
    first_starts = selected[run_starts]
    last_starts = np.maximum.reduceat(selected, run_starts)
    doc_idx, byte_starts, excerpts = extract_excerpts(
        texts, first_starts, last_starts, rules
    )
    bounds = np.append(np.searchsorted(unmatched, first_starts), len(unmatched))
    return {
        "key": rows["key"].take(doc_idx),
        "start": byte_starts,
        "text": pa.array(excerpts, pa.binary()),
        "open": pa.ListArray.from_arrays(
            bounds, unmatched - first_starts.repeat(np.diff(bounds))
        ),
    }


def _compute_jaccard(
    target: np.ndarray, source: np.ndarray, starts: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the Jaccard similarity of the `target` and `source` passages at each start.

    Also returns the indices in `target` of each matching passage's first and last shared shingles.
    """
    width, is_equal = rules.width, target == source
    similarity = np.ones(len(starts))
    first_shared = starts.copy()
    last_shared = starts + width - 1
    equal_idx = np.flatnonzero(is_equal)
    equal_cumsum = lengths_to_offsets(is_equal)
    equal_counts = equal_cumsum[starts + width] - equal_cumsum[starts]
    unequal = np.flatnonzero(equal_counts < width)
    is_needed = coverage_mask(starts[unequal], starts[unequal] + width, len(target))
    sides = (target[is_needed], source[is_needed])
    filtered_starts = lengths_to_offsets(is_needed)[starts[unequal]]
    union = count_distinct_shingles(np.column_stack(sides).ravel(), 2 * width)[
        2 * filtered_starts
    ]
    intersection = (
        sum(count_distinct_shingles(side, width)[filtered_starts] for side in sides)
        - union
    )
    similarity[unequal] = intersection / union
    is_match = similarity[unequal] >= rules.similarity

    # Fast path: shared shingles are usually at the same positions in both passages.
    is_aligned = (union + equal_counts[unequal] == 2 * width) & (intersection > 0)
    aligned = unequal[is_match & is_aligned]
    shifted = unequal[is_match & ~is_aligned]
    first_shared[aligned] = equal_idx[equal_cumsum[starts[aligned]]]
    last_shared[aligned] = equal_idx[equal_cumsum[starts[aligned] + width] - 1]
    for offset in range(0, len(shifted), PAIRS_PER_BATCH):
        batch = shifted[offset : offset + PAIRS_PER_BATCH]
        target_windows, source_windows = (
            sliding_window_view(side, width)[starts[batch]] for side in (target, source)
        )
        is_shared = (target_windows[:, :, None] == source_windows[:, None, :]).any(
            axis=2
        )
        first_shared[batch] += is_shared.argmax(axis=1)
        last_shared[batch] -= is_shared[:, ::-1].argmax(axis=1)
    return similarity, first_shared, last_shared
