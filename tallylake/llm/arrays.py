"""Small numpy routines that the tasks of several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_32_MASK = np.uint64(2**32 - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each position, a hash of the `length` values from there on, with zeros past the end."""
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    combined, reach = padded, 1
    # The polynomial of a run is made of those of its halves, so each binary digit takes one step.
    for digit in f"{length:b}"[1:]:
        combined = (
            combined[:-reach] * np.uint64(pow(int(GOLDEN_GAMMA), reach, 2**64))
            + combined[reach:]
        )
        reach *= 2
        if digit == "1":
            combined = combined[:-1] * GOLDEN_GAMMA + padded[reach:]
            reach += 1
    return mix64(combined[: len(hashes)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns begins."""
    is_head = np.ones(len(columns[0]), bool)
    is_head[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_head)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each of the consecutive parts of `values`; parts may be empty."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=np.int64)
    return sums


def coverage_counts(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """In how many of the half-open ranges each of `size` positions lies."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of `size` positions lies in any of the half-open ranges."""
    return coverage_counts(starts, ends, size) > 0


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` hashes, the position of the first one with the lowest upper half."""
    lowest = (hashes & ~LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    return (lowest & LOW_32_MASK).view(np.int64)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to `limit` at most; a larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end
