"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array construction.

This follows Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets". Each step prepends one symbol to every string, scans the partial BWT and LCP
array sequentially, and rewrites them with the new suffixes merged in. Suffixes are never compared
directly.

A string collection is a matrix of columns: row `t` holds each string's `t`-th symbol from the end,
or `END_MARKER` once the string is exhausted. The last row is all `END_MARKER`. Collections are
processed in lockstep and share one spill file per step, which avoids small files, and only one
partial BWT is in memory at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from tallylake.sources.listing import resolve_filesystem

END_MARKER = 0


class _PartialBWT(NamedTuple):
    """Partial BWT state; `places` locates the longest suffix of each active string in `strings`."""

    symbols: np.ndarray
    prefixes: np.ndarray
    places: np.ndarray
    strings: np.ndarray


class _SpillFile:
    """Partial BWTs spilled between steps. The file is written once and read once, sequentially."""

    def __init__(self, fs: FileSystem, spill_dir: str, partials: Iterable[_PartialBWT]):
        self._store = fs
        self._path = f"{spill_dir}/{uuid.uuid4().hex}.bwt"
        self._layouts = []
        with fs.open_output_stream(self._path) as file:
            for arrays in partials:
                self._layouts.append([(array.nbytes, array.dtype) for array in arrays])
                for array in arrays:
                    file.write(array)

    def __iter__(self) -> Iterator[_PartialBWT]:
        with self._store.open_input_stream(self._path) as file:
            for layout in self._layouts:
                yield _PartialBWT(
                    *(np.frombuffer(file.read(size), dtype) for size, dtype in layout)
                )
        self._store.delete_file(self._path)


def build_bwt(
    collections: Sequence[np.ndarray], spill_dir: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build each collection's BWT (the symbol preceding each sorted suffix) and LCP array.

    Each string has an empty suffix; these sort first, in string order. Each LCP value is the length
    of the prefix a suffix shares with its predecessor, and the array has an extra trailing zero.
    Intermediate files are written under `spill_dir`.
    """
    fs, root = resolve_filesystem(spill_dir)
    spill_file = _SpillFile(fs, root, map(_init_partial_bwt, collections))
    for step in range(1, max(map(len, collections), default=0)):
        extended = (
            (
                _insert_next_suffixes(columns[step], partial)
                if step < len(columns)
                else partial
            )
            for partial, columns in zip(spill_file, collections, strict=True)
        )
        spill_file = _SpillFile(fs, root, extended)
    return ((result.symbols, result.prefixes) for result in spill_file)


def find_longest_repeats(
    collections: Sequence[np.ndarray], spill_dir: str
) -> Iterator[np.ndarray]:
    """Yield, per collection, the length of the longest repeat starting at each position."""
    for (symbols, lcp), columns in zip(
        build_bwt(collections, spill_dir), collections, strict=True
    ):
        num_strings = columns.shape[1]
        sources = _source_positions(symbols)
        max_lcp = np.maximum(lcp[:-1], lcp[1:])
        lf_mapping = np.zeros(len(symbols), np.int64)
        lf_mapping[sources] = num_strings + np.arange(len(sources))
        repeat_lengths = np.zeros(columns.shape, lcp.dtype)
        positions = np.arange(num_strings)
        for row, column in zip(repeat_lengths, columns, strict=True):
            positions = lf_mapping[positions]
            row[:] = max_lcp[positions] * (column != END_MARKER)
        yield repeat_lengths


def _init_partial_bwt(columns: np.ndarray) -> _PartialBWT:
    lcp = np.zeros(columns.shape[1] + 1, np.min_scalar_type(len(columns)))
    active_ids = np.flatnonzero(columns[0] != END_MARKER)
    return _PartialBWT(columns[0].copy(), lcp, active_ids, active_ids)


def _insert_next_suffixes(column: np.ndarray, partial: _PartialBWT) -> _PartialBWT:
    """Insert the next suffix of each active string; `column` holds their preceding symbols."""
    symbols, lcp, positions, string_ids = partial
    num_strings = len(column)
    sources = _source_positions(symbols)
    is_longest = np.zeros(len(symbols), bool)
    is_longest[positions] = True
    new_ranks = np.flatnonzero(is_longest.take(sources))
    symbol_order = np.argsort(symbols[positions], kind="stable")
    ranks = np.empty_like(new_ranks)
    ranks[symbol_order] = new_ranks
    prev_lcp = _extended_lcp(
        symbols, lcp, sources.take(ranks - 1, mode="clip"), positions
    )
    next_lcp = _extended_lcp(
        symbols, lcp, positions, sources.take(ranks + 1, mode="clip")
    )

    positions = num_strings + new_ranks
    string_ids = string_ids[symbol_order]
    symbols = _insert_gaps(symbols, positions)
    lcp = _insert_gaps(lcp, positions)
    symbols[positions] = column[string_ids]
    lcp[num_strings + ranks], lcp[num_strings + ranks + 1] = prev_lcp, next_lcp
    is_active = column[string_ids] != END_MARKER
    return _PartialBWT(symbols, lcp, positions[is_active], string_ids[is_active])


def _source_positions(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of the extendable suffixes, ordered by their rank after extension."""
    return np.argsort(symbols, kind="stable")[
        len(symbols) - np.count_nonzero(symbols) :
    ]


def _extended_lcp(
    symbols: np.ndarray, lcp: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of suffix pairs after extending each by its preceding symbol."""
    matches = np.flatnonzero((left < right) & (symbols[left] == symbols[right]))
    bounds = np.column_stack([left[matches], right[matches]]).ravel() + 1
    pair_lcp = np.zeros(len(left), lcp.dtype)
    pair_lcp[matches] = np.minimum.reduceat(lcp, bounds)[::2] + 1
    return pair_lcp


def _insert_gaps(values: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    is_existing = np.ones(len(values) + len(gaps), bool)
    is_existing[gaps] = False
    expanded = np.empty(len(is_existing), values.dtype)
    expanded[is_existing] = values
    return expanded
