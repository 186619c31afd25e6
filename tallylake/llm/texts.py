"""The texts of one batch as flat arrays of bytes and words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallylake.llm.arrays import GOLDEN_GAMMA, MIX_MULTIPLIERS, mix64

# A word is a run of anything but ASCII white space, in SQL and in tasks alike.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_CODE_BYTES = 8


class Texts:
    """Texts in UTF-8, laid end to end. All positions count from the start of the first."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        _, bounds, data = column.buffers()
        offsets = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
        self.data = bytes(memoryview(data or b"")[offsets[0] : offsets[-1]])
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return self.slices(self.offsets[:-1], self.offsets[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """The bytes of each half-open range."""
        return map(
            self.data.__getitem__, map(slice, memoryview(starts), memoryview(ends))
        )

    def slice_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each half-open range."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.slices(starts, ends)), np.uint64, len(ends)
        )

    def runs(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of marked bytes within one text starts and ends."""
        goes_on = np.zeros(len(marks) + 1, bool)
        goes_on[1:-1] = marks[:-1] & marks[1:]
        goes_on[self.offsets] = False
        return (
            np.flatnonzero(marks & ~goes_on[:-1]),
            np.flatnonzero(marks & ~goes_on[1:]) + 1,
        )

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight bytes from each position on, as one number."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts and ends."""
        return self.runs(
            (self.bytes != 0x20) & ((self.bytes < 0x09) | (self.bytes > 0x0D))
        )

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """The number of words before each text, and of all words."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def word_owners(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_offsets))

    @cached_property
    def words_left(self) -> np.ndarray:
        """For each word, how many its text has from this one on."""
        return self.word_offsets[1:][self.word_owners] - np.arange(
            self.word_offsets[-1]
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Two octets cover all but the few long ones."""
        starts, ends = self.words
        lengths = (ends - starts).astype(np.uint64)
        head = self.octets[starts] << (64 - 8 * np.minimum(lengths, 8))
        tail = self.octets[np.maximum(ends - 8, 0)] * (lengths > 8)
        hashes = mix64(mix64(head) + tail * GOLDEN_GAMMA + lengths * MIX_MULTIPLIERS[0])
        long = np.flatnonzero(lengths > 16)
        hashes[long] = self.slice_hashes(starts[long], ends[long])
        return hashes

    @cached_property
    def word_codes(self) -> Texts:
        """These texts without white space, and with each word spelled as the bytes of its hash."""
        buffers = map(
            pa.py_buffer, (WORD_CODE_BYTES * self.word_offsets, self.word_hashes)
        )
        return Texts(
            pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])
        )
