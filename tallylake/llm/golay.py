"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a
word and its one-bit neighbours yields at most six codeword indices. Two words at distance 2 have a
common neighbour, so they share at least one index.

Each fingerprint is split into three segments. By the pigeonhole principle, two differing bits leave
at least one segment unchanged. A key therefore combines one exact segment with the codeword indices
of the other two, one of which may be a neighbour's. This gives at most 33 keys of 45 or 46 bits.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

# The generator polynomial of the (23, 12) code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The bit offset and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
GUARANTEED_DISTANCE = 2


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (
            ((words >> bit) & 1) * (GENERATOR_POLYNOMIAL << (bit - CHECK_BITS))
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    error_bits = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_bits])
    return errors[np.argsort(_syndromes(errors))]


def nearby_indices(words: np.ndarray, width: int = WORD_BITS) -> np.ndarray:
    """Return one row per word: its codeword index, then the index after each single-bit flip."""
    flip_masks = np.array([0, *(1 << bit for bit in range(width))])
    errors = _build_syndrome_table()[
        _syndromes(words)[:, None] ^ _syndromes(flip_masks)
    ]
    return (words[:, None] ^ flip_masks ^ errors) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each signed fingerprint's distinct keys, as parallel key and fingerprint arrays."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    indices = [
        nearby_indices(words, width) for words, (_, width) in zip(segments, SEGMENTS)
    ]
    keys = []
    for exact_segment, words in enumerate(segments):
        first, second = (
            decoded for i, decoded in enumerate(indices) if i != exact_segment
        )
        prefix = ((exact_segment << WORD_BITS | words) << 2 * INDEX_BITS)[:, None]
        keys.append(prefix | first << INDEX_BITS | second[:, :1])
        keys.append(prefix | first[:, :1] << INDEX_BITS | second)
    keys = np.sort(np.hstack(keys))
    is_first = np.diff(keys, prepend=-1) != 0
    return keys[is_first], np.repeat(fingerprints, is_first.sum(axis=1))
