"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from functools import lru_cache, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallylake.llm.arrays import lengths_to_offsets, segment_sums, expand_ranges
from tallylake.llm.tasks import Columns, map_texts
from tallylake.llm.texts import Texts

CHUNK_BYTES = 2 * 2**20
# A worker clears its word cache when the cache exceeds this size.
MAX_CACHE_BYTES = 96 * 2**20
WORDS_PER_CALL = 128
# A rare single-token word that marks word boundaries when many words are encoded as one string.
SEPARATOR = "^"
PROBE_TEXT = "It's  one\ttest.\n\nNo. 42 , déjà-vu \r\n end"


def tokenize(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the ids into chunks of `max_tokens`.

    Only a document's last chunk may be shorter. Each output row has `doc_id`, `piece` (zero-based
    chunk index), `start`, `length`, and `ids` as little-endian uint32 values. Null or empty text
    yields only `end_id`. Each input row is a separate document regardless of id, and other columns
    are ignored. The tokenizer file is read on the driver and broadcast to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    return map_texts(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        partial(_tokenize_batch, definition, max_tokens, end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        CHUNK_BYTES,
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, provided the tokenizer discards whitespace.

    Cache entries are sorted by word hash and store an offset and length into a shared pool of ids.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(SEPARATOR)
        per_word_ids = list(chain(*map(self._ids, PROBE_TEXT.split())))
        self._by_word = (
            self._ids(PROBE_TEXT) == per_word_ids and len(self._separator) == 1
        )
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._by_word:
            encoded = [self._ids(text.decode(errors="replace")) for text in texts]
            return np.fromiter(chain(*encoded), "<u4"), np.array(
                list(map(len, encoded))
            )
        if (
            self._hashes.nbytes + self._spans.nbytes + self._pool.nbytes
            > MAX_CACHE_BYTES
        ):
            self._forget()
        dict_encoded = pa.array(texts.word_hashes).dictionary_encode()
        distinct_hashes = dict_encoded.dictionary.to_numpy()
        dict_indices = dict_encoded.indices.to_numpy()
        word_indices = np.empty(len(distinct_hashes), np.int64)
        word_indices[dict_indices] = np.arange(len(dict_indices))
        order = np.argsort(distinct_hashes)
        spans = np.empty(len(distinct_hashes), np.int64)
        spans[order] = self._look_up(texts, distinct_hashes[order], word_indices[order])
        pool_offsets, lengths = np.divmod(spans[dict_indices], 2**32)
        ids = self._pool[expand_ranges(pool_offsets, lengths)]
        return ids.astype("<u4"), segment_sums(lengths, texts.word_offsets)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._hashes, self._spans = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._pool = np.empty(
            0, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )

    def _look_up(
        self, texts: Texts, hashes: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return the packed pool offset and length for each of the distinct, sorted `hashes`.

        On a cache miss, encode and cache the corresponding word from `word_indices`.
        """
        cache_indices = np.searchsorted(self._hashes, hashes)
        is_miss = cache_indices == len(self._hashes)
        is_miss[~is_miss] = self._hashes[cache_indices[~is_miss]] != hashes[~is_miss]
        words = texts.slices(
            *(offsets[word_indices[is_miss]] for offsets in texts.words)
        )
        word_batches = batched(
            (word.decode(errors="replace") for word in words), WORDS_PER_CALL
        )
        if encoded := list(map(self._encode_words, word_batches)):
            ids, lengths = map(np.concatenate, zip(*encoded))
            pool_offsets = len(self._pool) + lengths_to_offsets(lengths)[:-1]
            self._hashes, self._spans, self._pool = (
                np.insert(self._hashes, cache_indices[is_miss], hashes[is_miss]),
                np.insert(
                    self._spans, cache_indices[is_miss], pool_offsets * 2**32 + lengths
                ),
                np.concatenate([self._pool, ids]),
            )
        return self._spans[cache_indices + lengths_to_offsets(is_miss)[:-1]]

    def _encode_words(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Encode `words` in one call and return their token ids and the token count per word.

        Falls back to one call per word if any word contains the separator token.
        """
        ids = np.array(self._ids(f" {SEPARATOR} ".join([*words, ""])), self._pool.dtype)
        separator_indices = np.flatnonzero(ids == self._separator[0])
        if len(separator_indices) == len(words):
            return (
                np.delete(ids, separator_indices),
                np.diff(separator_indices, prepend=-1) - 1,
            )
        encoded = list(map(self._ids, words))
        return np.fromiter(chain(*encoded), ids.dtype), np.array(
            list(map(len, encoded))
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    """Return the encoder shared by all tasks on this Python worker.

    Tokenizer parallelism is disabled by default because each worker has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _tokenize_batch(
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
    rows: pa.RecordBatch,
    texts: Texts,
) -> Columns:
    ids, token_counts = _get_worker_encoder(definition.value).encode(texts)
    ids = np.insert(ids, lengths_to_offsets(token_counts)[1:], end_id)
    token_counts = token_counts + 1
    chunk_counts = -(-token_counts // max_tokens)
    text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    lengths = np.minimum(
        token_counts[text_indices] - chunk_indices * max_tokens, max_tokens
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return {
        "doc_id": rows["doc_id"].take(text_indices),
        "piece": chunk_indices,
        "start": chunk_indices * max_tokens,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
    }
