"""A multiple-instance quality classifier trained on document-level labels.

Each document is a bag of passages, scored by the network in `attention`. Attention pooling lets a
short low-quality section determine the score of a long text, where mean pooling would dilute it.
Scores use the full text and no other input. Scoring is map-only and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import lengths_to_offsets, rolling_hashes
from tallylake.llm.attention import AttentionNetwork, TrainingConfig, train
from tallylake.llm.corpus import row_key, workspace
from tallylake.llm.tasks import Columns, filter_texts, map_texts
from tallylake.llm.texts import Texts

PASSAGE_WORDS = 64
# Each printable ASCII byte has its own slot; all other bytes share the first 32 slots.
BYTE_SLOTS = 128
WORD_SLOTS = 64
SHAPE_FEATURES = 6
NUM_FEATURES = BYTE_SLOTS + WORD_SLOTS + SHAPE_FEATURES
BYTE_TO_SLOT = np.array(
    [code if code < BYTE_SLOTS else code % 32 for code in range(256)], np.uint8
)
DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class QualityModel:
    """A trained attention network (a few thousand weights) and its passage length in words."""

    network: AttentionNetwork
    passage_words: int = PASSAGE_WORDS

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, a `score` in [0, 1] and per-passage `attention` weights.

        Null or blank text is scored as a single empty passage. Duplicate rows and null ids are
        scored normally, and other columns are ignored.
        """
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        return map_texts(
            texts, self._report, "doc_id long, score double, attention array<double>"
        )

    def filter(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least `threshold`, with all columns unchanged."""
        return filter_texts(docs, lambda texts: self._read(texts)[0] >= threshold)

    def _report(self, rows: pa.RecordBatch, texts: Texts) -> Columns:
        scores, attention = self._read(texts)
        return {"doc_id": rows["doc_id"], "score": scores, "attention": attention}

    def _read(self, texts: Texts) -> tuple[np.ndarray, pa.ListArray]:
        features, bag_sizes = extract_passage_features(texts, self.passage_words)
        output = self.network.read(features, bag_sizes)
        # Round because the last digits of a matrix product depend on the row's position in a batch.
        scores = output.scores.round(10)
        return scores, pa.ListArray.from_arrays(
            lengths_to_offsets(bag_sizes), output.attention
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 6000,
    max_passages: int = 64_000,
    passage_words: int = PASSAGE_WORDS,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> QualityModel:
    """Fit a model to the binary (0/1) `label` column of `labels`, joined to `docs` on `doc_id`.

    Training runs on the driver, on a hash-based sample of at most `max_documents` whole documents
    and `max_passages` total passages (25 MB of features by default). Null ids and labels are
    dropped, and multiple labels for the same id are averaged. If no document is labelled, every
    score is 0.5.
    """
    doc_labels = (
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    with workspace(docs.sparkSession) as scratch:
        bags = scratch.materialize(
            map_texts(
                texts.select(F.xxhash64(row_key()).alias("draw"), "label", "text"),
                partial(_build_bags, passage_words),
                "draw bigint, label double, size bigint, features binary",
            )
        )
        selected = (
            bags.filter(F.col("size") <= max_passages)
            .select("draw", "size")
            .distinct()
            .orderBy("draw")
            .limit(max_documents)
            .selectExpr("draw", "sum(size) OVER (ORDER BY draw) AS passages")
            .filter(F.col("passages") <= max_passages)
        )
        train_df = bags.join(F.broadcast(selected), "draw", "left_semi").dropDuplicates(
            ["draw"]
        )
        table = train_df.toArrow().sort_by("draw")
    features = np.frombuffer(
        b"".join(bag.as_buffer() for bag in table["features"]), np.float16
    )
    bag_sizes = table["size"].to_numpy()
    targets = table["label"].to_numpy()
    network = train(features.reshape(-1, NUM_FEATURES), bag_sizes, targets, training)
    return QualityModel(network, passage_words)


def extract_passage_features(
    texts: Texts, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most `passage_words` words. The features are the
    square roots of relative byte and hashed-word frequencies, plus length and repetition metrics.
    """
    word_counts = np.diff(texts.word_offsets)
    text_ids = texts.word_owners
    bag_sizes = np.maximum(-(-word_counts // passage_words), 1)
    bag_offsets = lengths_to_offsets(bag_sizes)
    num_passages = bag_offsets[-1]
    positions = np.arange(len(text_ids)) - texts.word_offsets[text_ids]
    passage_ids = (
        bag_offsets[text_ids] + positions * bag_sizes[text_ids] // word_counts[text_ids]
    )
    word_bounds = np.searchsorted(passage_ids, np.arange(num_passages + 1))
    byte_bounds = np.append(texts.words[0], len(texts.data))[word_bounds]
    byte_bounds[bag_offsets] = texts.offsets

    hashes = texts.word_hashes
    lengths = np.maximum(np.diff(word_bounds), 1)
    byte_freqs = _slot_frequencies(BYTE_TO_SLOT[texts.bytes], byte_bounds, BYTE_SLOTS)
    word_freqs = _slot_frequencies(
        (hashes % WORD_SLOTS).view(np.int64), word_bounds, WORD_SLOTS
    )
    salted_hashes = hashes + passage_ids.view(np.uint64)
    word_features = (
        np.log1p(texts.words[1] - texts.words[0]),
        np.diff(salted_hashes, prepend=np.uint64(0)) == 0,
        _duplicate_mask(salted_hashes),
        _duplicate_mask(rolling_hashes(hashes, 4) + text_ids.view(np.uint64))
        & (texts.words_left >= 4),
    )
    means = [
        np.bincount(passage_ids, feature, num_passages) / lengths
        for feature in word_features
    ]
    uppercase_ratio = byte_freqs[:, ord("A") : ord("Z") + 1].sum(axis=1)
    shape_features = [*means, uppercase_ratio, np.diff(word_bounds) / passage_words]
    return (
        np.column_stack([np.sqrt(byte_freqs), np.sqrt(word_freqs), *shape_features]),
        bag_sizes,
    )


def _slot_frequencies(
    slots: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(sizes)) * num_slots, sizes) + slots
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_slots).reshape(
        -1, num_slots
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _build_bags(passage_words: int, rows: pa.RecordBatch, texts: Texts) -> Columns:
    features, bag_sizes = extract_passage_features(texts, passage_words)
    bags = np.split(features.astype(np.float16), lengths_to_offsets(bag_sizes)[1:-1])
    return {
        "draw": rows["draw"],
        "label": rows["label"],
        "size": bag_sizes,
        "features": [bag.tobytes() for bag in bags],
    }
