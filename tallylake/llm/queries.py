"""Run each operator on a corpus folder with production settings and return a compact result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import mixing, packing, passages, repeats, simhash, warc
from tallylake.llm.classifier import QualityModel, fit_quality_model
from tallylake.llm.corpus import read_corpus, workspace
from tallylake.llm.neighbours import nearest_neighbours
from tallylake.llm.quality_rules import evaluate_quality
from tallylake.llm.tokens import tokenize

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 50
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
IS_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"

CUT_SUMMARY_EXPRS = (
    "doc_id",
    "n_bytes",
    "n_bytes - length(kept) AS n_removed",
    "bigint(size(spans)) AS n_spans",
    "sha2(kept, 256) AS kept_sha256",
)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    components = simhash.find_near_duplicates(
        read_corpus(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_corpus(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), count=20
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the duplicate passages removed from each document, and their earlier sources."""
    return passages.cut_passages(read_corpus(spark, folder)).selectExpr(
        *CUT_SUMMARY_EXPRS, "source_ids"
    )


def repeat_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every repeated 400-byte substring and summarise the removals per document.

    `n_kept_repeated` counts the retained bytes that fall within a repeated 50-word sequence.
    """
    docs = read_corpus(spark, folder)
    trimmed = repeats.cut_repeats(docs, MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS)
    repeated_bytes_sql = (
        "aggregate(word_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return trimmed.selectExpr(
        *CUT_SUMMARY_EXPRS, f"{repeated_bytes_sql} AS n_kept_repeated"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    evaluated = evaluate_quality(read_corpus(spark, folder))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "outliers")


def build_production_mix(docs: DataFrame) -> mixing.CorpusMix:
    """Build a three-epoch mix with as many words as `docs`, cycling source weights 5, 2, 1."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the production mix samples from each document."""
    return build_production_mix(read_corpus(spark, folder)).usage()


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, then read back and describe each page."""
    with workspace(spark) as scratch:
        raw_folder = scratch.folder()
        indexed_folder = scratch.folder()
        raw_archives = warc.write_archives(
            read_corpus(spark, folder, "pages"), raw_folder
        )
        archives = warc.normalise_archives(raw_archives, indexed_folder)
        scratch.release(raw_folder)
        return warc.describe_pages(warc.read_records(archives))


def fit_production_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier, holding out the labels for 20% of document ids."""
    return fit_quality_model(docs, labels.filter(f"NOT ({IS_HELD_OUT})"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    docs = read_corpus(spark, folder)
    scored = fit_production_model(docs, read_corpus(spark, folder, "labels")).score(
        docs
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", F.expr(IS_HELD_OUT).alias("held_out"), "score", predicted
    )


def packing_layout(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize and pack `docs`, returning each chunk's placement and a checksum of its token ids.

    `tokenizer_folder` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize(docs, tokenizer_path, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packing.pack_pieces(chunks.drop("ids"), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into the fewest 2,048-token sequences the bin-packing search can find."""
    return packing_layout(read_corpus(spark, folder))
