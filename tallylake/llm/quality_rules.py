"""Quality rules with thresholds fitted per language and source.

A quantile sketch is built for each signal and (`lang`, `source`) group from all documents that pass
the base rules. Outlier thresholds (Tukey fences) lie a multiple of the interquartile range (IQR)
beyond the quartiles, so unlike fixed quantile cutoffs they drop nothing from a source without
outliers. Groups with too few documents fall back to the merged sketches of their language, or of
the whole corpus. The fences are then joined to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallylake.llm import quantiles
from tallylake.llm.arrays import coverage_mask, segment_sums, rolling_hashes
from tallylake.llm.corpus import workspace
from tallylake.llm.tasks import Columns, map_texts
from tallylake.llm.texts import Texts
from tallylake.operators.joins import KeySource, join_lookup
from tallylake.sources.files import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)
GROUP_SQL = "named_struct('lang', string(lang), 'source', string(source))"
# The rollup levels for a group's sketch, most specific first: group, language, corpus.
SCOPES_SQL = """explode(array(
    named_struct('level', 0, 'lang', group.lang, 'source', group.source),
    named_struct('level', 1, 'lang', group.lang, 'source', NULL),
    named_struct('level', 2, 'lang', NULL, 'source', NULL))) AS scope
"""


class QualitySignal(NamedTuple):
    """A text quality metric, defined as a SQL expression over `COUNT_COLUMNS`.

    `least_spread` is a lower bound on the IQR. For example, most texts have no symbols at all,
    but a text with a few should not be flagged as an outlier.
    """

    name: str
    value: str
    least_spread: float
    two_sided: bool = False


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, quality signals and the IQR multiplier (`reach`) for the fences."""

    min_words: int = 20
    max_repeat_percent: int = 30
    reach: float = 3.0
    min_group_documents: int = 100
    signals: tuple[QualitySignal, ...] = (
        QualitySignal(
            "word_length", "try_divide(word_chars, n_words)", 0.25, two_sided=True
        ),
        QualitySignal("symbols", "try_divide(n_symbols, n_words)", 0.03),
        QualitySignal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.1),
        QualitySignal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.08),
        QualitySignal("capitals", "try_divide(n_capitals, word_chars)", 0.03),
        QualitySignal("non_letters", "try_divide(n_non_letters, word_chars)", 0.03),
    )


DEFAULT_RULES = QualityRules()


def evaluate_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `outliers` and `kept` for each input row.

    `docs` must also have `lang` and `source`, where null is treated as a regular grouping value.
    Null or blank texts have zero counts and fail the base rules. Duplicate rows are all counted and
    returned. Values exactly on a fence are kept. Other columns are ignored.
    """
    metrics = materialize(
        compute_text_metrics(
            docs.selectExpr("doc_id", f"{GROUP_SQL} AS group", "text"), rules
        )
    )
    return apply_fences(metrics, fit_fences(metrics, rules), rules).drop("group")


def filter_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return passing rows with all their columns. Recomputes metrics to avoid shuffling texts."""
    rows = docs.selectExpr(
        "doc_id", f"{GROUP_SQL} AS group", "text", "struct(*) AS doc"
    )
    metrics = materialize(compute_text_metrics(rows.drop("doc"), rules))
    key_source = KeySource(metrics.select("doc_id", "group"))
    evaluated = apply_fences(
        compute_text_metrics(rows, rules), fit_fences(metrics, rules), rules, key_source
    )
    return evaluated.filter("kept").select("doc.*")


def compute_text_metrics(
    rows: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Replace the `text` column of `rows` with `COUNT_COLUMNS` and `base_failed`."""
    schema = StructType(
        [
            *rows.drop("text").schema,
            *(StructField(name, LongType()) for name in COUNT_COLUMNS),
        ]
    )
    return map_texts(rows, _count_text_stats, schema).selectExpr(
        "*",
        f"n_words < {rules.min_words}"
        f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
    )


def fit_fences(metrics: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Estimate baseline quartiles (`usual`) of every signal and the word count for each `group`."""
    signal_exprs = {"n_words": "n_words"} | {
        signal.name: signal.value for signal in rules.signals
    }
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in signal_exprs.items()
    )
    signals = metrics.filter("NOT base_failed").selectExpr(
        "group", f"stack({len(signal_exprs)}, {stack_args}) AS (signal, value)"
    )
    with workspace(metrics.sparkSession) as scratch:
        sketches = scratch.materialize(
            quantiles.build_sketch(signals, ["group", "signal"], "value")
        )
        merged = quantiles.merge(
            sketches.selectExpr("*", SCOPES_SQL), ["scope", "signal"]
        )
        quartiles = {"lower": 0.25, "median": 0.5, "upper": 0.75}
        signal_aggs = (
            F.max(F.when(F.col("signal") == name, F.struct(*quartiles))).alias(name)
            for name in signal_exprs
        )
        scope_stats = scratch.materialize(
            quantiles.estimate_quantiles(merged, ["scope", "signal"], quartiles)
            .groupBy("scope")
            .agg(
                F.max("count").alias("documents"), F.struct(*signal_aggs).alias("usual")
            )
            .filter(f"documents >= {rules.min_group_documents} OR scope.level = 2")
        )
        candidate_scopes = (
            sketches.select("group").distinct().selectExpr("group", SCOPES_SQL)
        )
        return materialize(
            join_lookup(candidate_scopes, scope_stats, "scope", how="inner")
            .groupBy("group")
            .agg(F.min_by("usual", "scope.level").alias("usual"))
        )


def apply_fences(
    metrics: DataFrame,
    fences: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    key_source: KeySource | None = None,
) -> DataFrame:
    """Add `outliers` (outlying signal names) and `kept`. Unknown groups have no outliers."""
    outlier_names = F.array(
        *(F.when(_is_outlier(s, rules.reach), s.name) for s in rules.signals)
    )
    return (
        join_lookup(metrics, fences, "group", key_source)
        .select(*metrics.columns, F.array_compact(outlier_names).alias("outliers"))
        .withColumn("kept", F.expr("NOT base_failed AND size(outliers) = 0"))
    )


def _is_outlier(signal: QualitySignal, iqr_multiplier: float) -> Column:
    """Check whether a signal falls outside its fences.

    For texts shorter than the median, the margin scales like the standard error of a mean.
    """
    quartiles = F.col("usual")[signal.name]
    value = F.expr(signal.value)
    length_factor = F.expr(
        "sqrt(greatest(try_divide(usual.n_words.median, n_words), 1))"
    )
    margin = (
        iqr_multiplier
        * length_factor
        * F.greatest(
            quartiles["upper"] - quartiles["lower"], F.lit(signal.least_spread)
        )
    )
    is_high = value > quartiles["upper"] + margin
    return (
        is_high | (value < quartiles["lower"] - margin) if signal.two_sided else is_high
    )


def _count_text_stats(rows: pa.RecordBatch, texts: Texts) -> Columns:
    """Compute `COUNT_COLUMNS` for each text.

    Characters are counted by their UTF-8 leading bytes. Capitals and non-letters cover ASCII only.
    """
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, np.diff(texts.offsets))
    byte_counts = np.bincount(
        bin_offsets + texts.bytes, minlength=256 * len(texts)
    ).reshape(-1, 256)
    non_whitespace = [code for code in range(128) if not bytes([code]).isspace()]
    byte_classes = {
        "word_chars": [*non_whitespace, *range(0xC0, 0x100)],
        "n_symbols": list(SYMBOLS),
        "n_capitals": [code for code in non_whitespace if chr(code).isupper()],
        "n_non_letters": [code for code in non_whitespace if not chr(code).isalpha()],
    }
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        **{name: rows[name] for name in rows.schema.names},
        **{
            name: byte_counts[:, codes].sum(axis=1)
            for name, codes in byte_classes.items()
        },
        "n_words": np.diff(texts.word_offsets),
        "n_lines": list(map(len, lines_by_text)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": _count_repeated_words(texts),
    }


def _count_repeated_words(texts: Texts) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    starts = np.flatnonzero(texts.words_left >= REPEAT_WORDS)
    ngram_hashes = rolling_hashes(
        texts.word_hashes, REPEAT_WORDS
    ) + texts.word_owners.view(np.uint64)
    ngram_ids = pa.array(ngram_hashes[starts]).dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return segment_sums(
        coverage_mask(repeat_starts, repeat_starts + REPEAT_WORDS, len(ngram_hashes)),
        texts.word_offsets,
    )
