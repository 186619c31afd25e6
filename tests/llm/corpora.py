"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = ("ka", "lo", "mi", "né", "pu", "ra", "sö", "ti", "vo", "wen", "xa", "yl")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key doc score kept spans size count group origin offset length fingerprint label n_words"
    " row id target parts digest part _salt _position a.b"
).split()


def generate_text(n_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, language, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, len(row[1] or "")) for row in padded_rows]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_documents() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in every column, empty and blank texts, duplicate rows and ids, and extreme ids.
    """
    return [
        (-(2**63), generate_text(70, "lowest"), "en", "web"),
        (2**63 - 1, generate_text(70, "highest"), "en", "web"),
        (-1, None, None, None),
        (-2, "", "en", None),
        (-3, " \t\r\n\x0b\x0c", None, "web"),
        (-4, "One", "en", "web"),
        (-5, "ÄPFEL Und 🍐", "de", "wiki"),
        (-6, generate_text(120, "twice"), "en", "web"),
        (-6, generate_text(120, "twice"), "en", "web"),
        (-7, generate_text(90, "one id"), "en", "wiki"),
        (-7, generate_text(90, "two texts"), "en", "wiki"),
        (None, generate_text(80, "no id"), "en", None),
        (None, generate_text(120, "twice"), None, "web"),
        (None, None, None, None),
    ]


def sort_null_safe(rows: Iterable) -> list:
    """Sort rows by `repr` so that null values can be compared."""
    return sorted(rows, key=repr)
