"""Helpers for document tables: any table with an integer `doc_id` and a `text` column.

Both columns may contain duplicates and nulls. Operators work on narrow tables keyed by a row key.
Other columns are nested in a struct so their names cannot collide with an operator's columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.cleaning import dedup_by_key
from tallylake.operators.joins import is_broadcastable, split_by_bloom_filter
from tallylake.sources.files import ScratchSpace
from tallylake.sources.tables import table_path

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(corpus_dir, name))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield scratch space for a multi-step job, with shuffle files cleaned up after each step."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        with ScratchSpace(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def row_key(*extra_cols: str) -> Column:
    """Build a 16-byte key from the id, text and `extra_cols` that sorts by id, nulls last."""
    sortable_id = F.coalesce(
        F.col("doc_id").cast("bigint"), F.lit(HIGHEST_ID)
    ).bitwiseXOR(LOWEST_ID)
    digest = F.xxhash64(
        *map(F.isnull, ("text", *extra_cols)), "text", *extra_cols
    ).bitwiseAND(HIGHEST_ID)
    digest = digest.bitwiseOR(F.when(F.isnull("doc_id"), LOWEST_ID).otherwise(0))
    return F.unhex(
        F.concat(*(F.lpad(F.hex(half), 16, "0") for half in (sortable_id, digest)))
    )


def id_in(key: Column | str) -> Column:
    """Extract the `doc_id` from a row key. The top bit of the second half flags a null id."""
    sortable_id = F.conv(F.hex(F.substring(key, 1, 8)), 16, -10).cast("bigint")
    return F.when(
        F.substring(key, 9, 1) < F.lit(b"\x80"), sortable_id.bitwiseXOR(LOWEST_ID)
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each row's `key` and `text`."""
    return docs.select(row_key().alias("key"), "text")


def keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each row's `key`, with all of its columns nested in a `doc` struct."""
    return docs.select(row_key(*extra_cols).alias("key"), F.struct("*").alias("doc"))


def dedup_keyed_rows(df: DataFrame) -> DataFrame:
    """Deduplicate by `key`, keeping the row whose non-text columns sort first as a string."""
    return dedup_by_key(df, ["key"], [F.col("doc").dropFields("text").cast("string")])


def attach(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join `results` on the row key, broadcasting them if small to avoid shuffling the texts."""
    hint = "broadcast" if is_broadcastable(results) else "merge"
    return df.join(results.hint(hint), "key", how)


def attach_sparse(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Run a left or inner `attach` for sparse `results`, avoiding a shuffle of unmatched rows."""
    if is_broadcastable(results):
        return attach(df, results, how)
    candidates, unmatched = split_by_bloom_filter(df, results.select("key"))
    joined = attach(candidates, results, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def replace_doc_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the `doc` struct, replacing its text and recomputing `n_chars` if present."""
    field_types = {field.name: field.dataType for field in df.schema["doc"].dataType}
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in field_types:
        doc = doc.withField("n_chars", F.length("text").cast(field_types["n_chars"]))
    return df.select("doc", text.alias("text")).select(doc.alias("doc")).select("doc.*")
