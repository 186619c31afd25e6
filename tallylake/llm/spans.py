"""Utilities for removing byte ranges from documents."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.llm.corpus import attach_sparse, keyed_rows, replace_doc_text
from tallylake.llm.tasks import Columns, map_texts
from tallylake.llm.texts import Texts

CUT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def cut_spans(
    docs: DataFrame, doc_spans: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Join `doc_spans` to `docs` by row key and remove the listed `spans` from each document.

    Spans are half-open byte ranges and may overlap. Returns one row per document with `doc` (its
    columns, with the text nulled), the other columns of `doc_spans`, `n_bytes`, the merged `spans`
    that were removed, and the `kept` bytes. If `whole_characters` is set, spans are expanded to
    UTF-8 character boundaries.
    """
    joined = attach_sparse(keyed_rows(docs), doc_spans).drop("key")
    rows = joined.withColumns(
        {
            "text": F.col("doc.text"),
            "doc": F.col("doc").withField("text", F.expr("string(NULL)")),
        }
    )
    passthrough_schema = rows.drop("text", "spans").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(CUT_SCHEMA)])
    return map_texts(
        rows,
        partial(_cut_batch, passthrough_schema.names, whole_characters),
        output_schema,
    )


def remove_spans(docs: DataFrame, doc_spans: DataFrame) -> DataFrame:
    """Remove spans from `docs`, dropping documents whose text is entirely removed.

    Null text becomes an empty string.
    """
    trimmed_docs = cut_spans(
        docs, doc_spans.select("key", "spans"), whole_characters=True
    )
    return replace_doc_text(
        trimmed_docs.filter("n_bytes = 0 OR length(kept) > 0"),
        F.col("kept").cast("string"),
    )


def _cut_batch(
    carried: list[str], whole_characters: bool, rows: pa.RecordBatch, texts: Texts
) -> Columns:
    columns = {"n_bytes": [], "spans": [], "kept": []}
    flat_spans = rows["spans"].flatten()
    span_iter = zip(
        *(flat_spans.field(name).to_numpy().tolist() for name in ("start", "end"))
    )
    for text, span_count in zip(
        texts, rows["spans"].value_lengths().to_pylist(), strict=True
    ):
        spans = list(islice(span_iter, span_count or 0))
        if whole_characters:
            spans = [
                (
                    _align_to_char_boundary(text, start, -1),
                    _align_to_char_boundary(text, end, 1),
                )
                for start, end in spans
            ]
        spans = _merge_spans(spans)
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        columns["n_bytes"].append(len(text))
        columns["spans"].append(spans)
        columns["kept"].append(
            b"".join(text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
        )
    return {name: rows[name] for name in carried} | columns


def _align_to_char_boundary(text: bytes, position: int, step: int) -> int:
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += step
    return position


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
