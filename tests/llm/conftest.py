"""Shared corpus and tokenizer fixtures for the LLM tests."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus) -> list[tuple]:
    table = pq.read_table(f"{corpus}/documents.parquet").drop_columns("n_chars")
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def quality_labels(corpus) -> dict[int, int]:
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in labels}


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])
