"""Helpers for applying NumPy functions to the Arrow batches of a DataFrame."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import starmap
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallylake
from tallylake.llm.arrays import slices_by_size
from tallylake.llm.texts import Texts
from tallylake.session import shuffle_partitions

Columns = Mapping[str, Any]

# Process text in chunks of this size to keep intermediate arrays small.
CHUNK_BYTES = 2**20

_shipped_library_dirs: WeakKeyDictionary[SparkContext, tempfile.TemporaryDirectory] = (
    WeakKeyDictionary()
)
_ship_lock = Lock()


def _ship_library(sc: SparkContext) -> None:
    """Ship this package to the Python workers so they can import it without installing it."""
    with _ship_lock:
        if sc in _shipped_library_dirs:
            return
        _shipped_library_dirs[sc] = tempfile.TemporaryDirectory(prefix="tallylake-")
        package_dir = Path(tallylake.__file__).parent
        with zipfile.ZipFile(
            Path(_shipped_library_dirs[sc].name, "tallylake-tasks.zip"), "w"
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        sc.addPyFile(archive.filename)


def _prepare_arrow_task(df: DataFrame, schema: StructType | str) -> pa.Schema:
    spark = df.sparkSession
    _ship_library(spark.sparkContext)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return to_arrow_schema(spark_schema, prefers_large_types=use_large_types)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's batches and convert its named output columns to `schema`."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from pa.Table.from_pydict(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield rows and their texts in chunks of about `chunk_bytes`, never splitting a text."""
    for batch in batches:
        for chunk in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[chunk], Texts(batch["text"][chunk])


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, Texts], Columns],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows and their full `text` values, treating null as empty."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return starmap(func, iter_text_chunks(batches, chunk_bytes))

    binary_text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return map_partitions(df.withColumn("text", binary_text), process_chunks, schema)


def filter_texts(df: DataFrame, predicate: Callable[[Texts], np.ndarray]) -> DataFrame:
    """Return the rows whose full `text` satisfies `predicate`, with all columns unchanged.

    Null text is passed to the predicate as empty.
    """

    def filter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            docs = batch["doc"]
            texts = docs.field("text").fill_null("")
            for chunk in slices_by_size(
                pc.binary_length(texts).to_numpy(), CHUNK_BYTES
            ):
                yield {"doc": docs[chunk].filter(predicate(Texts(texts[chunk])))}

    doc_structs = df.select(F.struct("*").alias("doc"))
    return map_partitions(doc_structs, filter_chunks, doc_structs.schema).select(
        "doc.*"
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group. The caller must bound the group size.

    The partition count is explicit; otherwise Spark would coalesce partitions by data size,
    ignoring their compute cost.
    """
    arrow_schema = _prepare_arrow_task(df, schema)
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def map_numbered_groups(
    df: DataFrame,
    group_id_col: str,
    num_partitions: int,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but groups are partitioned round-robin by id and `func` yields chunks."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(pa.Table.from_batches(batches)):
            yield from pa.Table.from_pydict(columns, arrow_schema).to_batches()

    return (
        df.repartitionById(num_partitions, group_id_col)
        .groupBy(group_id_col)
        .applyInArrow(process_group, schema)
    )
