"""List and read a folder's files on the executors.

Spark's file sources skip empty files, names that start with `_` or `.`, and, without a UTF-8
locale, local files with non-ASCII names. An upload can be any of these. This module is serialized
to the executors with the task, so it must not import anything from this package.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem

ENTRY_SCHEMA = pa.schema([("filepath", pa.string()), ("size", pa.int64())])
FILE_SCHEMA = pa.schema([("filepath", pa.string()), ("filebytes", pa.binary())])
ENTRIES_PER_BATCH = 10_000
BYTES_PER_BATCH = 16 * 2**20


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and a path within it."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def expand_subfolders(
    batches: Iterator[pa.RecordBatch], folder: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each subfolder of `folder` (an entry with a null size) with its contents."""
    fs, root = resolve_filesystem(folder)
    for batch in batches:
        yield batch.filter(batch["size"].is_valid()).cast(ENTRY_SCHEMA)
        for name in batch["filepath"].filter(batch["size"].is_null()).to_pylist():
            selector = FileSelector(
                posixpath.normpath(f"{root}/{name}"), recursive=recursive
            )
            entries = (
                {"filepath": posixpath.relpath(entry.path, root), "size": entry.size}
                for entry in fs.get_file_info(selector)
                if entry.is_file or (entry.type == FileType.Directory and not recursive)
            )
            for chunk in batched(entries, ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(chunk, ENTRY_SCHEMA)


def read_file_contents(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read the listed files under `folder` and yield batches of `filepath` and `filebytes`."""
    fs, root = resolve_filesystem(folder)
    files, batch_bytes = [], 0
    for name in (name for batch in batches for name in batch["filepath"].to_pylist()):
        with fs.open_input_file(f"{root}/{name}") as file:
            files.append({"filepath": name, "filebytes": file.read()})
            batch_bytes += file.size()
        if batch_bytes >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(files, FILE_SCHEMA)
            files, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(files, FILE_SCHEMA)
