"""Hadoop file system helpers and scratch space for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# File streams skip files a week older than the newest by default, and copies can keep an old mtime.
MAX_FILE_AGE = "36500d"
FAST_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_active_scratch: ContextVar[ScratchSpace | None] = ContextVar(
    "enclosing_job", default=None
)


class Folder:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = spark._jvm

    @property
    def absolute(self) -> str:
        """The fully qualified path, in the form Spark reports for input files."""
        return self._files.makeQualified(self._path).toString()

    @property
    def is_ascii_only(self) -> bool:
        """Whether Spark can list only ASCII file names (a local path without a UTF-8 locale)."""
        encoding = self._jvm.System.getProperty("sun.jnu.encoding")
        return self.absolute.startswith("file:") and encoding != "UTF-8"

    @property
    def is_file(self) -> bool:
        """Whether the path is a file rather than a folder."""
        return self._files.isFile(self._path)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def children(self) -> set[str]:
        """Return the names of direct children, excluding those that start with `_` or `.`."""
        return set(self.matching("[!_.]*"))

    def size(self) -> tuple[int, int]:
        """Return the file count and total size in bytes under this path."""
        if not self.exists():
            return 0, 0
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the names of direct children that match a glob pattern, including hidden ones."""
        glob_filter = self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        statuses = (
            self._files.listStatus(self._path, glob_filter) if self.exists() else ()
        )
        return [status.getPath().getName() for status in statuses]

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._files.mkdirs(self._path)


class TemporaryFolder(Folder):
    """A newly created folder that is deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.absolute)
        self.path = path
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class ReplaceableFolder:
    """A folder whose contents are replaced atomically and stay readable during the write.

    Writes alternate between two subfolders. Each successful write adds a commit marker with the
    next generation number.
    """

    COPIES = ("copy-a", "copy-b")
    _MARK = "_COMPLETE-"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._copies = [f"{path}/{name}" for name in self.COPIES]

    @property
    def current(self) -> str | None:
        """The most recently committed subfolder, or None if nothing has been committed."""
        generation = self.generation()
        return self._copies[generation % 2] if generation >= 0 else None

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield the inactive subfolder to overwrite, and commit it if the block succeeds."""
        generation = self.generation() + 1
        yield self._copies[generation % 2]
        Folder(
            self._spark, f"{self._copies[generation % 2]}/{self._MARK}{generation}"
        ).create()

    def generation(self) -> int:
        """Return the latest committed generation, starting at 0, or -1 if there is none."""
        markers = (
            Folder(self._spark, copy).matching(f"{self._MARK}*")
            for copy in self._copies
        )
        return max(
            (int(m.removeprefix(self._MARK)) for names in markers for m in names),
            default=-1,
        )


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tallylake-")


def _new_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{_local_scratch_root()}"
    return TemporaryFolder(spark, f"{root.rstrip('/')}/tallylake-{uuid.uuid4().hex}")


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return _new_scratch_folder(spark).path


def compressed_writer(df: DataFrame, table_format: str = "parquet") -> DataFrameWriter:
    """Return a writer that compresses Parquet with Zstandard, unless the session sets a codec."""
    session_codec = df.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", None
    )
    if session_codec or table_format != "parquet":
        return df.write
    return df.write.options(**FAST_ZSTD_OPTIONS)


def _store(df: DataFrame, folder: str, partition_by: str | None) -> DataFrame:
    compressed_writer(df).parquet(f"{folder}/rows", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, so reusing it doesn't recompute it.

    Unlike a cache, the table survives executor loss, supports column pruning, and gives Spark an
    accurate size for choosing a join strategy. Lazy results can reference it until the enclosing
    `storing_job` exits or, outside such a block, until the application exits.
    """
    if scratch := _active_scratch.get():
        return scratch.materialize(df, partition_by)
    return _store(df, scratch_folder(df.sparkSession), partition_by)


def materialize_in_buckets(df: DataFrame, num_buckets: int, column: str) -> DataFrame:
    """Materialize `df` as a bucketed table, so joins can reuse its partitioning.

    `df` should already be partitioned by `column` into `num_buckets` partitions. Spark gets bucket
    metadata only from the catalog, so the table is registered and then dropped once resolved.
    """
    spark = df.sparkSession
    scratch = _active_scratch.get()
    folder = scratch.folder() if scratch else _new_scratch_folder(spark).absolute
    table_name = f"tallylake_scratch_{uuid.uuid4().hex}"
    try:
        writer = compressed_writer(df).bucketBy(num_buckets, column)
        writer.saveAsTable(table_name, "parquet", path=f"{folder}/rows")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def storing_job(spark: SparkSession) -> Iterator[None]:
    """Scope a job that writes its own output, deleting everything it materializes on exit."""
    with ScratchSpace(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


class ScratchSpace:
    """Context manager that tracks a job's intermediate tables and files, deleting them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame | str, TemporaryFolder] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def folder(self) -> str:
        """Create a folder shared by all executors and return its fully qualified path."""
        folder = _new_scratch_folder(self._spark)
        self._folders[folder.absolute] = folder
        return folder.absolute

    def materialize(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `df` in this scratch space. The job's result must not reference the table."""
        path = self.folder()
        materialized_df = _store(df, path, partition_by)
        self._folders[materialized_df] = self._folders.pop(path)
        return materialized_df

    def release(self, *resources: DataFrame | str) -> None:
        """Delete the given scratch tables or folders without waiting for the block to exit."""
        for resource in resources:
            self._folders.pop(resource).remove()
