"""Warehouse storage, with one catalog schema and one folder per layer."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.session import run_concurrently
from tallylake.sources.files import (
    Folder,
    ReplaceableFolder,
    compressed_writer,
    scratch_folder,
)

# Sanitized table names never contain a hyphen, so this can't collide with a table folder.
STATE = "job-state"


def sanitize_table_name(name: str) -> str:
    """Return a catalog-safe, path-safe table name. Sheet names can contain any character."""
    if re.fullmatch(r"[a-z0-9][a-z0-9_]*", name):
        return name
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_") or "table"
    return f"{slug}_{hashlib.sha256(name.encode()).hexdigest()[:10]}"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Layer:
    """Named tables and views in one catalog schema, with their files under one folder.

    Each table is partitioned by whichever `partition_by` columns it contains.
    """

    spark: SparkSession
    schema: str
    location: str
    table_format: str = "parquet"
    partition_by: Sequence[str] = ()
    bucket_by: tuple[int, str] | None = None

    def identifier(self, name: str) -> str:
        """Return the qualified SQL identifier of a table or view in this layer."""
        return f"{self.schema}.`{sanitize_table_name(name)}`"

    def path(self, name: str) -> str:
        """Return a table's root folder."""
        return f"{self.location}/{sanitize_table_name(name)}"

    def state_path(self, name: str, purpose: str) -> str:
        """Return the folder for a table's job state, such as a checkpoint."""
        return f"{self.location}/{STATE}/{sanitize_table_name(name)}/{purpose}"

    def create(self) -> None:
        """Create the layer's schema if it doesn't exist."""
        location = _sql_literal(self.location)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {location}")

    def require_own_schema(self) -> None:
        """Raise if the schema exists at another location, as reads would hit the wrong tables."""
        if self.spark.catalog.databaseExists(self.schema):
            uri = unquote(self.spark.catalog.getDatabase(self.schema).locationUri)
            if Folder(self.spark, uri).absolute != self.location:
                raise ValueError(
                    f"the schema {self.schema} belongs to {uri}; use another prefix"
                )

    def require_parquet(self) -> None:
        """Raise unless the format is Parquet, which jobs that write table files directly need."""
        if self.table_format != "parquet":
            raise ValueError(
                f"merges and streams keep Parquet tables, not {self.table_format}"
            )

    def files(self, name: str) -> str | None:
        """Return a table's data path, if any: its current copy, or its root if append-only."""
        path = self.path(name)
        if current := ReplaceableFolder(self.spark, path).current:
            return current
        return (
            path
            if Folder(self.spark, path).children() - {*ReplaceableFolder.COPIES}
            else None
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in storage."""
        return self.files(name) is not None

    def names(self) -> list[str]:
        """Return the sorted folder names of the stored tables."""
        return sorted(
            filter(self.has, Folder(self.spark, self.location).children() - {STATE})
        )

    def in_buckets(self, num_buckets: int, column: str) -> Layer:
        """Return a copy of this layer for bucketed writes of data already partitioned to match."""
        return replace(self, bucket_by=(num_buckets, column))

    @property
    def allows_buckets(self) -> bool:
        """Whether the layer supports bucketing, which requires unpartitioned Parquet tables."""
        return self.table_format == "parquet" and not self.partition_by

    def read_buckets(self, name: str) -> DataFrame | None:
        """Read a table with one task per bucket, or return None if no buckets are registered.

        The bucket spec has a separate catalog entry. If it were on the main entry, any aggregation
        by the bucket column would send all rows of a hot key to a single task.
        """
        identifier = self._bucket_entry(name)
        return (
            self.spark.table(identifier)
            if self.spark.catalog.tableExists(identifier)
            else None
        )

    def _bucket_entry(self, name: str, ahead: int = 0) -> str:
        """Return the bucketed table's identifier, versioned by generation to avoid stale reads."""
        generation = ReplaceableFolder(self.spark, self.path(name)).generation() + ahead
        return self.identifier(f"{name}_buckets_{generation}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema with `df`, and return the stored table.

        Data is written to the inactive copy before the catalog is updated, so the old rows stay
        readable during the write and are preserved if it fails.
        """
        self.create()
        partition_by = [column for column in self.partition_by if column in df.columns]
        with ReplaceableFolder(self.spark, self.path(name)).replacement() as path:
            writer = compressed_writer(df, self.table_format).option(
                "overwriteSchema", True
            )
            writer.option("partitionOverwriteMode", "static")
            if self.bucket_by:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._bucket_entry(name)}")
                writer.bucketBy(*self.bucket_by).saveAsTable(
                    self._bucket_entry(name, ahead=1),
                    self.table_format,
                    "overwrite",
                    path=path,
                )
            else:
                writer.save(path, self.table_format, "overwrite", partition_by)
        has_partitions = partition_by and Folder(self.spark, path).children()
        self._point(name, path, None if has_partitions else df.schema.toNullable())
        return self.spark.table(self.identifier(name))

    def _point(self, name: str, path: str, schema: StructType | None) -> None:
        """Point the catalog at `path`, swapping in a new entry if columns or partitions change."""
        identifier = self.identifier(name)
        sql = self.spark.sql
        if not self.spark.catalog.tableExists(identifier):
            self._enter(identifier, path, schema)
        elif schema is not None and self._has_plain_columns(identifier, schema):
            sql(f"ALTER TABLE {identifier} SET LOCATION {_sql_literal(path)}")
        else:
            staging_table = self.identifier(f"next_{uuid.uuid4().hex}")
            self._enter(staging_table, path, schema)
            sql(f"DROP TABLE {identifier}")
            sql(f"ALTER TABLE {staging_table} RENAME TO {identifier}")

    def _enter(
        self, identifier: str, path: str, schema: StructType | None = None
    ) -> None:
        """Create a catalog entry. Without `schema`, infer columns and partitions from the files."""
        self.spark.catalog.createTable(identifier, path, self.table_format, schema)
        if schema is None and self._is_partitioned(identifier):
            self.spark.catalog.recoverPartitions(identifier)

    def _has_plain_columns(self, identifier: str, schema: StructType) -> bool:
        schema_matches = (
            self.spark.table(identifier).schema.simpleString() == schema.simpleString()
        )
        return schema_matches and not self._is_partitioned(identifier)

    def _is_partitioned(self, identifier: str) -> bool:
        return any(
            column.isPartition for column in self.spark.catalog.listColumns(identifier)
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the stored tables by name."""
        self.create()
        return run_concurrently(
            self.spark,
            {name: partial(self.write, name, df) for name, df in tables.items()},
        )

    def register(self, name: str) -> str:
        """Register a stored table in the catalog if needed, and return its identifier.

        Without a persistent metastore, tables from earlier runs are missing from the catalog.
        """
        identifier = self.identifier(name)
        if not self.spark.catalog.tableExists(identifier):
            if not (path := self.files(name)):
                raise FileNotFoundError(
                    f"no table {name} is stored under {self.location}"
                )
            self.create()
            self._enter(identifier, path)
        return identifier

    def read(self, name: str) -> DataFrame:
        """Read a stored table or view by name."""
        return self.spark.table(self.register(name))

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a non-materialized view."""
        self.create()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.identifier(name)} AS {query}")

    def view_names(self) -> set[str]:
        """Return the names of this layer's views, excluding temporary views."""
        views = self.spark.sql(f"SHOW VIEWS IN {self.schema}").collect()
        return {view.viewName for view in views if not view.isTemporary}


@dataclass(frozen=True)
class Warehouse:
    """The four data layers, plus a `reports` layer for operational reports."""

    bronze: Layer
    silver: Layer
    gold: Layer
    analytics: Layer
    reports: Layer

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str,
        prefix: str = "",
        table_format: str = "parquet",
        partition_facts_by: Sequence[str] = (),
    ) -> Warehouse:
        """Return the warehouse rooted at `location`.

        `prefix` is prepended to each schema name: "test_" isolates two warehouses in one catalog,
        and "main." puts the schemas in the `main` catalog. `partition_facts_by`, such as
        `["order_year"]`, enables partition pruning on the two silver fact tables.
        """
        root = Folder(spark, location).absolute
        names = ("bronze", "silver", "gold", "analytics", "reports")
        partition_columns = {
            name: partition_facts_by if name == "silver" else () for name in names
        }
        layers = [
            Layer(spark, prefix + name, f"{root}/{name}", table_format, partition_by)
            for name, partition_by in partition_columns.items()
        ]
        for layer in layers:
            layer.require_own_schema()
        return cls(*layers)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space that is deleted on application exit."""
        return cls.at(
            spark, scratch_folder(spark), prefix=f"run_{uuid.uuid4().hex[:12]}_"
        )

    @property
    def spark(self) -> SparkSession:
        """The session that the layers are bound to."""
        return self.silver.spark
