"""Ingest the sales sheets of uploaded workbooks as the files arrive."""

from __future__ import annotations

from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.plans.bronze import warn_of_unreadable
from tallylake.sources import workbooks
from tallylake.sources.files import ScratchSpace
from tallylake.sources.schemas import SALES, SCHEMAS
from tallylake.sources.versioned import VersionedTable
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.job import StreamJob, with_batch_version

UNREADABLE_REPORT = "unreadable_uploads"
# Sentinel batch ID for files ingested by `sweep`; streaming batch IDs start at 0.
SWEEP_BATCH_ID = -1


class WorkbookLanding(StreamJob):
    """Ingests sales rows from each file in `inbox` into bronze once, and reports unreadable files.

    Rows are keyed by file path and sheet row, so re-ingesting a file creates no duplicates.
    """

    def __init__(self, warehouse: Warehouse, inbox: str):
        super().__init__(warehouse.bronze, "workbook_sales_rows")
        self._inbox = inbox
        self._reports = warehouse.reports
        lineage_schema = StructType.fromDDL(
            "filepath string, sheet_row int, version bigint"
        )
        self._rows = self._table(StructType([*lineage_schema, *SCHEMAS[SALES]]))
        self._damaged = self._table(
            "filepath string, version bigint, error string", "damaged"
        )
        self._swept = self._table("filepath string, version bigint", "swept")
        # `sweep` runs concurrently with the stream, and each table allows only one writer at a time.
        self._writing = RLock()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._writing, ScratchSpace(self.spark) as scratch:
            decoded_df = scratch.materialize(workbooks.decode(batch_df, SALES))
            _append_batch(
                self._rows,
                workbooks.declared_table(decoded_df, SALES, SCHEMAS[SALES]),
                batch_id,
            )
            _append_batch(
                self._damaged, workbooks.unreadable_files(decoded_df), batch_id
            )

    def sweep(self) -> None:
        """Ingest the files that the file stream skips, and report all corrupt or empty files.

        Paths are marked as processed only after their rows are stored, so failures are retried.
        """
        is_hidden = workbooks.is_unstreamed(self.spark, self._inbox)
        with ScratchSpace(self.spark) as scratch:
            uploads_df = workbooks.list_uploads(self.spark, self._inbox)
            skipped_df = uploads_df.filter(is_hidden | (F.col("size") == 0))
            skipped_df = scratch.materialize(
                skipped_df.join(self._swept.versions(), "filepath", "left_anti")
            )
            pending_df = skipped_df.filter("size > 0").select("filepath")
            empty_files_df = skipped_df.filter("size = 0").selectExpr(
                "filepath", "'the file is empty'"
            )
            with self._writing:
                if not pending_df.isEmpty():
                    self.apply(
                        workbooks.fetch_uploads(pending_df, self._inbox), SWEEP_BATCH_ID
                    )
                    _append_batch(self._swept, pending_df, SWEEP_BATCH_ID)
                corrupt_df = self._damaged.read().drop("version")
                report_df = self._reports.write(
                    UNREADABLE_REPORT, corrupt_df.union(empty_files_df)
                )
        warn_of_unreadable(report_df, self._reports.path(UNREADABLE_REPORT))

    def read(self) -> DataFrame:
        return self._rows.read().drop("version")

    def _table(self, schema: StructType | str, state: str = "") -> VersionedTable:
        return VersionedTable(self.layer, self.name, schema, F.lit(0), state)


def _append_batch(table: VersionedTable, df: DataFrame, batch_id: int) -> None:
    table.compact_if_due()
    table.append(with_batch_version(df, batch_id))
