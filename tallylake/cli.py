"""The command line: refresh a warehouse, keep it current, and run reports."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallylake import queries
from tallylake.plans import bronze, gold, lakehouse, silver
from tallylake.plans.direct import RawSales
from tallylake.plans.incremental import CustomerMart, MonthlyMart
from tallylake.rules import DEFAULT_RULES, BusinessRules
from tallylake.session import build_session
from tallylake.sources.files import materialize, scratch_folder
from tallylake.sources.schemas import FEED_SCHEMA, SALES, SCHEMAS, Tables
from tallylake.sources.tables import read_checked_tables, write_tables
from tallylake.sources.warehouse import Warehouse
from tallylake.sources.workbooks import stream_uploads
from tallylake.streaming.feed import FeedQuality, LineFlags, SalesUpserts
from tallylake.streaming.job import StreamJob, stream_parquet
from tallylake.streaming.sales import CustomerSegments, DailySales
from tallylake.streaming.uploads import WorkbookLanding

CLEANUP_INTERVAL_SECONDS = 60


class Run:
    """The options of one call, and what they stand for. Spark starts only when it is needed."""

    def __init__(self, options: Namespace):
        self.options = options

    def _required(self, name: str) -> str:
        if not getattr(self.options, name):
            raise SystemExit(f"this command needs --{name}")
        return getattr(self.options, name)

    @cached_property
    def spark(self) -> SparkSession:
        """The session."""
        return build_session(self.options.master)

    @cached_property
    def rules(self) -> BusinessRules:
        """The default rules, changed by `--rules` and `--as-of`."""
        rules = DEFAULT_RULES
        if self.options.rules:
            rules = rules.with_json(self.options.rules.read_text(encoding="utf-8"))
        return replace(rules, reporting_date=self.options.as_of or rules.reporting_date)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse that `--warehouse` names."""
        location = self._required("warehouse")
        options = self.options
        return Warehouse.at(
            self.spark, location, options.prefix, options.format, options.partition_by
        )

    @cached_property
    def tables(self) -> Tables:
        """The raw tables that `--tables` names, or else those landed in the warehouse."""
        if self._reads_bronze:
            return bronze.raw_tables(self.warehouse)
        folder = self._required("tables")
        return read_checked_tables(self.spark, folder)

    @property
    def _reads_bronze(self) -> bool:
        return bool(self.options.warehouse) and not self.options.tables

    def deliver(self, result: DataFrame) -> None:
        """Write the result to `--output`, which must not exist yet, or else show its first rows."""
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.rows, truncate=False)

    def refresh(self) -> None:
        """Build all layers, from a folder of workbooks or from the raw tables."""
        kind = "workbooks" if self.options.workbooks else "tables"
        source = lakehouse.Source(kind, self._required(kind))
        self.deliver(
            lakehouse.refresh(source, self.warehouse, self.rules, self.options.start_at)
        )

    def preview(self) -> None:
        """Show the columns, types, size and first rows of uploaded sheets, and land nothing."""
        shown = bronze.preview(self.spark, self.options.workbooks, self.options.sheet)
        self.deliver(
            shown.orderBy("filepath", "sheet_name", "preview_row", "column_position")
        )

    def restart(self) -> None:
        """Finish a refresh that stopped, from the layer where it stopped."""
        self.deliver(lakehouse.restart(self.warehouse))

    def insights(self) -> None:
        """Store the closing reports on a refreshed warehouse, and show the headline figures."""
        self.deliver(
            silver.write_insights(self.warehouse, self.rules)["business_insights"]
        )

    def sql(self) -> None:
        """Run a SQL query on the tables and views of a warehouse."""
        lakehouse.attach(self.warehouse)
        self.deliver(self.spark.sql(self.options.query))

    def reports(self) -> None:
        """List the reports."""
        for name, query in sorted(queries.by_name().items()):
            print(f"{name:32}{inspect.getdoc(query)}")

    def report(self) -> None:
        """Run one report on the raw tables."""
        query = queries.by_name()[self.options.name]
        if self._reads_bronze:
            folder = write_tables(self.tables, scratch_folder(self.spark))
        else:
            folder = self._required("tables")
        offered = {
            "rules": self.rules,
            "warehouse": self.options.warehouse and self.warehouse,
        }
        accepted = offered.keys() & inspect.signature(query).parameters.keys()
        self.deliver(
            query(self.spark, folder, **{name: offered[name] for name in accepted})
        )

    def load(self) -> None:
        """Store the clean lines and the two marts that later deliveries are merged into."""
        mart = MonthlyMart(self.warehouse, self.tables, self.rules)
        mart.sales.load(self.tables[SALES])
        CustomerMart(self.warehouse, self.tables, self.rules).rebuild()
        self.deliver(mart.rebuild())

    def merge(self) -> None:
        """Merge a delivery of new and corrected lines, and bring the warehouse up to date."""
        feed = self.spark.read.schema(FEED_SCHEMA).parquet(self.options.feed)
        if lakehouse.is_refreshed(self.warehouse) and not self.options.touched_only:
            self.deliver(lakehouse.merge(feed, self.warehouse)[gold.MONTHLY_MART])
        else:
            CustomerMart(self.warehouse, self.tables, self.rules).apply(feed)
            self.deliver(
                MonthlyMart(self.warehouse, self.tables, self.rules).apply(feed)
            )

    def stream(self) -> None:
        """Process the files that have arrived in a folder, once or continuously."""
        make_job, schema = STREAM_JOBS[self.options.job]
        job, inbox = make_job(self), self.options.inbox
        if schema:
            arrivals = stream_parquet(self.spark, inbox, schema)
        else:
            arrivals = stream_uploads(self.spark, inbox)
        if self.options.every:
            query = job.start(arrivals, processingTime=self.options.every)
            while not query.awaitTermination(CLEANUP_INTERVAL_SECONDS):
                job.sweep()
        else:
            job.catch_up(arrivals)
        self.deliver(job.read())


def _line_flags(run: Run) -> StreamJob:
    segments = materialize(RawSales(run.tables, run.rules).customers())
    return LineFlags(run.warehouse, segments, run.rules)


# Each streaming job with the schema of its Parquet files; workbooks have none.
STREAM_JOBS = {
    "workbook-sales": (
        lambda run: WorkbookLanding(run.warehouse, run.options.inbox),
        None,
    ),
    "sales-upsert": (lambda run: SalesUpserts(run.warehouse), FEED_SCHEMA),
    "line-flags": (_line_flags, FEED_SCHEMA),
    "feed-quality": (lambda run: FeedQuality(run.warehouse, run.tables), FEED_SCHEMA),
    "daily-sales": (lambda run: DailySales(run.warehouse), SCHEMAS[SALES]),
    "customer-segments": (
        lambda run: CustomerSegments(run.warehouse, run.tables, run.rules),
        SCHEMAS[SALES],
    ),
}


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--tables", help="folder of raw <name>.parquet tables, in place of bronze"
    )
    common.add_argument("--warehouse", help="folder that holds the layers")
    common.add_argument(
        "--prefix", default="", help="put before each layer's schema name"
    )
    common.add_argument(
        "--format", default="parquet", help="format of the layers' tables"
    )
    common.add_argument(
        "--partition-by",
        action="append",
        default=[],
        help="column to partition the facts by",
    )
    common.add_argument(
        "--rules", type=Path, help="JSON file with changes to the business rules"
    )
    common.add_argument(
        "--as-of", type=date.fromisoformat, help="reporting date, as YYYY-MM-DD"
    )
    common.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    common.add_argument(
        "--rows", type=int, default=30, help="rows to show without --output"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets one")
    parser = ArgumentParser(prog="tallylake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable[[Run], None]) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            parents=[common],
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        return added

    refresh = command(Run.refresh)
    refresh.add_argument(
        "--workbooks", help="upload folder to read instead of --tables"
    )
    refresh.add_argument(
        "--start-at", choices=lakehouse.LAYERS, default=lakehouse.LAYERS[0]
    )
    preview = command(Run.preview)
    preview.add_argument(
        "--workbooks", required=True, help="upload folder, or one workbook"
    )
    preview.add_argument("--sheet", help="name of the only sheet to show, in any case")
    command(Run.restart)
    command(Run.insights)
    command(Run.sql).add_argument("query")
    command(Run.reports)
    command(Run.report).add_argument(
        "name", choices=sorted(queries.by_name()), metavar="name"
    )
    command(Run.load)
    merge = command(Run.merge)
    merge.add_argument("--feed", required=True, help="Parquet file or folder")
    merge.add_argument(
        "--touched-only",
        action="store_true",
        help="update just the touched months and customers; the rest follows at the next refresh",
    )
    stream = command(Run.stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.action(Run(options))
