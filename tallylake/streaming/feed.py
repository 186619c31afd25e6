"""Streaming jobs for the sales feed, whose messages can be duplicated or arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import AMOUNT_TYPE
from tallylake.functions.dates import to_utc_date
from tallylake.operators.feed import FAULTS, classify_messages, with_faults
from tallylake.plans.incremental import CLEAN_SALES, CleanSalesTable
from tallylake.rules import DEFAULT_RULES, BusinessRules
from tallylake.sources.schemas import Tables
from tallylake.sources.versioned import VersionedTable
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.job import StreamJob, with_batch_version


def _sent_date() -> Column:
    """Derive a slot from the sent date. Duplicates are identical, so even late ones share it."""
    return F.coalesce(
        F.pmod(F.unix_date(to_utc_date("sentat")), F.lit(1_000_000)), F.lit(-1)
    )


class SalesUpserts(StreamJob):
    """Upserts each batch into the clean sales table. Older messages never overwrite newer ones."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.silver, CLEAN_SALES)
        self.sales = CleanSalesTable(warehouse)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sales.merge(batch_df)

    def read(self) -> DataFrame:
        return self.sales.read().drop("change_type")


class LineFlags(StreamJob):
    """Classifies each message once and flags high-value transactions, using static `segments`."""

    def __init__(
        self,
        warehouse: Warehouse,
        segments: DataFrame,
        rules: BusinessRules = DEFAULT_RULES,
    ):
        super().__init__(warehouse.silver, "flagged_messages")
        self.segments = segments
        self.rules = rules
        schema = f"""
            messageid bigint, version bigint, sentat timestamp, ordernumber string,
            customerkey bigint, productkey bigint, total_sales {AMOUNT_TYPE}, gross_profit {AMOUNT_TYPE},
            order_value_category string, profitability_status string, customer_segment string,
            high_value_transaction boolean
        """
        self.flagged = VersionedTable(self.layer, self.name, schema, _sent_date())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.flagged.compact_if_due(before=batch_id)
        new_df = batch_df.distinct().join(
            self.flagged.find(batch_df), "messageid", "left_anti"
        )
        flagged_df = classify_messages(new_df, self.segments, batch_df, self.rules)
        self.flagged.append(with_batch_version(flagged_df, batch_id))

    def read(self) -> DataFrame:
        return self.flagged.read().drop("version")


class FeedQuality(StreamJob):
    """Counts deliveries, distinct messages and data quality failures per sent date."""

    def __init__(self, warehouse: Warehouse, dimensions: Tables):
        super().__init__(warehouse.reports, "feed_quality")
        self.dimensions = dimensions
        flags_ddl = ", ".join(f"{fault} boolean" for fault in FAULTS)
        counts_ddl = ", ".join(f"{fault}_messages bigint" for fault in FAULTS)
        message_ddl = (
            "messageid bigint, batch_id bigint, version bigint, sentat timestamp"
        )
        daily_ddl = "sent_date date, version bigint, deliveries bigint, messages bigint"
        checked_ddl = f"{message_ddl}, deliveries bigint, {flags_ddl}"
        self.checked = VersionedTable(
            self.layer, self.name, checked_ddl, _sent_date(), "messages"
        )
        self.days = VersionedTable(
            self.layer, self.name, f"{daily_ddl}, {counts_ddl}", F.lit(0)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        for table in self.checked, self.days:
            table.compact_if_due(before=batch_id)
        counts_df = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("deliveries")
        )
        checked_df = with_batch_version(
            with_faults(counts_df, self.dimensions, batch_df), batch_id
        )
        self.checked.append(checked_df.withColumn("batch_id", F.col("version")))
        total_deliveries = F.sum("deliveries").alias("deliveries")
        daily_df = (
            self.checked.read(self.checked.slots_of(batch_df))
            .groupBy(to_utc_date("sentat").alias("sent_date"), "messageid", *FAULTS)
            .agg(total_deliveries)
            .groupBy("sent_date")
            .agg(
                total_deliveries,
                F.count("*").alias("messages"),
                *(F.count_if(fault).alias(f"{fault}_messages") for fault in FAULTS),
            )
        )
        self.days.append(with_batch_version(daily_df, batch_id))

    def read(self) -> DataFrame:
        return self.days.read().drop("version")
