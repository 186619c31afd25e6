"""Streaming jobs for raw sales lines, where a late duplicate can supersede a counted line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import AMOUNT_TYPE, sum_or_zero
from tallylake.operators.cleaning import clean_dimensions, colocate_duplicates
from tallylake.operators.customers import with_recency, with_segment
from tallylake.operators.joins import join_null_safe, split_by_bloom_filter
from tallylake.operators.quality import require_unique_dimensions
from tallylake.operators.snowflake import Snowflake
from tallylake.plans.incremental import order_day, versioned_lines
from tallylake.rules import DEFAULT_RULES, BusinessRules
from tallylake.sources.files import ScratchSpace
from tallylake.sources.schemas import SALES_AMOUNTS, SALES_KEY, Tables
from tallylake.sources.versioned import VersionedTable
from tallylake.sources.warehouse import Layer, Warehouse
from tallylake.streaming.job import StreamJob, with_batch_version

CUSTOMER_SLOTS = 1600


class LineLedger:
    """Tracks one line per business key, adding a version when a higher-ranked duplicate arrives."""

    def __init__(self, layer: Layer, name: str):
        schema = versioned_lines("bigint", *SALES_AMOUNTS)
        self.lines = VersionedTable(layer, name, schema, order_day(), state="ledger")

    def record(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Record a batch and return its changelog: `sign` is 1 for new lines, -1 for superseded."""
        self.lines.compact_if_due(before=batch_id)
        prior_df = self.lines.versions(self.lines.slots_of(batch_df)).filter(
            F.col("version") < batch_id
        )
        candidates_df, _ = split_by_bloom_filter(prior_df, batch_df.select(*SALES_KEY))
        # Deduplication keeps the row with the lowest sort key (amounts ascending, nulls last).
        sort_key = F.struct(
            *(
                field
                for name in SALES_AMOUNTS
                for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
            )
        )
        combined_df, keys = colocate_duplicates(
            _union_new_and_old(batch_df, candidates_df),
            _union_new_and_old(batch_df, prior_df),
        )
        new = F.when(F.col("is_new"), sort_key)
        old = F.when(~F.col("is_new"), sort_key)
        changelog_df = scratch.materialize(
            combined_df.groupBy(*keys)
            .agg(F.min(new).alias("new"), F.min(old).alias("old"))
            .filter("old IS NULL OR new < old")
            .selectExpr("*", "stack(2, 1, new, -1, old) AS (sign, amounts)")
            .filter("amounts IS NOT NULL")
            .select(*SALES_KEY, *(f"amounts.{name}" for name in SALES_AMOUNTS), "sign")
        )
        self.lines.sized_by(changelog_df).append(
            with_batch_version(changelog_df.filter("sign = 1"), batch_id)
        )
        return changelog_df


def _union_new_and_old(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    columns = *SALES_KEY, *SALES_AMOUNTS
    return new_df.selectExpr(*columns, "true AS is_new").union(
        old_df.selectExpr(*columns, "false")
    )


class DailySales(StreamJob):
    """Maintains daily totals. Distinct counts aren't additive, so changed dates are recomputed."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.gold, "daily_sales")
        self.ledger = LineLedger(self.layer, self.name)
        schema = f"""
            orderdatekey bigint, version bigint, line_count bigint, quantity_sold bigint,
            daily_revenue {AMOUNT_TYPE}, number_of_orders bigint, number_of_customers bigint
        """
        self.days = VersionedTable(self.layer, self.name, schema, F.lit(0))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.compact_if_due(before=batch_id)
        with ScratchSpace(self.spark) as scratch:
            changed_slots = self.ledger.lines.slots_of(
                self.ledger.record(batch_df, batch_id, scratch)
            )
        totals_df = (
            self.ledger.lines.read(changed_slots)
            .groupBy("orderdatekey")
            .agg(
                F.count("*").alias("line_count"),
                sum_or_zero("orderquantity").alias("quantity_sold"),
                sum_or_zero("orderquantity * list_price").alias("daily_revenue"),
                F.count_distinct("ordernumber").alias("number_of_orders"),
                F.count_distinct("customerkey").alias("number_of_customers"),
            )
        )
        self.days.append(with_batch_version(totals_df, batch_id))

    def read(self) -> DataFrame:
        return self.days.read().drop("version")


class CustomerSegments(StreamJob):
    """Updates each customer's lifetime value, RFM score and segment from the ledger's changelog.

    Deltas apply to the customer's version from before the batch, so replays never double-count.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        dimensions: Tables,
        rules: BusinessRules = DEFAULT_RULES,
    ):
        super().__init__(warehouse.gold, "customer_segments")
        require_unique_dimensions(dimensions, rules)
        self.snowflake = Snowflake.of(clean_dimensions(dimensions))
        self.rules = rules
        self.ledger = LineLedger(self.layer, self.name)
        schema = f"""
            customer_key bigint, version bigint, total_orders bigint, lifetime_value {AMOUNT_TYPE},
            last_purchase_date date, rfm_score int, customer_segment string, priced_lines bigint
        """
        slot = F.pmod(F.hash("customer_key"), F.lit(CUSTOMER_SLOTS))
        self.customers = VersionedTable(self.layer, self.name, schema, slot)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.compact_if_due(before=batch_id)
        with ScratchSpace(self.spark) as scratch:
            changelog_df = self.ledger.record(batch_df, batch_id, scratch)
            deltas_df = scratch.materialize(self._changes(changelog_df))
            prior_df = self.customers.find(deltas_df, before=batch_id)
            totals_df = join_null_safe(
                deltas_df, prior_df, ["customer_key"], "left"
            ).selectExpr(
                "customer_key",
                "ifnull(total_orders, 0) + change.orders AS total_orders",
                "ifnull(lifetime_value, 0) + ifnull(change.value, 0) AS value",
                "ifnull(priced_lines, 0) + change.priced_lines AS priced_lines",
                "greatest(last_purchase_date, change.last_date) AS last_purchase_date",
            )
            lifetime_value = F.expr("if(priced_lines > 0, value, NULL)")
            totals_df = totals_df.withColumn("lifetime_value", lifetime_value)
            scored_df = with_segment(
                with_recency(totals_df, self.rules.reporting_date), self.rules
            )
            self.customers.sized_by(deltas_df).append(
                with_batch_version(scored_df, batch_id)
            )

    def _changes(self, changelog_df: DataFrame) -> DataFrame:
        """Compute per-customer deltas. Dates are in the business key, so none is ever retracted."""
        lines_df = self.snowflake.unify(
            changelog_df, customer_details=False, product_details=False, keep=["sign"]
        )
        delta = F.struct(
            F.expr("sum(if(order_number IS NULL, 0, sign)) AS orders"),
            F.expr("sum(sign * total_sales) AS value"),
            F.expr("sum(if(total_sales IS NULL, 0, sign)) AS priced_lines"),
            F.expr("max(order_date) AS last_date"),
        )
        return lines_df.groupBy("customer_key").agg(delta.alias("change"))

    def read(self) -> DataFrame:
        return self.customers.read().drop("version", "priced_lines")
