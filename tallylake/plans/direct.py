"""Build unified and enriched lines directly from raw tables, without writing warehouse layers.

The rows always match those of the silver layer. Each report declares the details it needs, and the
joins and passes for all other details are skipped.
"""

from __future__ import annotations

from enum import Flag, auto
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.cleaning import clean_dimensions, dedup_sales
from tallylake.operators.customers import segment_customers
from tallylake.operators.enrichment import build_enrichment_lookups, with_line_rules
from tallylake.operators.joins import (
    KeySource,
    DuplicateKeys,
    is_broadcastable,
    is_large,
    join_null_safe,
    join_lookup,
    measure_table_sizes,
    snowflake_join,
    repartition_if_large,
)
from tallylake.operators.lines import with_margins
from tallylake.operators.marts import PRODUCT_GRAIN, product_performance_summary
from tallylake.operators.products import (
    LISTING,
    METRICS,
    classify_products,
    product_metrics,
    reaggregate,
)
from tallylake.operators.quality import require_unique_dimensions, table_preview
from tallylake.operators.snowflake import DeduplicatedLines, Snowflake, get_key_source
from tallylake.operators.views import (
    CUSTOMER_LABELS,
    PRODUCT_LABELS,
    UNLABELLED_BREAKDOWN,
)
from tallylake.rules import DEFAULT_RULES, BusinessRules
from tallylake.session import run_concurrently
from tallylake.sources.files import materialize
from tallylake.sources.schemas import SALES, SALES_KEY, Tables
from tallylake.sources.tables import read_tables


class Detail(Flag):
    """Optional column groups that a report needs beyond a line's keys, dates and amounts."""

    NONE = 0
    CUSTOMER = auto()
    PRODUCT = auto()
    SEGMENT = auto()
    CLASS = auto()
    ALL = CUSTOMER | PRODUCT | SEGMENT | CLASS


class RawSales:
    """The seven raw tables and the datasets derived from them without a warehouse."""

    def __init__(
        self,
        tables: Tables,
        rules: BusinessRules = DEFAULT_RULES,
        deduplicated: bool = False,
    ):
        require_unique_dimensions(tables, rules)
        self.rules = rules
        self.raw = tables[SALES]
        self.origin = get_key_source(self.raw)
        self.snowflake = Snowflake.of(clean_dimensions(tables))
        self._is_stored = deduplicated
        self._dealt: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, source_dir: str, rules: BusinessRules = DEFAULT_RULES
    ) -> RawSales:
        """Read the raw tables from `source_dir`."""
        return cls(read_tables(spark, source_dir), rules)

    @cached_property
    def kept(self) -> DataFrame:
        """The sales lines, deduplicated by business key."""
        return self.raw if self._is_stored else dedup_sales(self.raw.drop("gender"))

    def for_several_passes(self) -> RawSales:
        """Materialize the narrow, deduplicated lines so that later passes don't repeat the shuffle.

        If the customer dimension is too large to broadcast, its join can reuse their partitioning.
        """
        if not self._is_stored:
            join_key = "customer_key" if self.snowflake.has_many_customers else None
            deduped = DeduplicatedLines.of(self.raw.drop("gender"), join_key).stored()
            self.kept, self._dealt, self.origin = (
                deduped.rows,
                deduped.dealt,
                deduped.origin,
            )
            self._is_stored = True
        return self

    def unified(self, detail: Detail = Detail.NONE, **lookups: DataFrame) -> DataFrame:
        """Join the deduplicated lines to their dimensions and to `lookups`, named by join key."""
        return self.snowflake.unify(
            self.kept if self._dealt is None else self._dealt,
            origin=self.origin,
            customer_details=Detail.CUSTOMER in detail,
            product_details=Detail.PRODUCT in detail,
            findings=lookups,
        )

    def preview(self, num_rows: int = 10) -> DataFrame:
        """Return a sample of unified lines, deduplicating only a small subset of business keys."""
        sample_keys = materialize(
            self.raw.select(*SALES_KEY).limit(100 * num_rows).distinct()
        )
        if sample_keys.count() < num_rows:
            return table_preview(self.unified(Detail.ALL), num_rows)
        deduped = dedup_sales(
            join_null_safe(self.raw, F.broadcast(sample_keys), SALES_KEY, "left_semi")
        )
        return table_preview(
            self.snowflake.unify(deduped, get_key_source(sample_keys)), num_rows
        )

    def customers(self) -> DataFrame:
        """Compute each customer's metrics, scores and segment."""
        return segment_customers(self.unified(), self.rules)

    def products(self) -> DataFrame:
        """Compute each product listing's metrics, rank, class and status."""
        lines = self.snowflake.before_products(self.kept, self.origin)
        listings = self._with_catalogue(product_metrics(lines, per=["product_key"]))
        return classify_products(reaggregate(listings, LISTING, METRICS), self.rules)

    def product_mart(self) -> DataFrame:
        """Build the product mart in one pass, aggregating before joining catalogue and classes."""
        lines = with_margins(self.snowflake.before_products(self.kept, self.origin))
        metrics_by_key = product_performance_summary(lines, per=["product_key"])
        listings = materialize(self._with_catalogue(metrics_by_key))
        metrics = listings.withColumnRenamed(
            "avg_profit_margin", "avg_profit_margin_pct"
        )
        classified = classify_products(
            reaggregate(metrics, LISTING, METRICS), self.rules
        )
        classes = materialize(build_enrichment_lookups(None, classified)["product_key"])
        return reaggregate(
            join_lookup(listings, classes, "product_key"),
            PRODUCT_GRAIN,
            metrics_by_key.columns[1:],
        )

    def breakdown(self) -> DataFrame:
        """Build the customer-product breakdown, joining dimension labels only after aggregation."""

        def aggregate_labels(
            df: DataFrame, key: str, label_cols: tuple[str, ...]
        ) -> DataFrame:
            return materialize(
                df.groupBy(key).agg(*(F.max(name).alias(name) for name in label_cols))
            )

        lines, geography = (
            self.for_several_passes().enriched(),
            self.snowflake.customer_geography(),
        )
        pair_keys = "customer_key", "product_key"
        # One shuffle on the pair keys serves both stages of the distinct order count.
        if is_large(self.raw) and not self.origin.has_crowd(*pair_keys):
            measure_cols = (
                "order_number",
                "order_quantity",
                "total_sales",
                "gross_profit",
            )
            lines = repartition_if_large(
                lines.select(*pair_keys, *measure_cols), pair_keys, self.raw
            )
        customer_profiles = self.customers().join(
            geography.hint("merge"), "customer_key", "left"
        )
        catalogue = self.snowflake.product_hierarchy()
        jobs = {
            "pairs": lambda: UNLABELLED_BREAKDOWN.over(fact_sales_enriched=lines),
            "customers": lambda: aggregate_labels(
                customer_profiles, "customer_key", CUSTOMER_LABELS
            ),
            "products": lambda: aggregate_labels(
                catalogue, "product_key", PRODUCT_LABELS
            ),
        }
        pairs, customers, products = run_concurrently(
            self.raw.sparkSession, jobs
        ).values()
        measure_table_sizes([customers, products])
        origin = KeySource(self.origin.identifiers.select(*pair_keys))
        labelled = pairs
        # Join broadcastable lookups last so that their columns aren't shuffled.
        for lookup in sorted([customers, products], key=is_broadcastable):
            labelled = join_lookup(labelled, lookup, lookup.columns[0], origin)
        return labelled.select(
            *customers.columns, *products.columns, *pairs.columns[2:]
        )

    def enriched(self, detail: Detail = Detail.NONE) -> DataFrame:
        """Add line rule and calendar columns to unified lines, and optionally segment and class."""
        jobs = {
            Detail.SEGMENT: lambda: materialize(self.customers()),
            Detail.CLASS: lambda: materialize(self.products()),
        }
        required_jobs = {flag: job for flag, job in jobs.items() if flag in detail}
        if required_jobs:
            self.for_several_passes()
        results = run_concurrently(self.raw.sparkSession, required_jobs)
        lines = self.unified(
            detail,
            **build_enrichment_lookups(
                results.get(Detail.SEGMENT), results.get(Detail.CLASS)
            ),
        )
        if Detail.CLASS not in detail:
            lines = self._once_per_listing(lines)
        return with_line_rules(lines, self.rules)

    def _with_catalogue(self, metrics_by_key: DataFrame) -> DataFrame:
        """Join the product hierarchy to metrics that have one row per product key.

        Unique keys cannot be skewed, so the catalogue's keys are enough for hot key detection.
        """
        origin = KeySource(self.snowflake.catalogue.rows.select("product_key"))
        return snowflake_join(metrics_by_key, [self.snowflake.products], origin)

    def _once_per_listing(self, lines: DataFrame) -> DataFrame:
        """Reproduce the fan-out of the product class join using only the catalogue."""
        listings = self.snowflake.product_hierarchy().select(*LISTING).distinct()
        return DuplicateKeys(listings, self.snowflake.catalogue).multiply(
            lines, self.origin
        )
