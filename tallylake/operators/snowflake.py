"""Denormalize sales lines by joining the six dimensions of the snowflake schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.cleaning import dedup_within_buckets, dedup_sales
from tallylake.operators.joins import (
    SALTED_KEY,
    Dimension,
    KeySource,
    DuplicateKeys,
    repartition_with_salt,
    flatten,
    is_large,
    is_small,
    join_into_buckets,
    measure_table_sizes,
    snowflake_join,
)
from tallylake.operators.lines import (
    AMOUNT_COLUMNS,
    LINE_KEY,
    with_amounts,
    with_silver_names,
)
from tallylake.sources.files import materialize, materialize_in_buckets
from tallylake.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DATES,
    PRODUCTS,
    REGIONS,
    SUBCATEGORIES,
    Tables,
)

CUSTOMER_COLUMNS = (
    "customer_key",
    "customer_name",
    "customer_gender",
    "customer_marital_status",
    "geography_key",
    "city",
    "region",
    "country",
)
PRODUCT_COLUMNS = (
    "product_key",
    "product_name",
    "product_color",
    "product_subcategory",
    "product_category",
)
CATALOGUE_PRICES = ("standard_cost", "product_list_price")
UNIFIED_COLUMNS = (
    "order_number",
    "order_date_key",
    "order_date",
    "order_year",
    "order_month",
    *CUSTOMER_COLUMNS,
    *PRODUCT_COLUMNS,
    "order_quantity",
    "list_price",
    "product_cost",
    *CATALOGUE_PRICES,
    *AMOUNT_COLUMNS,
)


def get_key_source(sales: DataFrame) -> KeySource:
    """Build the key source for lines derived from a materialized raw or unified sales table."""
    return KeySource(with_silver_names(sales).select(*LINE_KEY))


@dataclass(frozen=True)
class DeduplicatedLines:
    """One line per business key. Joins given `origin` can reuse the partitioning of `dealt`."""

    dealt: DataFrame
    origin: KeySource

    @classmethod
    def of(cls, sales: DataFrame, join_key: str | None) -> DeduplicatedLines:
        """Deduplicate raw `sales`; large inputs share one shuffle with the join on `join_key`."""
        lines = with_silver_names(sales)
        origin = KeySource(lines.select(*LINE_KEY), dealt_by=join_key)
        if join_key is None or not is_large(sales) or origin.has_crowd(*LINE_KEY):
            return cls(dedup_sales(sales), origin)
        return cls(
            dedup_within_buckets(
                repartition_with_salt(lines, join_key, origin).toDF(
                    *sales.columns, SALTED_KEY
                )
            ),
            origin,
        )

    @property
    def rows(self) -> DataFrame:
        """The deduplicated lines without the salted key column."""
        return self.dealt.drop(SALTED_KEY)

    def stored(self) -> DeduplicatedLines:
        """Materialize the lines to a scratch table, preserving any partitioning by salted key."""
        if SALTED_KEY not in self.dealt.columns:
            return DeduplicatedLines(materialize(self.dealt), self.origin)
        return DeduplicatedLines(
            materialize_in_buckets(self.dealt, self.origin.tasks, SALTED_KEY),
            self.origin,
        )


@dataclass(frozen=True)
class Snowflake:
    """The customer, product and date dimension branches, with silver-layer column names."""

    customers: tuple[Dimension, ...]
    products: tuple[Dimension, ...]
    calendar: Dimension
    _repeats: dict[str, DuplicateKeys] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def of(cls, dimensions: Tables) -> Snowflake:
        """Build the snowflake schema from the cleaned dimension tables."""
        customers = dimensions[CUSTOMERS].withColumnsRenamed(
            {
                "customerkey": "customer_key",
                "customername": "customer_name",
                "gender": "customer_gender",
                "maritalstatus": "customer_marital_status",
            }
        )
        regions = dimensions[REGIONS].withColumn("geography_key", F.col("geographykey"))
        products = dimensions[PRODUCTS].withColumnsRenamed(
            {
                "productkey": "product_key",
                "color": "product_color",
                "standardcost": "standard_cost",
                "listprice": "product_list_price",
            }
        )
        subcategories = dimensions[SUBCATEGORIES].withColumnRenamed(
            "productsubcategoryname", "product_subcategory"
        )
        categories = dimensions[CATEGORIES].withColumnRenamed(
            "productcategoryname", "product_category"
        )
        dates = dimensions[DATES].withColumnsRenamed(
            {
                "datekey": "order_date_key",
                "fulldatealternatekey": "order_date",
                "calendaryear": "order_year",
                "englishmonthname": "order_month",
            }
        )
        return cls(
            customers=(
                Dimension(customers, "customer_key"),
                Dimension(regions, "geographykey"),
            ),
            products=(
                Dimension(products, "product_key"),
                Dimension(subcategories, "productsubcategorykey"),
                Dimension(categories, "productcategorykey"),
            ),
            calendar=Dimension(dates, "order_date_key"),
        )

    @property
    def catalogue(self) -> Dimension:
        """The product dimension, without subcategories or categories."""
        return self.products[0]

    def customer_geography(self) -> DataFrame:
        """Join customers to their geography; `geography_key` is null for unmatched rows."""
        return flatten(self.customers).select(*CUSTOMER_COLUMNS)

    def product_hierarchy(self) -> DataFrame:
        """Join each catalogue row to its subcategory and category."""
        return flatten(self.products).select(*PRODUCT_COLUMNS, *CATALOGUE_PRICES)

    def unify(
        self,
        sales: DataFrame,
        origin: KeySource | None = None,
        customer_details: bool = True,
        product_details: bool = True,
        keep: Sequence[str] = (),
        findings: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Join deduplicated `sales` to dates, customers and products, and add the amount columns.

        Each combination of matches produces a row, so duplicate dimension keys fan out the lines.
        Omitting details returns the same rows with fewer columns and avoids the shuffle for a large
        dimension. Pass `origin` unless `sales` is itself a materialized table. `keep` lists extra
        columns of `sales` to retain. `findings` maps "customer_key" or "product_key" to an extra
        lookup table. If the corresponding dimension is large, the lookup is joined to it first so
        that the lines are shuffled only once for both.
        """
        origin, findings = origin or get_key_source(sales), dict(findings or {})
        self._measure(*findings.values())
        lookup_cols = [
            name
            for join_key, lookup in findings.items()
            for name in lookup.columns
            if name != join_key
        ]
        lines, branches, excluded_cols = with_silver_names(sales), [], set()
        for branch, detail_cols, include_details in (
            (self.customers, CUSTOMER_COLUMNS, customer_details),
            (self.products, PRODUCT_COLUMNS + CATALOGUE_PRICES, product_details),
        ):
            join_key = branch[0].key
            if not include_details:
                excluded_cols |= set(detail_cols) - set(LINE_KEY)
                lines = self._multiply(lines, branch, origin)
            elif join_key in findings and not is_small(branch):
                enriched_dimension = flatten(branch).join(
                    findings.pop(join_key), join_key, "full"
                )
                branches.append([Dimension(enriched_dimension, join_key)])
            else:
                branches.append(branch)
        branches += [
            [Dimension(lookup, join_key)] for join_key, lookup in findings.items()
        ]
        # Broadcast joins go last so their columns aren't shuffled; the last shuffle is by customer.
        branches.sort(
            key=lambda branch: (is_small(branch), branch[0].key == "customer_key")
        )
        if branches and not origin.has_dealt(lines, branches[0][0].key):
            lines = lines.drop(SALTED_KEY)
        lines = with_amounts(
            snowflake_join(lines, [*branches, [self.calendar]], origin)
        )
        output_cols = (name for name in UNIFIED_COLUMNS if name not in excluded_cols)
        return lines.select(*output_cols, *lookup_cols, *keep)

    @property
    def has_many_customers(self) -> bool:
        """Whether the customer branch is too large to broadcast and needs a shuffle join."""
        self._measure()
        return not is_small(self.customers)

    @property
    def first_shuffle_key(self) -> str | None:
        """The key of the first shuffle join with a large dimension, or None if there is none."""
        self._measure()
        large_branches = (
            branch for branch in (self.products, self.customers) if not is_small(branch)
        )
        return next((branch[0].key for branch in large_branches), None)

    def unify_into_buckets(self, sales: DataFrame, origin: KeySource) -> DataFrame:
        """Return the same rows as `unify`, shuffled last by customer for a bucketed write."""
        other_branches = self.products, [self.calendar]
        large_branches = [branch for branch in other_branches if not is_small(branch)]
        lines = snowflake_join(with_silver_names(sales), large_branches, origin)
        lines = join_into_buckets(
            lines, flatten(self.customers), "customer_key", origin
        )
        lines = snowflake_join(lines, filter(is_small, other_branches))
        return with_amounts(lines).select(*UNIFIED_COLUMNS)

    def before_products(self, sales: DataFrame, origin: KeySource) -> DataFrame:
        """Return the unified lines before the product join adds its attributes and fan-out."""
        self._measure()
        lines = self._multiply(with_silver_names(sales), self.customers, origin)
        return with_amounts(snowflake_join(lines, [[self.calendar]], origin))

    def _measure(self, *extra_tables: DataFrame) -> None:
        dimensions = (*self.customers, *self.products, self.calendar)
        measure_table_sizes(
            [*(dimension.rows for dimension in dimensions), *extra_tables]
        )

    def _multiply(
        self, lines: DataFrame, branch: Sequence[Dimension], origin: KeySource
    ) -> DataFrame:
        if is_small(branch):
            return snowflake_join(lines, [branch])
        return self._repeated_keys(branch).multiply(lines, origin)

    def _repeated_keys(self, branch: Sequence[Dimension]) -> DuplicateKeys:
        """Return the duplicate keys of `branch`, cached across passes and batches."""
        if branch[0].key not in self._repeats:
            self._repeats[branch[0].key] = DuplicateKeys(flatten(branch), branch[0])
        return self._repeats[branch[0].key]
