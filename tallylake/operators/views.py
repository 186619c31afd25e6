"""The five dashboard views.

Each view is defined once, as Spark SQL over named inputs. Given table names it becomes a catalog
view; given DataFrames it is evaluated directly. Customers and products have unbounded cardinality
and are ranked in slices. Days and cities have low cardinality, so an unpartitioned window over
their aggregated rows is enough.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.arithmetic import growth_sql, percent_sql, ratio_sql
from tallylake.operators.marts import CUSTOMER_GRAIN, PLACE, PRODUCT_GRAIN
from tallylake.operators.ranking import Ranking, render_ranking_sql
from tallylake.rules import UNKNOWN
from tallylake.sources.files import materialize

DAYS_PER_MONTH = 30


@dataclass(frozen=True)
class View:
    """A named SQL template with `{table_name}` placeholders for its inputs.

    `shared` holds subqueries that the template reads several times, using the same placeholders.
    """

    name: str
    template: str
    shared: Mapping[str, str] = field(default_factory=dict)

    def sql(self, spark: SparkSession, **identifiers: str) -> str:
        """Render SQL over catalog tables; shared subqueries become CTEs whose shuffle is reused."""
        ctes = ", ".join(
            f"{name} AS ({subquery})" for name, subquery in self.shared.items()
        )
        query = f"WITH {ctes} ({self.template})" if ctes else self.template
        return render_ranking_sql(query, spark).format(
            **identifiers, **{name: name for name in self.shared}
        )

    def over(self, **tables: DataFrame) -> DataFrame:
        """Evaluate the query over DataFrames, materializing the shared subqueries first."""
        spark = next(iter(tables.values())).sparkSession
        shared_tables = {
            name: materialize(spark.sql(sql, **tables))
            for name, sql in self.shared.items()
        }
        return spark.sql(
            render_ranking_sql(self.template, spark), **tables, **shared_tables
        )


def _max_labels_sql(label_cols: tuple[str, ...]) -> str:
    return ", ".join(f"max({label}) AS {label}" for label in label_cols)


def _max_labels_per_key_sql(key: str, label_cols: tuple[str, ...]) -> str:
    """Build SQL that selects the maximum of each label column per key.

    Spark uses a sort aggregate for `max` on strings, so the lines are first reduced to distinct
    labels with a hash aggregate. HAVING stops the optimizer from dropping that step as redundant.
    """
    return f"""
        SELECT {key}, {_max_labels_sql(label_cols)}
        FROM (
            SELECT {key}, {", ".join(label_cols)} FROM {{fact_sales_enriched}}
            GROUP BY ALL HAVING count(*) > 0)
        GROUP BY {key}
    """


_PRODUCTS_BY_REVENUE = Ranking(
    "total_revenue", PRODUCT_GRAIN, "product_rank_by_revenue", total="all_revenue"
)

PRODUCT_PERFORMANCE = View(
    "vw_product_performance",
    f"""
    SELECT {", ".join(PRODUCT_GRAIN)},
           ifnull(total_revenue, 0) AS total_revenue,
           ifnull(total_profit, 0) AS total_profit,
           ifnull(avg_profit_margin, 0) AS avg_profit_margin_pct,
           ifnull(units_sold, 0) AS total_quantity_sold,
           number_of_orders,
           unique_customers,
           ifnull(avg_selling_price, 0) AS avg_selling_price,
           {ratio_sql("mart.total_revenue", "number_of_orders")} AS avg_order_value,
           {percent_sql("mart.total_revenue", "all_revenue")} AS revenue_contribution_pct,
           product_rank_by_revenue,
           last_sale_date
    FROM ({_PRODUCTS_BY_REVENUE.sql("{product_performance_summary}")}) mart
    """,
)

_CUSTOMERS_BY_REVENUE = Ranking(
    "lifetime_revenue", CUSTOMER_GRAIN, "customer_rank_by_revenue", total="all_revenue"
)

CUSTOMER_LOCATION = View(
    "customer_location", _max_labels_per_key_sql("customer_key", PLACE)
)

CUSTOMER_BEHAVIOR = View(
    "vw_customer_behavior",
    f"""
    SELECT {", ".join(CUSTOMER_GRAIN)}, customer_segment, country, region, city,
           total_orders,
           ifnull(lifetime_revenue, 0) AS total_revenue,
           ifnull(lifetime_profit, 0) AS total_profit,
           ifnull(avg_order_value, 0) AS avg_order_value,
           ifnull(avg_profit_margin, 0) AS avg_profit_margin_pct,
           ifnull(total_items_purchased, 0) AS total_quantity_purchased,
           product_categories_purchased, high_value_orders, first_purchase_date, last_purchase_date,
           ifnull(customer_tenure_days, 0) AS customer_tenure_days,
           total_orders > 1 AS is_repeat_customer,
           {ratio_sql("total_orders", "mart.customer_tenure_days", DAYS_PER_MONTH)}
               AS purchase_frequency_per_month,
           {percent_sql("lifetime_revenue", "all_revenue")} AS customer_revenue_contribution_pct,
           customer_rank_by_revenue
    FROM ({_CUSTOMERS_BY_REVENUE.sql("{customer_summary}")}) mart
    LEFT JOIN ({CUSTOMER_LOCATION.template}) places USING (customer_key)
    """,
)

# Aggregates shared by the remaining views. Here `orders` counts distinct order numbers.
_TOTALS = """
    ifnull(sum(total_sales), 0) AS revenue,
    ifnull(sum(gross_profit), 0) AS profit,
    ifnull(sum(order_quantity), 0) AS units,
    count(DISTINCT order_number) AS orders
"""

_DAY_LABELS = (
    "day_of_week",
    "is_weekend",
    "order_month",
    "month_num",
    "quarter",
    "order_year",
    "season",
)

# A single pass pre-aggregates each day's lines by order, by customer and by label set.
# `max` on strings runs only after these are counted, which avoids sorting the lines.
DAILY_ANALYTICS = View(
    "vw_daily_analytics",
    f"""
    WITH parts AS (
        SELECT order_date, order_number, customer_key, {", ".join(_DAY_LABELS)},
               grouping(season) = 0 AS has_totals, sum(total_sales) AS revenue,
               sum(gross_profit) AS profit, sum(order_quantity) AS units
        FROM {{fact_sales_enriched}}
        GROUP BY order_date,
                 GROUPING SETS ((order_number), (customer_key), ({", ".join(_DAY_LABELS)}))),
    counted AS (
        SELECT order_date, {", ".join(_DAY_LABELS)},
               sum(revenue) FILTER (WHERE has_totals) AS revenue,
               sum(profit) FILTER (WHERE has_totals) AS profit,
               sum(units) FILTER (WHERE has_totals) AS units,
               count(order_number) AS orders, count(customer_key) AS customers
        FROM parts
        GROUP BY ALL),
    days AS (
        SELECT order_date AS day, {_max_labels_sql(_DAY_LABELS)},
               ifnull(sum(revenue), 0) AS revenue, ifnull(sum(profit), 0) AS profit,
               ifnull(sum(units), 0) AS units, sum(orders) AS orders, sum(customers) AS customers
        FROM counted
        GROUP BY order_date)
    SELECT day AS order_date, date_format(day, 'EEEE') AS day_name, {", ".join(_DAY_LABELS)},
           revenue AS daily_revenue,
           profit AS daily_profit,
           {percent_sql("profit", "revenue")} AS profit_margin_pct,
           orders AS number_of_orders,
           customers AS number_of_customers,
           units AS quantity_sold,
           {ratio_sql("revenue", "orders")} AS avg_order_value,
           {ratio_sql("units", "orders")} AS avg_items_per_order,
           day_before AS previous_day_revenue,
           {growth_sql("revenue", "day_before")} AS revenue_growth_pct
    FROM (SELECT *, lag(revenue) OVER (ORDER BY day) AS day_before FROM days)
    ORDER BY order_date
    """,
)

REGION_ANALYTICS = View(
    "vw_region_analytics",
    f"""
    WITH cities AS (
        SELECT country, region, city, {_TOTALS}, count(DISTINCT customer_key) AS customers
        FROM {{fact_sales_enriched}}
        GROUP BY country, region, city),
    ranked AS (
        SELECT *, sum(revenue) OVER () AS all_revenue,
               row_number() OVER (ORDER BY revenue DESC, country, region, city) AS place
        FROM cities)
    SELECT ifnull(country, '{UNKNOWN}') AS country,
           ifnull(region, '{UNKNOWN}') AS region,
           ifnull(city, '{UNKNOWN}') AS city,
           revenue AS total_revenue,
           profit AS total_profit,
           {percent_sql("profit", "revenue")} AS profit_margin_pct,
           orders AS total_orders,
           customers AS total_customers,
           units AS quantity_sold,
           {ratio_sql("revenue", "orders")} AS avg_order_value,
           {ratio_sql("revenue", "customers")} AS revenue_per_customer,
           {percent_sql("revenue", "all_revenue")} AS revenue_contribution_pct,
           bigint(place) AS regional_rank_by_revenue
    FROM ranked
    """,
)

CUSTOMER_LABELS = ("customer_name", "customer_segment", "region", "country")
PRODUCT_LABELS = ("product_name", "product_category", "product_subcategory")
_PRODUCT_RANK_FOR_CUSTOMER = Ranking(
    "revenue",
    ["product_key"],
    "product_rank_for_customer",
    ["customer_key"],
    total="of_customer",
)
_CUSTOMER_RANK_FOR_PRODUCT = Ranking(
    "revenue",
    ["customer_key"],
    "customer_rank_for_product",
    ["product_key"],
    total="of_product",
)


def _build_breakdown_view(
    name: str, customer_labels: tuple[str, ...], product_labels: tuple[str, ...]
) -> View:
    """Build a customer-product view, aggregating the labels per pair to avoid dimension joins."""
    aggregates_sql = ", ".join(
        filter(None, [_max_labels_sql(customer_labels + product_labels), _TOTALS])
    )
    pairs_sql = f"""
        SELECT customer_key, product_key, {aggregates_sql}
        FROM {{fact_sales_enriched}}
        GROUP BY customer_key, product_key
    """
    query = f"""
        WITH ranked_one_way AS ({_PRODUCT_RANK_FOR_CUSTOMER.sql("{pairs}")}),
        ranked_both_ways AS ({_CUSTOMER_RANK_FOR_PRODUCT.sql("ranked_one_way", keys_source="{pairs}")})
        SELECT {", ".join(["customer_key", *customer_labels, "product_key", *product_labels])},
               revenue AS total_revenue,
               units AS total_quantity_purchased,
               profit AS total_profit,
               orders AS number_of_orders,
               {ratio_sql("revenue", "orders")} AS avg_order_value,
               {ratio_sql("units", "orders")} AS avg_quantity_per_order,
               {percent_sql("revenue", "of_customer")} AS customer_product_revenue_contribution_pct,
               {percent_sql("revenue", "of_product")} AS product_revenue_contribution_pct,
               product_rank_for_customer,
               customer_rank_for_product
        FROM ranked_both_ways
    """
    return View(name, query, shared={"pairs": pairs_sql})


CUSTOMER_PRODUCT_BREAKDOWN = _build_breakdown_view(
    "vw_customer_product_breakdown", CUSTOMER_LABELS, PRODUCT_LABELS
)
UNLABELLED_BREAKDOWN = _build_breakdown_view("unlabelled_breakdown", (), ())

DASHBOARD_VIEWS = (
    PRODUCT_PERFORMANCE,
    CUSTOMER_BEHAVIOR,
    DAILY_ANALYTICS,
    REGION_ANALYTICS,
    CUSTOMER_PRODUCT_BREAKDOWN,
)
