"""Test the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake import queries
from tallylake.operators import marts, views
from tallylake.plans.direct import Detail, RawSales
from tallylake.sources.files import materialize


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query(spark, odd_folder):
    return lambda name: queries.by_name()[name](spark, odd_folder)


@pytest.mark.parametrize(
    "name",
    [
        "category_performance",
        "product_classes",
        "trailing_sales",
        "products_bought_together",
    ],
)
def test_no_cross_joins_or_python_udfs(plan, query, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas", plan(query(name))
    )


@pytest.mark.parametrize(
    ("name", "limit"),
    [
        ("clean_sales_lines", 1),
        ("top_products_by_region", 5),
        ("product_recommendations", 5),
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan, query, name, limit):
    assert f"row_number(), {limit}, Partial" in plan(query(name))


def test_report_prunes_unused_columns(plan, query):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan(query("customer_segments")))
    )
    assert "fulldatealternatekey" in read_schemas
    assert not re.search("gender|customername|city|product_name|color", read_schemas)


def test_mart_filter_is_pushed_down_to_fact_scan(spark, plan, odd_folder):
    sales = RawSales.read(spark, odd_folder)
    enriched_df = materialize(sales.enriched(Detail.CUSTOMER | Detail.PRODUCT))
    plan_text = plan(
        marts.regional_performance_summary(enriched_df).where("country = 'Zell'")
    )
    assert re.search(r"PushedFilters: .*EqualTo\(country,Zell\)", plan_text)
    assert "customer_name" not in plan_text


def test_ranking_boundaries_are_not_copied_into_rows(plan, query):
    assert "_cuts" not in plan(query("revenue_pareto"))


def test_top_products_by_region_reuses_aggregation_exchange(plan, query):
    result_df = query("top_products_by_region")
    result_df.collect()
    assert re.search(
        r"ReusedExchange.*\nOutput.*country.*product_key.*sum", plan(result_df)
    )


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with auto broadcast joins and AQE disabled to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="module")
def stored_fact(at_scale, odd_folder):
    return materialize(RawSales.read(at_scale, odd_folder).enriched(Detail.ALL))


def steps(plan_text: str, operator_name: str) -> list[str]:
    """Return the detail section of each matching operator in a formatted plan."""
    return re.findall(
        rf"^\(\d+\) {operator_name}\b.*?\n\n", plan_text, re.MULTILINE | re.DOTALL
    )


def test_enriched_lines_are_shuffled_once_per_join_key(at_scale, plan, odd_folder):
    plan_text = plan(RawSales.read(at_scale, odd_folder).enriched(Detail.ALL))
    fact_exchanges = [
        exchange
        for exchange in steps(plan_text, "Exchange")
        if "order_number" in exchange
    ]
    partition_keys = [
        re.search(r"hashpartitioning\((\w+)", exchange)[1]
        for exchange in fact_exchanges
    ]
    assert partition_keys == ["product_key", "customer_key", "order_date_key"]


def test_breakdown_view_scans_labels_once_and_avoids_sort_merge_join(
    at_scale, plan, stored_fact
):
    stored_fact.createOrReplaceTempView("stored_fact")
    sql = views.CUSTOMER_PRODUCT_BREAKDOWN.sql(
        at_scale, fact_sales_enriched="stored_fact"
    )
    plan_text = plan(at_scale.sql(sql))
    assert ["customer_name" in scan for scan in steps(plan_text, "Scan")] == [
        True,
        False,
    ]
    assert "SortMergeJoin" not in plan_text


def test_breakdown_view_spreads_skewed_customer_across_partitions(stored_fact):
    lines_df = stored_fact.limit(1).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(30_000)))
    )
    lines_df = lines_df.withColumns(
        {"customer_key": F.expr("id % 2 * id"), "product_key": F.col("id")}
    )
    breakdown_df = views.CUSTOMER_PRODUCT_BREAKDOWN.over(fact_sales_enriched=lines_df)
    assignments = breakdown_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        assignments[assignments.customer_key == 0].task.value_counts().max()
        < 15_000 / 4
    )


def test_aggregating_view_prunes_unused_ranking(at_scale, plan, stored_fact):
    stored_fact.createOrReplaceTempView("stored_fact")
    sql = views.CUSTOMER_PRODUCT_BREAKDOWN.sql(
        at_scale, fact_sales_enriched="stored_fact"
    )
    plan_text = plan(at_scale.sql(sql).agg(F.count("*"), F.sum("total_revenue")))
    assert len(steps(plan_text, "Scan")) == 1 and "Join" not in plan_text
