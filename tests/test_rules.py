"""Test the business rules at, just below and just above their thresholds."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import product

import pytest

from tallylake.operators import cleaning, customers, lines, products, quality
from tallylake.rules import DEFAULT_RULES
from tallylake.sources.schemas import CATEGORIES, PRODUCTS, SALES, SCHEMAS
from tests.samples import make_df, make_line, money, collect_tuples


def make_profitability_df(spark, sales_rows):
    renamed_df = lines.with_silver_names(make_df(spark, SCHEMAS[SALES], sales_rows))
    return lines.with_profitability(lines.with_amounts(renamed_df))


def test_order_value_categories_and_price_tiers(spark):
    expected = {
        "5000": ("High Value", "Premium"),
        "4999.99": ("Medium Value", "Premium"),
        "1000": ("Medium Value", "Premium"),
        "999.99": ("Low Value", "Mid-Range"),
        "100": ("Low Value", "Mid-Range"),
        "99.99": ("Micro Transaction", "Budget"),
        None: ("Micro Transaction", "Budget"),
    }
    result_df = make_profitability_df(
        spark, [make_line(price=price) for price in expected]
    )
    assert collect_tuples(result_df, "order_value_category", "price_tier") == list(
        expected.values()
    )


def test_profitability_status_uses_rounded_margin(spark):
    expected = {
        (1, "1000", "600.05"): (40.0, 66.65, "Highly Profitable"),
        (1, "1000", "600.06"): (39.99, 66.65, "Profitable"),
        (2, "100", "75"): (25.0, 33.33, "Profitable"),
        (1, "100", "90"): (10.0, 11.11, "Moderately Profitable"),
        (1, "1000", "999.95"): (0.01, 0.01, "Low Profit"),
        (1, "1000", "999.96"): (0.0, 0.0, "Unprofitable"),
        (1, "0", "5"): (0.0, -100.0, "Unprofitable"),
        (-1, "10", "5"): (0.0, 0.0, "Unprofitable"),
        (1, "10", None): (None, 0.0, "Unprofitable"),
    }
    result_df = make_profitability_df(
        spark,
        [make_line(quantity=q, price=price, cost=cost) for q, price, cost in expected],
    )
    columns = "profit_margin_pct", "markup_pct", "profitability_status"
    assert collect_tuples(result_df, *columns) == list(expected.values())


def test_bulk_orders_start_at_twenty_units(spark):
    result_df = make_profitability_df(
        spark, [make_line(quantity=quantity) for quantity in (19, 20, None)]
    )
    assert collect_tuples(result_df, "is_bulk_order") == [(False,), (True,), (False,)]


def test_calendar_columns(spark):
    expected = {
        date(2008, 2, 29): (1, 2, 6, False, "Winter"),
        date(2008, 3, 1): (1, 3, 7, True, "Spring"),
        date(2008, 8, 31): (3, 8, 1, True, "Summer"),
        date(2008, 9, 1): (3, 9, 2, False, "Fall"),
        None: (None, None, None, False, "Fall"),
    }
    result_df = lines.with_calendar(
        make_df(spark, "order_date date", [(day,) for day in expected])
    )
    assert collect_tuples(result_df, *lines.CALENDAR_COLUMNS) == list(expected.values())


@pytest.mark.parametrize(
    ("days", "orders", "values"),
    [
        ([None, 365, 180, 90, 30], [0, 2, 5, 10, 20], [None, 100, 1000, 5000, 10000]),
        ([366, 181, 91, 31, -1], [1, 4, 9, 19, 99], [99, 999, 4999, 9999, 99999]),
    ],
)
def test_every_rfm_score_combination_maps_to_a_segment(spark, days, orders, values):
    schema = "days_since_last_purchase int, total_orders bigint, lifetime_value bigint"
    result_df = customers.with_segment(
        make_df(spark, schema, product(days, orders, values))
    )
    assert collect_tuples(result_df, *customers.SCORE_COLUMNS[:3]) == list(
        product(range(1, 6), repeat=3)
    )
    assert Counter(
        segment for (segment,) in collect_tuples(result_df, "customer_segment")
    ) == {
        "Champions": 10,
        "Loyal Customers": 25,
        "At Risk": 18,
        "Big Spenders": 15,
        "Potential Loyalists": 37,
        "New Customers": 1,
        "Hibernating": 4,
        "Lost Customers": 12,
        "Occasional Buyers": 3,
    }


@pytest.mark.parametrize(
    "expected",
    [
        {
            (50, 30.0, 1): ("A", "Star Product"),
            (30, 29.99, 1): ("A", "High Volume"),
            (15, 9.99, 1): ("B", "Low Margin"),
            (3, 10.0, 100): ("C", "Standard"),
            (2, 50.0, 99): ("C", "Slow Mover"),
        },
        {(90, 50.0, 1): ("B", "Standard"), (10, None, None): ("C", "Standard")},
        {(5, 50.0, 1): ("C", "Slow Mover"), (-5, 0.0, 100): ("C", "Low Margin")},
    ],
    ids=["on the cuts", "one dominant product", "revenue adds up to zero"],
)
def test_abc_classes_and_status(spark, expected):
    schema = """
        product_key bigint, product_name string,
        product_category string, product_subcategory string,
        total_revenue decimal(38,2), avg_profit_margin_pct double, units_sold bigint
    """
    metrics = [
        (revenue, None, None, None, money(revenue), *rest)
        for revenue, *rest in expected
    ]
    result_df = products.classify_products(make_df(spark, schema, metrics)).orderBy(
        "revenue_rank"
    )
    labels = collect_tuples(result_df, "abc_classification", "performance_status")
    assert [(abc[0], status) for abc, status in labels] == list(expected.values())


def test_deduplication_keeps_same_whole_row_regardless_of_input_order(spark):
    duplicates = [
        make_line(quantity=None, price=1),
        make_line(quantity=2, price=1, cost=1),
        make_line(quantity=1, price=None),
        make_line(quantity=1, price=9, gender=None),
    ]
    for sales_rows in duplicates, duplicates[::-1] * 2:
        deduplicated_df = cleaning.clean_sales_lines(
            make_df(spark, SCHEMAS[SALES], sales_rows)
        )
        assert collect_tuples(deduplicated_df) == [
            make_line(quantity=1, price=9, gender="Unknown")
        ]


def test_trim_and_title_case_treat_only_ascii_space_as_whitespace(spark):
    expected = {
        " SAND/BLACK ": "Sand/black",
        "two  tone": "Two  Tone",
        "ÉCRU\tmix\n": "Écru\tmix\n",
        "\xa0RED": "\xa0red",
        "   ": "",
        None: None,
    }
    products_df = make_df(
        spark, SCHEMAS[PRODUCTS], [(1, 1, "", c, None, None) for c in expected]
    )
    cleaned_df = cleaning.clean_dimensions({PRODUCTS: products_df})[PRODUCTS]
    assert [colour for (colour,) in collect_tuples(cleaned_df, "color")] == list(
        expected.values()
    )


def test_require_unique_keys_raises_on_duplicate_dimension_keys(spark):
    rows = [(1, "Aisle"), (2, "Aisle")]
    quality.require_unique_keys({CATEGORIES: make_df(spark, SCHEMAS[CATEGORIES], rows)})
    with pytest.raises(ValueError, match=CATEGORIES):
        quality.require_unique_keys(
            {CATEGORIES: make_df(spark, SCHEMAS[CATEGORIES], rows * 2)}
        )


def test_rules_can_be_overridden_from_json():
    custom_rules = DEFAULT_RULES.with_json(
        """{"reporting_date": "2020-06-30", "abc_cuts": [70, 90],
            "price_tier": {"steps": {"list_price > 5": "Dear"}, "otherwise": "Cheap"}}"""
    )
    assert custom_rules.reporting_date == date(2020, 6, 30)
    assert "cumulative_revenue_pct <= 70" in custom_rules.abc_class.steps
    assert custom_rules.price_tier.otherwise == "Cheap"
    assert custom_rules.segment == DEFAULT_RULES.segment
    assert DEFAULT_RULES.with_json(custom_rules.to_json()) == custom_rules
    with pytest.raises(ValueError, match="bulk_size"):
        DEFAULT_RULES.with_json('{"bulk_size": 3}')
