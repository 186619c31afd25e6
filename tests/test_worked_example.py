"""Test reports against hand-calculated results for five synthetic sales lines.

Customer 2 has a duplicate dimension row, so the join counts their line twice. The last line has a
null order, date, customer and quantity. Both products sold have revenue of 200, and four
customer-product pairs have revenue of 100 each.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from tallylake import queries
from tallylake.operators.versions import line_history
from tallylake.rules import DEFAULT_RULES
from tallylake.sources import schemas
from tests.samples import (
    calendar_row,
    make_df,
    make_line,
    make_message,
    money,
    collect_tuples,
    write_source,
)

JUNE = date(2007, 6, 15)
FIRST, EVE, LAST = (date(2008, 12, day) for day in (1, 30, 31))
TABLES = {
    schemas.SALES: [
        make_line(
            "SO1", 20081201, customer=1, product=1, quantity=1, price=100, cost=60
        ),
        make_line(
            "SO2", 20081231, customer=1, product=2, quantity=5, price=20, cost=10
        ),
        make_line(
            "SO3", 20081231, customer=2, product=1, quantity=1, price=50, cost=60
        ),
        make_line(
            "SO4", 20070615, customer=3, product=2, quantity=5, price=20, cost=10
        ),
        make_line(
            None, None, customer=None, product=2, quantity=None, price=20, cost=10
        ),
    ],
    schemas.CUSTOMERS: [
        (1, 1, "Ann", "F", "S"),
        (2, 1, "Bo", "M", "S"),
        (2, 2, "Bob", "M", "S"),
        (3, 2, "Cy", None, None),
    ],
    schemas.REGIONS: [(1, "Ashby", "North", "Land"), (2, "Zell", "North", "Land")],
    schemas.PRODUCTS: [
        (1, 1, "Bike", "Red", money(60), money(100)),
        (2, 2, "Cap", None, money(10), money(20)),
        (3, 2, "Sock", None, None, None),
    ],
    schemas.SUBCATEGORIES: [(1, 1, "Road"), (2, 2, "Small")],
    schemas.CATEGORIES: [(1, "Cycles"), (2, "Wear")],
    schemas.DATES: [calendar_row(day) for day in (JUNE, FIRST, EVE, LAST)],
}
A, C = "A - High Value", "C - Low Value"
RISING = "Potential Loyalists"
LOST = "Lost Customers"


def count_rounded_rows(rows) -> Counter:
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    folder = write_source(tmp_path_factory.mktemp("example"), TABLES)
    return lambda name, **options: queries.by_name()[name](spark, folder, **options)


def test_subtotals_count_distinct_orders_across_cities(report):
    subtotals_df = report("dashboard_subtotals").filter(
        "NOT by_year AND geo_level IN (0, 3)"
    )
    columns = (
        "geo_level city product_category revenue order_count customer_count".split()
    )
    assert count_rounded_rows(
        collect_tuples(subtotals_df, *columns)
    ) == count_rounded_rows(
        [
            (0, None, None, 400, 4, 3),
            (0, None, "Cycles", 200, 2, 2),
            (0, None, "Wear", 200, 2, 2),
            (3, "Ashby", None, 250, 3, 2),
            (3, "Ashby", "Cycles", 150, 2, 2),
            (3, "Ashby", "Wear", 100, 1, 1),
            (3, "Zell", None, 150, 2, 2),
            (3, "Zell", "Cycles", 50, 1, 1),
            (3, "Zell", "Wear", 100, 1, 1),
            (3, None, None, 0, 0, 0),
            (3, None, "Wear", 0, 0, 0),
        ]
    )


@pytest.mark.parametrize("busy_deliveries", [1000, 1], ids=["quiet line", "busy line"])
def test_line_history_creates_version_only_on_change(spark, busy_deliveries):
    messages = [
        make_message(9, 1, make_line()),
        make_message(3, 2, make_line(quantity=5)),
    ]
    messages += [make_message(4, 2, make_line(quantity=None))]
    messages += [
        messages[1],
        make_message(1, 3, make_line(quantity=None)),
        make_message(2, 4, make_line()),
    ]
    sales_df = make_df(spark, schemas.SCHEMAS[schemas.SALES], [make_line()])
    history_df = line_history(
        sales_df, make_df(spark, schemas.FEED_SCHEMA, messages), busy_deliveries
    )
    columns = (
        "version",
        "messageid",
        "hour(valid_from)",
        "hour(valid_to)",
        "revenue_change",
    )
    assert sorted(collect_tuples(history_df.selectExpr(*columns))) == [
        (1, None, None, 2, 10),
        (2, 3, 2, 2, 40),
        (3, 4, 2, 4, -50),
        (4, 2, 4, None, 10),
    ]
