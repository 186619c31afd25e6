"""Test workbook reading with synthetic files, some of which are deliberately corrupt."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylake.functions.text import format_as_string
from tallylake.operators import audits
from tallylake.queries import uploads
from tallylake.sources.schemas import SALES, SCHEMAS
from tests.samples import make_df, collect_tuples
from tests.workbook_builder import RawCell, build_workbook

ERROR = RawCell(' t="e"><v>#N/A</v></c>')
BLANK = RawCell(' s="1"/>')
NORTH = "north/relevé [1] 100%+.xlsx"
SOUTH = "south/a=b/export (copy).xlsx"
FILES = {
    NORTH: build_workbook(
        {
            "FactSalesTable": [
                ["OrderNumber", "List Price", "OrderQuantity", "Gift Wrap"],
                [" so1 ", 12.949999999999999, 2, True],
                [BLANK, ERROR, "", None],
                [1007, -0.125, "3", None],
                [None, None, None, False],
                [True, date(2008, 1, 1), 1.5, None],
            ],
            "Targets": [["Target Month"]],
            "../Q1 Notes": [
                ["Day", "At", "Ref", "Size", "Count", "a.b"],
                [date(2008, 2, 29), date(2008, 1, 1), 38, 1, 2.0, " "],
                [None, datetime(2008, 1, 1, 18, 30), "NA", 2.5, 2**53 + 1, None],
            ],
        }
    ),
    SOUTH: build_workbook(
        {"FACTSALESTABLE": [["List_Price", "ordernumber"], [5, "SO2"]], "Blank": []}
    ),
    "empty.xlsx": b"",
    "cut.xlsx": build_workbook({"FactSalesTable": [["OrderNumber"], ["SO3"]]})[:300],
    "late damage.xlsx": build_workbook(
        {"FactSalesTable": [["OrderNumber"], ["SO4"], [RawCell("><v>")]]}
    ),
    "lost notes.xlsx": build_workbook(
        {"FactSalesTable": [["A"], ["SO5"]], "Notes": [[RawCell("><v>")]]}
    ),
}
UNREADABLE = ["cut.xlsx", "empty.xlsx", "late damage.xlsx", "lost notes.xlsx"]


def test_numbers_are_formatted_in_shortest_positional_notation(spark):
    numbers = [0.0, 100.0, -0.125, 0.1 + 0.2, 2e23, 1e-300, 1.2e20, 1234567.875]
    numbers += np.random.default_rng(1).lognormal(0, 8, 300).tolist()
    df = make_df(spark, "value double", zip(numbers))
    actual = collect_tuples(df.select(format_as_string(F.col("value"), "double")))
    assert actual == [
        (np.format_float_positional(number, trim="-"),) for number in numbers
    ]


def test_duplicate_uploads_reference_first_path(spark):
    contents = {"c": b"one", "a": b"one", "b": b"two", "d": b"one", "e": b"", "f": b""}
    duplicates_df = audits.find_duplicate_uploads(
        make_df(spark, "filepath string, filebytes binary", contents.items())
    )
    assert sorted(collect_tuples(duplicates_df.drop("sha256"))) == [
        ("c", "a", 3),
        ("d", "a", 3),
    ]


def test_sheet_listing_and_inferred_schema_match_loaded_rows(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    product_filter = "table_name = 'dimproducttable'"
    sheets = uploads.workbook_sheets(spark, folder).filter(product_filter).collect()
    schema_df = (
        uploads.workbook_schemas(spark, folder)
        .filter(product_filter)
        .drop("table_name")
    )
    products_df = uploads.workbook_product_rows(spark, folder)
    table = products_df.toArrow()
    assert table.num_rows == sum(sheet.row_count for sheet in sheets) > 0
    assert set(collect_tuples(schema_df)) == {
        (name, dtype, table.num_rows - table[name].null_count)
        for name, dtype in products_df.dtypes
    }
