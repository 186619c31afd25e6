"""Schemas, business keys and foreign keys of the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Tables = Mapping[str, DataFrame]

SALES = "factsalestable"
CUSTOMERS = "dimcustomertable"
PRODUCTS = "dimproducttable"
DATES = "dimdatetable"
REGIONS = "dimregiontable"
SUBCATEGORIES = "dimproductsubcategorytable"
CATEGORIES = "dimproductcategorytable"
FEED = "factsalesfeed"

_WHOLE = LongType()
_TEXT = StringType()
_MONEY = DecimalType(18, 2)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    SALES: _build_schema(
        ordernumber=_TEXT,
        orderdatekey=_WHOLE,
        customerkey=_WHOLE,
        productkey=_WHOLE,
        gender=_TEXT,
        orderquantity=_WHOLE,
        list_price=_MONEY,
        product_cost=_MONEY,
    ),
    CUSTOMERS: _build_schema(
        customerkey=_WHOLE,
        geographykey=_WHOLE,
        customername=_TEXT,
        gender=_TEXT,
        maritalstatus=_TEXT,
    ),
    PRODUCTS: _build_schema(
        productkey=_WHOLE,
        productsubcategorykey=_WHOLE,
        product_name=_TEXT,
        color=_TEXT,
        standardcost=_MONEY,
        listprice=_MONEY,
    ),
    DATES: _build_schema(
        datekey=_WHOLE,
        fulldatealternatekey=DateType(),
        calendaryear=_WHOLE,
        englishmonthname=_TEXT,
    ),
    REGIONS: _build_schema(
        geographykey=_WHOLE, city=_TEXT, region=_TEXT, country=_TEXT
    ),
    SUBCATEGORIES: _build_schema(
        productsubcategorykey=_WHOLE,
        productcategorykey=_WHOLE,
        productsubcategoryname=_TEXT,
    ),
    CATEGORIES: _build_schema(productcategorykey=_WHOLE, productcategoryname=_TEXT),
}

FEED_SCHEMA = StructType(
    [*_build_schema(messageid=_WHOLE, sentat=TimestampType()), *SCHEMAS[SALES]]
)

SALES_COLUMNS = tuple(SCHEMAS[SALES].names)
SALES_KEY = ("ordernumber", "orderdatekey", "customerkey", "productkey")
SALES_AMOUNTS = ("orderquantity", "list_price", "product_cost")

# The source doesn't enforce these keys, so any of them can be null or duplicated.
KEYS = {name: (schema.names[0],) for name, schema in SCHEMAS.items()} | {
    SALES: SALES_KEY
}


class ForeignKey(NamedTuple):
    """A column of `child` that references the key of `parent`."""

    child: str
    column: str
    parent: str

    @property
    def parent_key(self) -> str:
        """The key column of the parent table."""
        return KEYS[self.parent][0]


SALES_FOREIGN_KEYS = (
    ForeignKey(SALES, "productkey", PRODUCTS),
    ForeignKey(SALES, "customerkey", CUSTOMERS),
    ForeignKey(SALES, "orderdatekey", DATES),
)
CHECKED_FOREIGN_KEYS = (
    *SALES_FOREIGN_KEYS,
    ForeignKey(CUSTOMERS, "geographykey", REGIONS),
    ForeignKey(PRODUCTS, "productsubcategorykey", SUBCATEGORIES),
)
