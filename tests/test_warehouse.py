"""Test table storage and discovery, schema validation and scratch space."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from tallylake.sources.files import Folder, ScratchSpace, materialize
from tallylake.sources.schemas import CATEGORIES, DATES, PRODUCTS, SCHEMAS
from tallylake.sources.tables import SchemaMismatch, conform
from tallylake.sources.warehouse import Warehouse, sanitize_table_name
from tests.samples import make_df, money, collect_tuples


def test_write_overwrites_data_and_schema(spark, warehouse):
    warehouse.gold.write("figures", make_df(spark, "old string", [("a",), ("b",)]))
    warehouse.gold.write("figures", make_df(spark, "new int", [(1,)]))
    stored_df = warehouse.gold.read("figures")
    assert (stored_df.dtypes, collect_tuples(stored_df)) == ([("new", "int")], [(1,)])


@pytest.mark.parametrize("layout", [[], ["year"]])
def test_failed_write_leaves_table_and_view_readable(spark, tmp_path, layout):
    def make_amounts_df(count: int, amount_expr: str):
        return spark.range(0, count, 1, 4).selectExpr(
            f"{amount_expr} AS amount", "int(id % 2) AS year"
        )

    warehouse = Warehouse.at(
        spark, str(tmp_path), f"failing{len(layout)}_", "parquet", layout
    )
    warehouse.silver.write("figures", make_amounts_df(3, "1"))
    view_sql = (
        f"SELECT sum(amount) AS total FROM {warehouse.silver.identifier('figures')}"
    )
    warehouse.analytics.define_view("total", view_sql)
    for count in 3, 4, 5:
        with pytest.raises(PySparkException, match="made-up outage"):
            failing_df = make_amounts_df(
                100, "if(id < 99, 1, raise_error('made-up outage'))"
            )
            warehouse.silver.write("figures", failing_df)
        assert collect_tuples(warehouse.analytics.read("total")) == [(count,)]
        other_warehouse = Warehouse.at(
            spark, str(tmp_path), f"other{len(layout)}{count}_"
        )
        assert other_warehouse.silver.read("figures").count() == count
        warehouse.silver.write("figures", make_amounts_df(count + 1, "1"))
    assert warehouse.silver.write("figures", make_amounts_df(0, "1")).isEmpty()


@pytest.mark.parametrize("kind", ["parquet", "orc"])
def test_tables_are_discovered_from_existing_files(spark, tmp_path, kind):
    df = make_df(spark, "amount int, year int", [(1, 2007), (2, 2008)])
    location = str(tmp_path / "owner's lake")
    Warehouse.at(spark, location, f"{kind}_writer_", kind, ["year"]).silver.write(
        "years", df
    )
    reader = Warehouse.at(spark, location, f"{kind}_reader_", kind)
    assert sorted(collect_tuples(reader.silver.read("years"))) == collect_tuples(df)
    assert all("/year=" in path for path in reader.silver.read("years").inputFiles())
    with pytest.raises(FileNotFoundError, match="months"):
        reader.silver.read("months")


def test_two_warehouses_cannot_share_schema_names(spark, tmp_path):
    Warehouse.at(spark, str(tmp_path / "first one"), "shared_").gold.create()
    Warehouse.at(spark, f"file://{tmp_path}/first one/", "shared_")
    with pytest.raises(ValueError, match="shared_gold"):
        Warehouse.at(spark, str(tmp_path / "second"), "shared_")


def test_sanitize_table_name_prevents_path_traversal_and_collisions():
    names = [
        sanitize_table_name(name)
        for name in ("..", "../x", "x", "a b", "a_b", "a-b", "_x", "é")
    ]
    assert len(set(names)) == len(names)
    assert all(
        name.isascii() and name.isidentifier() and name[0] != "_" for name in names
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        released_df, retained_df = (
            scratch.materialize(spark.range(1, numPartitions=1)) for _ in range(2)
        )
        released_path, retained_path = (
            Folder(spark, *df.inputFiles()) for df in (released_df, retained_df)
        )
        scratch.release(released_df)
        assert (released_path.exists(), retained_path.exists()) == (False, True)
        result_df = materialize(retained_df)
    assert not retained_path.exists()
    assert collect_tuples(result_df) == [(0,)]


def test_conform_matches_and_casts_columns(spark):
    schema = "`Product Name` double, PRODUCTKEY double, ListPrice double, color string, extra int"
    rows = [(7.0, 3.0, 12.949999999999999, "red", 0), (0.5, 3.5, 1e30, "", 0)]
    products_df = make_df(spark, schema, rows)
    assert collect_tuples(
        conform(products_df, SCHEMAS[PRODUCTS], PRODUCTS, strict=False)
    ) == [
        (3, None, "7", "red", None, money("12.95")),
        (None, None, "0.5", "", None, None),
    ]
    dates_df = make_df(
        spark, "FullDateAlternateKey timestamp_ntz", [(datetime(2008, 1, 2, 3),)]
    )
    assert conform(dates_df, SCHEMAS[DATES], DATES, strict=False).first()[1] == date(
        2008, 1, 2
    )


@pytest.mark.parametrize("key", ["other bigint", "productcategorykey boolean"])
def test_conform_rejects_missing_or_incompatible_column(spark, key):
    df = make_df(spark, f"{key}, productcategoryname string", [])
    with pytest.raises(SchemaMismatch, match="productcategorykey"):
        conform(df, SCHEMAS[CATEGORIES], CATEGORIES)
