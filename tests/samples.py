"""Helpers for small test tables. All data is synthetic, with deliberate data quality issues."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.sources import schemas


def arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*(columns or "*")).collect()]


def money(amount: int | str | None) -> Decimal | None:
    return None if amount is None else Decimal(amount)


def make_line(
    order_number="SO1",
    date_key=20080101,
    customer=1,
    product=1,
    gender="F",
    quantity=1,
    price=10,
    cost=5,
) -> tuple:
    return (
        order_number,
        date_key,
        customer,
        product,
        gender,
        quantity,
        money(price),
        money(cost),
    )


def make_message(message_id: int, hour_offset: int, sales_line: tuple) -> tuple:
    return (
        message_id,
        datetime(2009, 1, 1, tzinfo=UTC) + timedelta(hours=hour_offset),
        *sales_line,
    )


def calendar_row(day: date) -> tuple:
    return int(f"{day:%Y%m%d}"), day, day.year, f"{day:%B}"


def write_source(source_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in {**schemas.SCHEMAS, schemas.FEED: schemas.FEED_SCHEMA}.items():
        table = arrow_table(schema, tables.get(name, []))
        pq.write_table(table, source_dir / f"{name}.parquet", row_group_size=400)
    return str(source_dir)


def edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls in any column, duplicates, orphaned keys, ties and hot keys."""
    rng = random.Random(seed)

    def add_duplicates_and_nulls(
        rows: list[tuple], key_columns: int = 1
    ) -> list[tuple]:
        sample_size = max(1, len(rows) // 12)
        duplicates = rng.sample(rows, sample_size)
        key_conflicts = [
            row[:key_columns] + rng.choice(rows)[key_columns:]
            for row in rng.sample(rows, sample_size)
        ]
        all_rows = rows + duplicates + key_conflicts
        rng.shuffle(all_rows)
        return [
            tuple(None if rng.random() < 0.03 else value for value in row)
            for row in all_rows
        ]

    def add_noise(text: str) -> str:
        variants = [f"  {text} ", text.lower(), f"{text}\t", f"\xa0{text}", " "]
        return rng.choice([text] * 4 + variants)

    def random_price() -> Decimal:
        return money(
            rng.choice(["0", "-8", "0.03", "8", "60", "99.99", "100", "1000", "2500"])
        )

    def random_skewed_key(max_key: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(-2, max_key)

    date_rows = [
        calendar_row(date(2004, 11, 1) + timedelta(days=9 * n)) for n in range(172)
    ]

    def make_order_lines(order_id: int) -> list[tuple]:
        order_number = rng.choice(
            [f"SO{order_id}"] * 12 + [f"so{order_id}", "SO0 ", "SO0", "SO0"]
        )
        date_key = rng.choice([rng.choice(date_rows)[0]] * 20 + [0, -7, 20070230])
        customer = random_skewed_key(130)
        return [
            (
                order_number,
                date_key,
                customer,
                random_skewed_key(43),
                rng.choice(["F", "M", "", None]),
            )
            + (
                rng.choice([1, 1, 1, 2, 3, 0, -1, 19, 20]),
                random_price(),
                random_price(),
            )
            for _ in range(rng.randint(1, 5))
        ]

    sales = add_duplicates_and_nulls(
        [row for order_id in range(400) for row in make_order_lines(order_id)],
        key_columns=4,
    )
    updates = [row[:4] + rng.choice(sales)[4:] for row in rng.choices(sales[:40], k=60)]
    inserts = add_duplicates_and_nulls(
        [row for order_id in range(900, 930) for row in make_order_lines(order_id)],
        key_columns=4,
    )
    feed = [
        make_message(message_id, rng.choice([0, 23, 24, 200, 900]), row)
        for message_id, row in enumerate(updates + inserts)
    ]
    feed += rng.choices(feed, k=30)
    rng.shuffle(feed)
    places = ["Ashby", "Ørby", "Unknown", "Zell"]
    colours = ["moss green", "SAND/BLACK", "NA", "écru", "two  tone"]
    dimensions = {
        schemas.DATES: date_rows,
        schemas.CUSTOMERS: [
            (
                key,
                rng.randint(1, 14),
                add_noise(f"Buyer {key % 90}"),
                add_noise("F"),
                add_noise("S"),
            )
            for key in range(-2, 120)
        ],
        schemas.REGIONS: [
            (key, *(add_noise(rng.choice(places)) for _ in range(3)))
            for key in range(1, 13)
        ],
        schemas.PRODUCTS: [
            (
                key,
                rng.randint(1, 9),
                add_noise(f"Item {key}"),
                add_noise(rng.choice(colours)),
            )
            + (random_price(), random_price())
            for key in [*range(1, 41), 77, 78]
        ],
        schemas.SUBCATEGORIES: [
            (key, key % 5 + 1, add_noise(f"Shelf {key}")) for key in range(1, 9)
        ],
        schemas.CATEGORIES: [(key, add_noise(f"Aisle {key}")) for key in range(1, 5)],
    }
    tables = {name: add_duplicates_and_nulls(rows) for name, rows in dimensions.items()}
    return {**tables, schemas.SALES: sales, schemas.FEED: feed}
