"""Small test datasets. All names, codes and amounts are synthetic."""

import datetime
import random
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyfall.schemas import (
    CORRECTIONS,
    CUSTOMERS,
    FORECASTS,
    FREIGHT,
    LEAD_TIMES,
    MARKETS,
    POST_INVOICE,
    PRE_INVOICE,
    PRICE_REVISIONS,
    PRICES,
    PRODUCTS,
    SALE_KEY,
    SALES,
    SCHEMAS,
    STOCK,
    UNIT_COSTS,
)
from tests.support import parse_date

RowsByTable = Mapping[str, Sequence[tuple]]

# Test rows list these columns first, then the rest in schema order. Omitted trailing columns are null.
_LEADING_COLUMNS = {
    SALES: [*SALE_KEY, "sold_quantity"],
    FORECASTS: [*SALE_KEY, "forecast_quantity"],
    POST_INVOICE: SALE_KEY,
    CUSTOMERS: ["customer_code", "market"],
    PRODUCTS: ["product_code", "category"],
}


def to_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema. Dates, UTC timestamps and decimals may be strings."""
    schema = to_arrow_schema(SCHEMAS[name])
    column_order = list(dict.fromkeys([*_LEADING_COLUMNS.get(name, []), *schema.names]))
    records = [
        {
            column: _coerce_value(value, schema.field(column).type)
            for column, value in zip(column_order, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_date(data_type):
        return parse_date(value)
    if pa.types.is_timestamp(data_type):
        return datetime.datetime.fromisoformat(value).replace(
            tzinfo=datetime.timezone.utc
        )
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    return str(value) if pa.types.is_string(data_type) else value


def to_dataframes(
    spark: SparkSession, rows_by_table: RowsByTable
) -> dict[str, DataFrame]:
    """Create a DataFrame for every table. Tables with no rows given are empty."""
    return {
        name: spark.createDataFrame(
            to_arrow_table(name, rows_by_table.get(name, [])), SCHEMAS[name]
        )
        for name in SCHEMAS
    }


def write_parquet_tables(
    output_dir: Path, rows_by_table: RowsByTable, rows_per_group: int | None = None
) -> str:
    """Write all tables as Parquet files and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
            rows_per_group,
        )
    return str(output_dir)


_EXAMPLE_SALES = [
    ("2020-08", "P1", 1, 1000),
    ("2020-09", "P1", 1, 1000),
    ("2020-12", "P2", 2, 400),
    ("2021-01", "P3", 2, 400),
    ("2021-01", "P4", 2, 400),
    ("2021-02", "P1", 1, 0),
    ("2020-08", "P2", 1, 100),
    ("2021-03", "P1", 2, 100),
    ("2021-03", "P1", 3, 100),
    ("2021-04", "P9", 1, 100),
]

# Missing lookup rows: P2's 2020 price, P9's category, East's freight, and the deductions for customer 2's March sale.
EXAMPLE = {
    SALES: _EXAMPLE_SALES,
    POST_INVOICE: [
        (*sale[:3], 0.15, 0.05)
        for sale in _EXAMPLE_SALES
        if sale[:3] != ("2021-03", "P1", 2)
    ],
    CUSTOMERS: [(1, "North"), (2, "South"), (3, "East")],
    PRODUCTS: [
        ("P1", "Alpha"),
        ("P2", "Beta"),
        ("P3", "Delta"),
        ("P4", "Gamma"),
        ("P5", "Omega"),
    ],
    PRICES: [
        ("P1", 2020, 100),
        ("P1", 2021, 110),
        ("P2", 2021, 50),
        ("P3", 2021, 50),
        ("P4", 2021, 50),
        ("P9", 2021, 10),
    ],
    UNIT_COSTS: [
        ("P1", 2020, 30),
        ("P1", 2021, 33),
        ("P2", 2020, 14),
        ("P2", 2021, 15),
        ("P3", 2021, 20),
        ("P4", 2021, 40),
        ("P9", 2021, 3),
    ],
    PRE_INVOICE: [(1, 2020, 0.1), (" 01 ", 2021, 0.1), (2, 2021, 0.2), (3, 2021, 0.2)],
    FREIGHT: [
        ("North", 2020, 0.02, 0.01),
        ("North", 2021, 0.02, 0.01),
        ("South", 2021, 0.04, 0.01),
    ],
}


def generate_dirty_rows(seed: int, density: float = 0.5) -> RowsByTable:
    """Generate three years of sales data with low-cardinality codes and amounts, so ties and zeros are common.

    Nulls, exact duplicates and duplicate keys with conflicting values are injected throughout the tables.
    """
    rng = random.Random(seed)
    choice = rng.choice
    products = ["P1", "P2", "P3", "P4", "P5", "p1", " P2"]
    customers = [1, 2, 30, 2**40]
    markets = ["North", "South", "north ", "Øst", "unknown"]
    categories = ["Studio Notebook", "Travel Notebook", "Écrans", "ePens", "a,b"]
    years = [2019, 2020, 2021, 2022]
    months = [f"{2019 + month // 12}-{month % 12 + 1:02d}" for month in range(2, 38)]
    names = ["", "NULL", " padded ", 'say "hi", \\ and\nbreak']

    def random_rate() -> str:
        return choice(
            ["0", "0.05", "0.1", "0.1", "0.2", "0.7", "0.0123456789", "-0.1", "1.2"]
        )

    def random_amount() -> str:
        return choice(["0", "10", "50", "50", "100", "2500", "33.3333333333", "-5"])

    def random_quantity() -> int:
        return choice([1, 2, 3, 5, 5, 10, 10, 20, 0, -5] * 8 + [32767, 32768, -32769])

    def format_customer_code(customer: int) -> str:
        return choice(
            ["{}"] * 30
            + ["00{}", " {} ", "+{}", "{}.0", "{}\n", "C-{}", "", "{}" + "0" * 20]
        ).format(customer)

    def random_timestamp() -> str:
        return f"{choice(months)}-{choice(['01T00:00:00', '01T05:00:00', '28T23:59:59.999999'])}"

    def inject_nulls(row: tuple) -> tuple:
        return tuple(None if rng.random() < 0.03 else value for value in row)

    def generate_table(
        keys: list[tuple], make_values, key_fraction: float = 0.93
    ) -> list[tuple]:
        rows = [
            inject_nulls((*key, *make_values()))
            for key in keys
            if rng.random() < key_fraction
            for _ in range(choice([1] * 9 + [2]))
        ]
        rows += [row for row in rows if rng.random() < 0.05]
        return rng.sample(rows, len(rows))

    def random_fact_values() -> tuple:
        return (
            random_quantity(),
            "Gear",
            choice(categories),
            choice(names),
            choice(markets),
            "Online",
            "Reseller",
            choice(names),
        )

    sale_keys = [
        (f"{month}-{choice(['01'] * 9 + ['28'])}", product, customer)
        for month in months
        for product in products
        for customer in customers
        if rng.random() < density or (product, customer) == ("P1", 1)
    ]
    product_years = [(product, year) for product in products for year in years]
    operations = ["upsert"] * 5 + ["delete", "delete", "UPSERT", "hold"]
    corrections = [
        (
            change_id,
            random_timestamp(),
            choice(operations),
            *inject_nulls((*key, random_quantity(), "x")),
        )
        for change_id, key in enumerate(
            rng.choices([*sale_keys[::25], ("2023-01", "P7", 1)], k=90)
        )
    ]
    return {
        SALES: generate_table(sale_keys, random_fact_values),
        FORECASTS: generate_table(
            [*sale_keys, ("2022-04", "P1", 1)],
            lambda: (random_quantity() + 4, *random_fact_values()[1:]),
        ),
        POST_INVOICE: generate_table(
            [(*key[:2], format_customer_code(key[2])) for key in sale_keys],
            lambda: (random_rate(), random_rate()),
        ),
        PRE_INVOICE: generate_table(
            [
                (format_customer_code(code), year)
                for code in customers
                for year in years
            ],
            lambda: (random_rate(),),
        ),
        PRICES: generate_table(product_years, lambda: (random_amount(),)),
        UNIT_COSTS: generate_table(product_years, lambda: (random_amount(),)),
        FREIGHT: generate_table(
            [(market, year) for market in markets for year in years],
            lambda: (random_rate(), random_rate()),
        ),
        CUSTOMERS: generate_table(
            [(code,) for code in [*customers, 2, 7]],
            lambda: (
                choice(markets),
                choice(names),
                choice(["Online", None]),
                "Reseller",
            ),
        ),
        PRODUCTS: generate_table(
            [(code,) for code in [*products[:5], "P3", "P6"]],
            lambda: (choice(categories), "Gear", "Desk", *rng.sample(names, 2)),
        ),
        MARKETS: generate_table(
            [(market,) for market in markets[1:] * 2],
            lambda: (choice(["Rim", None]), choice(["Up", "Down", None])),
        ),
        CORRECTIONS: corrections + corrections[::7],
        PRICE_REVISIONS: [
            (
                revision_id,
                random_timestamp(),
                *inject_nulls((*choice(product_years[::2]), random_amount())),
            )
            for revision_id in range(40)
        ],
        LEAD_TIMES: generate_table(
            [key[:2] for key in sale_keys[::3]],
            lambda: (1, choice([-1, 0, 10, 45]), choice([0, 7, 50])),
        ),
        STOCK: generate_table(
            [key[:2] for key in sale_keys[::2]] + [("2023-01-31", "P1")],
            lambda: (random_quantity(),),
        ),
    }
