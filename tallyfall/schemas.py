"""Names, declared schemas and logical keys of the input tables.

The source databases enforce no constraints: any value may be null and any key may be duplicated.
The keys below are intended to be unique, but this is not guaranteed.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CUSTOMERS = "dim_customer"
MARKETS = "dim_market"
PRODUCTS = "dim_product"
SALES = "fact_sales_monthly"
FORECASTS = "fact_forecast_monthly"
PRICES = "gross_price"
UNIT_COSTS = "manufacturing_cost"
FREIGHT = "freight_cost"
PRE_INVOICE = "pre_invoice_deductions"
POST_INVOICE = "post_invoice_deductions"
CORRECTIONS = "sales_corrections"
PRICE_REVISIONS = "price_revisions"
LEAD_TIMES = "supplier_lead_times"
STOCK = "stock_on_hand"

SALES_DATABASE = (CUSTOMERS, MARKETS, PRODUCTS, SALES, FORECASTS)
FINANCE_DATABASE = (PRICES, UNIT_COSTS, FREIGHT, PRE_INVOICE, POST_INVOICE)
RAW_TABLES = SALES_DATABASE + FINANCE_DATABASE
MONTHLY_TABLES = (SALES, FORECASTS, POST_INVOICE)

# The quantity column of each fact table.
QUANTITY_COLUMNS = {SALES: "sold_quantity", FORECASTS: "forecast_quantity"}

# Fact table columns that duplicate dimension attributes.
DENORMALIZED_PRODUCT_COLUMNS = ("product", "division", "category")
DENORMALIZED_CUSTOMER_COLUMNS = ("customer_name", "market", "platform", "channel")

SALE_KEY = ["date", "product_code", "customer_code"]
PRODUCT_YEAR = ["product_code", "fiscal_year"]
CUSTOMER_YEAR = ["customer_code", "fiscal_year"]
PRODUCT_CUSTOMER = ["product_code", "customer_code"]

TABLE_KEYS = {
    CUSTOMERS: ["customer_code"],
    MARKETS: ["market"],
    PRODUCTS: ["product_code"],
    SALES: SALE_KEY,
    FORECASTS: SALE_KEY,
    PRICES: PRODUCT_YEAR,
    UNIT_COSTS: ["product_code", "cost_year"],
    FREIGHT: ["market", "fiscal_year"],
    PRE_INVOICE: CUSTOMER_YEAR,
    POST_INVOICE: SALE_KEY,
}

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()
_TIMESTAMP = TimestampType()
_DECIMAL = DecimalType(15, 10)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_fact_schema(quantity_col: str) -> StructType:
    return _build_schema(
        date=_DATE,
        division=_STRING,
        category=_STRING,
        product_code=_STRING,
        product=_STRING,
        market=_STRING,
        platform=_STRING,
        channel=_STRING,
        customer_code=_LONG,
        customer_name=_STRING,
    ).add(quantity_col, _INT)


# Columns ending in _pct hold fractions here (0.2 is 20%). In reports they hold percentages.
SCHEMAS = {
    CUSTOMERS: _build_schema(
        customer=_STRING,
        market=_STRING,
        platform=_STRING,
        channel=_STRING,
        customer_code=_LONG,
    ),
    MARKETS: _build_schema(market=_STRING, sub_zone=_STRING, region=_STRING),
    PRODUCTS: _build_schema(
        product_code=_STRING,
        division=_STRING,
        segment=_STRING,
        category=_STRING,
        product=_STRING,
        variant=_STRING,
    ),
    SALES: _build_fact_schema(QUANTITY_COLUMNS[SALES]),
    FORECASTS: _build_fact_schema(QUANTITY_COLUMNS[FORECASTS]),
    PRICES: _build_schema(product_code=_STRING, fiscal_year=_INT, gross_price=_DECIMAL),
    UNIT_COSTS: _build_schema(
        product_code=_STRING, cost_year=_INT, manufacturing_cost=_DECIMAL
    ),
    FREIGHT: _build_schema(
        market=_STRING, fiscal_year=_INT, freight_pct=_DECIMAL, other_cost_pct=_DECIMAL
    ),
    PRE_INVOICE: _build_schema(
        customer_code=_STRING, fiscal_year=_INT, pre_invoice_discount_pct=_DECIMAL
    ),
    POST_INVOICE: _build_schema(
        customer_code=_STRING,
        product_code=_STRING,
        date=_DATE,
        discounts_pct=_DECIMAL,
        other_deductions_pct=_DECIMAL,
    ),
    CORRECTIONS: _build_schema(
        change_id=_LONG,
        changed_at=_TIMESTAMP,
        change_kind=_STRING,
        date=_DATE,
        product_code=_STRING,
        customer_code=_LONG,
        sold_quantity=_INT,
        note=_STRING,
    ),
    PRICE_REVISIONS: _build_schema(
        revision_id=_LONG,
        revised_at=_TIMESTAMP,
        product_code=_STRING,
        fiscal_year=_INT,
        gross_price=_DECIMAL,
    ),
    LEAD_TIMES: _build_schema(
        date=_DATE,
        product_code=_STRING,
        supplier_code=_LONG,
        lead_time_days=_INT,
        lot_size=_INT,
    ),
    STOCK: _build_schema(date=_DATE, product_code=_STRING, on_hand_quantity=_INT),
}
