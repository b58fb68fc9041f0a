"""Ad hoc SQL over the tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyfall.operators.cleaning import with_fiscal_year, cast_customer_code
from tallyfall.operators.dataset import EARLY_DEDUCTIONS, LATE_DEDUCTIONS
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import SCHEMAS
from tallyfall.sources import PathOrTables, open_tables

NET_SALES_STATEMENT = """
WITH priced AS (
    SELECT date, fiscal_year, product_code, customer_code,
           sold_quantity * double(price.gross_price) AS gross_sale,
           pre_invoice_discount_pct, discounts_pct, other_deductions_pct
    FROM fact_sales_monthly
    LEFT JOIN post_invoice_deductions USING (customer_code, product_code, date, fiscal_year)
    LEFT JOIN pre_invoice_deductions USING (customer_code, fiscal_year)
    LEFT JOIN gross_price AS price USING (product_code, fiscal_year)
)
SELECT date, fiscal_year, product_code, customer_code, gross_sale,
       gross_sale * pre_invoice_discount_pct AS pre_invoice_discount_amount,
       gross_sale * discounts_pct AS post_invoice_deduction_amount,
       gross_sale * other_deductions_pct AS other_deduction_amount,
       gross_sale * (1 - pre_invoice_discount_pct - discounts_pct - other_deductions_pct) AS net_sale
FROM priced
"""


def register_views(spark: SparkSession, data: PathOrTables) -> list[str]:
    """Register each known table in ``data`` as a temporary view of the same name, and return the names.

    To simplify joins, customer codes are cast to integers and views with a ``date`` column get ``fiscal_year``.
    """
    tables = open_tables(spark, data)
    view_names = [
        name for name in tables if name in (*SCHEMAS, EARLY_DEDUCTIONS, LATE_DEDUCTIONS)
    ]
    for name in view_names:
        df = cast_customer_code(tables[name])
        (with_fiscal_year(df) if "date" in df.columns else df).createOrReplaceTempView(
            name
        )
    return view_names


def run_sql(spark: SparkSession, data: PathOrTables, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the views created by ``register_views``."""
    register_views(spark, data)
    return spark.sql(statement)


def sql_net_sales(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Compute each sale's three deduction amounts and net sale amount using Spark SQL."""
    return run_sql(spark, open_raw_tables(spark, data), NET_SALES_STATEMENT)
