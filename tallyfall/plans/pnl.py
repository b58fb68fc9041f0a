"""Row-level profit and loss (P&L) and the gross-to-net breakdown."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.functions.measures import DEDUCTIONS
from tallyfall.functions.money import sum_of_ticks
from tallyfall.functions.numbers import as_double
from tallyfall.functions.text import or_unknown
from tallyfall.operators.statistics import correlation_matrix
from tallyfall.operators.totals import aggregate_waterfall
from tallyfall.operators.waterfall import compute_sales_measures, get_sales_waterfall
from tallyfall.sources import PathOrTables, open_tables

_CORRELATION_COLUMNS = (
    "sold_quantity",
    "gross_sales",
    "net_sales",
    "cost_of_goods",
    "gross_margin_pct",
    "net_profit",
)


def sales_pnl(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return the waterfall from gross sales to net profit for every sales row.

    An unmatched lookup leaves its dependent amounts null, and a duplicate lookup key duplicates the sales row.
    """
    return get_sales_waterfall(open_tables(spark, data))


def gross_sales(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Compute gross sales at list price for each sales row. Only the price table is joined."""
    return compute_sales_measures(open_tables(spark, data), ["gross_sales"])


def net_invoice_sales(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Compute each sale's value before and after the customer's pre-invoice discount, which is known at invoicing."""
    return compute_sales_measures(
        open_tables(spark, data), ["gross_sales", "net_invoice_sales"]
    )


def net_sales(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Compute gross, net invoice and net sales for each sales row. No cost or customer table is joined."""
    return compute_sales_measures(
        open_tables(spark, data), ["gross_sales", "net_invoice_sales", "net_sales"]
    )


def cost_of_goods(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Compute gross sales and manufacturing plus freight cost for each sales row. No deduction table is joined."""
    return compute_sales_measures(
        open_tables(spark, data), ["gross_sales", "cost_of_goods"]
    )


def gross_to_net_bridge(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Aggregate gross sales, the six deductions and net profit by fiscal year, channel and platform.

    Only sales with a complete waterfall are included, so every row reconciles.
    """
    amount_columns = ["gross_sales", *DEDUCTIONS, "net_profit"]
    totals = aggregate_waterfall(
        open_tables(spark, data), amount_columns, by=["channel", "platform"]
    )
    return (
        totals.where("is_complete")
        .groupBy("fiscal_year", or_unknown("channel"), or_unknown("platform"))
        .agg(
            F.sum("pnl_rows").alias("pnl_rows"),
            *(as_double(sum_of_ticks(name)).alias(name) for name in amount_columns)
        )
    )


def pnl_correlation_matrix(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Compute the correlation matrix of row-level quantity, sales, cost, margin and profit."""
    return correlation_matrix(sales_pnl(spark, data), _CORRELATION_COLUMNS)
