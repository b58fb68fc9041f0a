"""Jobs that clean the raw tables and optimise their storage layout for analysis."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.numbers import total
from tallyfall.functions.predicates import all_not_null, any_of, first_matching_label
from tallyfall.functions.text import parse_code
from tallyfall.jobs.ingest import checked_sources
from tallyfall.operators.cleaning import normalize_fact, split_by_year, with_fiscal_year
from tallyfall.operators.dataset import (
    EARLY_DEDUCTIONS,
    DEDUCTIONS_SPLIT_YEAR,
    LATE_DEDUCTIONS,
    clean_tables,
    get_partition_columns,
)
from tallyfall.operators.joins import cluster_by, union_all
from tallyfall.operators.reconciliation import (
    count_rows,
    column_or_null,
    validate_row_counts,
    summarise_tables,
)
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import (
    FORECASTS,
    POST_INVOICE,
    PRE_INVOICE,
    PRODUCT_CUSTOMER,
    QUANTITY_COLUMNS,
    SALES,
)
from tallyfall.sources import PathOrTables, open_tables
from tallyfall.sources.base import Tables
from tallyfall.sources.store import (
    PendingSnapshot,
    TableStore,
    get_quarantine_table_name,
)

logger = logging.getLogger(__name__)

_RATE_COLUMNS = ("discounts_pct", "other_deductions_pct")


def prepare_dataset(
    spark: SparkSession, data: PathOrTables, output: str | None = None
) -> DataFrame:
    """Clean the ten raw tables into eleven, add the waterfall columns to sales, and publish them as one snapshot.

    Reports can then read ``output`` in place of the raw tables. Returns each table's row count, columns,
    null customer code count and total net profit, as read back from the store.
    """
    sources = checked_sources(spark, data)
    store = TableStore(spark, output)
    with store.publish(from_scratch=True) as snapshot:
        write_cleaned(snapshot, sources)

    def get_metric_columns(df: DataFrame) -> list[Column]:
        is_customer_null = (
            F.isnull("customer_code") if "customer_code" in df.columns else F.lit(False)
        )
        return [
            is_customer_null.alias("no_customer"),
            column_or_null(df, "net_profit", "double"),
        ]

    return summarise_tables(
        dict(store.current()),
        get_metric_columns,
        F.count_if("no_customer").alias("null_customer_codes"),
        total("net_profit").alias("net_profit"),
    ).fillna(0)


def write_cleaned(snapshot: PendingSnapshot, tables: Tables) -> None:
    """Write the eleven cleaned tables. Invalid row counts are logged and recorded in the ``losses`` note."""
    cleaned_tables = clean_tables(tables)
    snapshot.write_all(cleaned_tables, get_partition_columns(cleaned_tables))

    is_unparseable = F.isnotnull("customer_code") & F.isnull(
        parse_code("customer_code")
    )
    invalid_dfs = {
        f"unreadable customer codes in {PRE_INVOICE}": tables[PRE_INVOICE].where(
            is_unparseable
        ),
        f"unreadable customer codes in {POST_INVOICE}": tables[POST_INVOICE].where(
            is_unparseable
        ),
        f"undated rows in {POST_INVOICE}": tables[POST_INVOICE].where(F.isnull("date")),
    }
    snapshot.notes["losses"] = count_rows(invalid_dfs)
    for description, row_count in snapshot.notes["losses"].items():
        logger.log(
            logging.WARNING if row_count else logging.INFO,
            "%d %s",
            row_count,
            description,
        )


def conform_deductions(
    spark: SparkSession, data: PathOrTables, output: str | None = None
) -> DataFrame:
    """Write valid post-invoice deductions with conformed types, and quarantine invalid rows with a reason.

    Returns both valid and quarantined rows; ``reject_reason`` is null for valid rows.
    """
    typed_df = with_fiscal_year(open_tables(spark, data)[POST_INVOICE]).select(
        "date",
        "fiscal_year",
        parse_code("customer_code").alias("customer_code"),
        F.col("customer_code").alias("raw_customer_code"),
        "product_code",
        *_RATE_COLUMNS,
    )
    reject_reason = first_matching_label(
        missing_key=~all_not_null("raw_customer_code", "product_code", "date"),
        bad_customer_code=F.isnull("customer_code"),
        missing_rate=~all_not_null(*_RATE_COLUMNS),
        rate_out_of_range=any_of(~F.col(rate).between(0, 1) for rate in _RATE_COLUMNS),
    )
    flagged_df = typed_df.withColumn("reject_reason", reject_reason)
    with TableStore(spark, output).publish() as snapshot:
        snapshot.write_with_quarantine(
            POST_INVOICE, flagged_df, F.isnotnull("reject_reason"), "fiscal_year"
        )
    return snapshot[POST_INVOICE].unionByName(
        snapshot[get_quarantine_table_name(POST_INVOICE)]
    )


def narrow_quantities(
    spark: SparkSession, data: PathOrTables, output: str | None = None
) -> DataFrame:
    """Write both fact tables with quantities downcast to smallint. Rows that would overflow are quarantined unchanged.

    Returns stored and rejected row counts and quantities per fact table and fiscal year.
    """
    tables = open_raw_tables(spark, data)
    output_tables = {}
    for name, quantity_col in QUANTITY_COLUMNS.items():
        overflows = ~F.col(quantity_col).between(-(2**15), 2**15 - 1)
        valid_df = tables[name].where(F.isnull(quantity_col) | ~overflows)
        output_tables[name] = normalize_fact(valid_df, quantity_col).withColumn(
            quantity_col, F.col(quantity_col).cast("smallint")
        )
        output_tables[get_quarantine_table_name(name)] = tables[name].where(overflows)
    with TableStore(spark, output).publish() as snapshot:
        snapshot.write_all(output_tables, get_partition_columns(output_tables))

    def select_metrics(name: str, prefix: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"),
            "fiscal_year",
            F.lit(1).alias(f"{prefix}_rows"),
            F.col(QUANTITY_COLUMNS[name]).alias(f"{prefix}_quantity"),
        )

    stored_dfs = [
        select_metrics(name, "stored", snapshot[name]) for name in QUANTITY_COLUMNS
    ]
    rejected_dfs = [
        select_metrics(
            name,
            "rejected",
            with_fiscal_year(snapshot[get_quarantine_table_name(name)]),
        )
        for name in QUANTITY_COLUMNS
    ]
    sum_exprs = each(
        total, ("stored_rows", "stored_quantity", "rejected_rows", "rejected_quantity")
    )
    return (
        union_all(stored_dfs + rejected_dfs)
        .groupBy("table_name", "fiscal_year")
        .agg(*sum_exprs)
    )


def split_deductions_by_year(
    spark: SparkSession, data: PathOrTables, output: str | None = None
) -> DataFrame:
    """Write post-invoice deductions with a non-null date to two tables, split at the end of calendar year 2020.

    Returns the row count for each calendar year and for the table that contains it.
    """
    deductions_df = open_tables(spark, data)[POST_INVOICE]
    splits = dict(
        zip(
            (EARLY_DEDUCTIONS, LATE_DEDUCTIONS),
            split_by_year(deductions_df, DEDUCTIONS_SPLIT_YEAR),
            strict=True,
        )
    )
    with TableStore(spark, output).publish() as snapshot:
        snapshot.write_all(splits)
        validate_row_counts(
            "halves of the deductions",
            deductions_df.where(all_not_null("date")),
            *map(snapshot.get, splits),
        )

    years_df = union_all(
        snapshot[name].select(
            F.year("date").alias("calendar_year"), F.lit(name).alias("table_name")
        )
        for name in splits
    )
    return (
        years_df.groupBy("calendar_year", "table_name")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "table_rows", F.sum("row_count").over(Window.partitionBy("table_name"))
        )
    )


def keyed_fact_layout(
    spark: SparkSession, data: PathOrTables, output: str | None = None
) -> DataFrame:
    """Write both fact tables partitioned by fiscal year and sorted by product and customer.

    A lookup by product and year prunes to one partition and skips most of its row groups. Rows with the same key are
    co-located, so they are partially aggregated before any shuffle. Returns row counts and quantities per key.
    """
    tables = open_raw_tables(spark, data)
    fact_tables = {
        name: cluster_by(
            normalize_fact(tables[name], quantity_col), "fiscal_year", *PRODUCT_CUSTOMER
        )
        for name, quantity_col in QUANTITY_COLUMNS.items()
    }
    with TableStore(spark, output).publish() as snapshot:
        snapshot.write_all(fact_tables, get_partition_columns(fact_tables))

    keys = [*PRODUCT_CUSTOMER, "fiscal_year"]
    return (
        union_all(
            snapshot[name].withColumn("is_sale", F.lit(name == SALES))
            for name in (SALES, FORECASTS)
        )
        .where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.count_if("is_sale").alias("sales_rows"),
            F.count_if(~F.col("is_sale")).alias("forecast_rows"),
            *each(total, QUANTITY_COLUMNS.values()),
        )
    )
