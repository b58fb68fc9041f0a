"""Jobs that apply change logs: corrections to the sales table and price revisions to the waterfall."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.numbers import total
from tallyfall.functions.predicates import all_not_null
from tallyfall.operators.changes import (
    is_delete,
    merge_into,
    quarantine_corrections,
    upsert_latest_changes,
    split_corrections,
)
from tallyfall.operators.cleaning import with_fiscal_year
from tallyfall.operators.joins import union_all
from tallyfall.operators.periods import collect_distinct_periods, filter_by_fiscal_years
from tallyfall.operators.waterfall import (
    WATERFALL,
    get_unpriced_sales,
    get_sales_waterfall,
)
from tallyfall.schemas import (
    CORRECTIONS,
    PRICE_REVISIONS,
    PRICES,
    PRODUCT_YEAR,
    SALE_KEY,
    SALES,
)
from tallyfall.sources import PathOrTables, open_tables
from tallyfall.sources.base import Tables
from tallyfall.sources.scratch import materialize
from tallyfall.sources.store import PendingSnapshot, TableStore

APPLIED_CORRECTIONS = "applied_corrections"
APPLIED_REVISIONS = "applied_revisions"

_RESTATED_AMOUNTS = ("gross_sales", "net_profit")


def merge_sales_corrections(
    spark: SparkSession, data: PathOrTables, output: str | None = None
) -> DataFrame:
    """Merge the corrections log into the stored sales table and return the updated table.

    The first run stores a narrow working copy of sales. For each key, the latest valid correction replaces or
    deletes all matching rows; upserted rows carry their ``change_id``. The store tracks applied changes, so the log
    can be loaded in full, loaded incrementally or replayed, and an older change never overwrites a newer one.
    """
    tables = open_tables(spark, data)
    valid_df, invalid_df = split_corrections(tables[CORRECTIONS])
    changes_df = with_fiscal_year(valid_df.drop("note"))
    store = TableStore(spark, output)
    if SALES not in store.current():
        with store.publish() as snapshot:
            initial_sales_df = get_unpriced_sales(tables).withColumn(
                "change_id", F.lit(None).cast("bigint")
            )
            snapshot.write(SALES, initial_sales_df, "fiscal_year")

    with store.publish() as snapshot:
        quarantine_corrections(snapshot, invalid_df)
        latest_df = upsert_latest_changes(
            snapshot,
            APPLIED_CORRECTIONS,
            changes_df,
            SALE_KEY,
            "changed_at",
            "change_id",
        )
        years = collect_distinct_periods(latest_df, "fiscal_year")
        merge_into(
            snapshot,
            SALES,
            latest_df.select(*SALE_KEY),
            latest_df.where(~is_delete()),
            "fiscal_year",
            years,
        )
    return snapshot[SALES]


def restate_pnl_for_prices(
    spark: SparkSession, data: PathOrTables, output: str | None = None
) -> DataFrame:
    """Upsert revised list prices and recompute the stored waterfall rows for the affected products and years.

    The first run stores the prices and the waterfall as booked. For each revised key with sales, returns the latest
    revision along with gross sales and net profit, both as booked and as restated.
    """
    tables = open_tables(spark, data)
    change_log_df = tables[PRICE_REVISIONS]
    store = TableStore(spark, output)
    if WATERFALL not in store.current():
        with store.publish() as snapshot:
            booked_tables = {
                WATERFALL: get_sales_waterfall(tables),
                PRICES: tables[PRICES],
            }
            snapshot.write_all(
                booked_tables, dict.fromkeys(booked_tables, "fiscal_year")
            )
            snapshot.notes["booked_version"] = snapshot.version

    with store.publish() as snapshot:
        valid_df = change_log_df.where(all_not_null(*change_log_df.columns))
        latest_df = upsert_latest_changes(
            snapshot,
            APPLIED_REVISIONS,
            valid_df,
            PRODUCT_YEAR,
            "revised_at",
            "revision_id",
        )
        _restate(snapshot, tables, latest_df)

    revisions_df = snapshot[APPLIED_REVISIONS].select(
        *PRODUCT_YEAR, "revision_id", F.col("gross_price").alias("new_price")
    )
    versions = {
        "before": store.at_version(snapshot.notes["booked_version"])[WATERFALL],
        "after": snapshot[WATERFALL],
    }
    amounts_df = union_all(
        df.select(
            *PRODUCT_YEAR,
            *(F.col(name).alias(f"{name}_{suffix}") for name in _RESTATED_AMOUNTS),
        )
        for suffix, df in versions.items()
    )
    sum_exprs = each(
        total, (f"{name}_{suffix}" for name in _RESTATED_AMOUNTS for suffix in versions)
    )
    revised_years_df = amounts_df.where(
        F.col("fiscal_year").isin(collect_distinct_periods(revisions_df, "fiscal_year"))
    )
    return revisions_df.join(
        revised_years_df.groupBy(*PRODUCT_YEAR).agg(*sum_exprs), PRODUCT_YEAR
    )


def _restate(
    snapshot: PendingSnapshot, tables: Tables, new_prices_df: DataFrame
) -> None:
    """Merge revised prices and their recomputed waterfall rows. Fiscal years without revisions are not read."""
    keys_df = new_prices_df.select(*PRODUCT_YEAR)
    years = collect_distinct_periods(new_prices_df, "fiscal_year")
    if not years:
        return
    filtered_tables = filter_by_fiscal_years(tables, years)
    affected_sales_df = materialize(
        get_unpriced_sales(filtered_tables).join(keys_df, PRODUCT_YEAR, "left_semi")
    )
    restated_df = get_sales_waterfall(
        ChainMap({SALES: affected_sales_df, PRICES: new_prices_df}, filtered_tables)
    )
    merge_into(snapshot, PRICES, keys_df, new_prices_df, "fiscal_year", years)
    merge_into(snapshot, WATERFALL, keys_df, restated_df, "fiscal_year", years)
