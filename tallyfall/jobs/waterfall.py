"""Jobs that maintain the stored waterfall: validated publish, fixed-point backfill and incremental monthly load."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.dates import month_end, month_start
from tallyfall.functions.measures import MEASURES
from tallyfall.functions.money import deduct, to_money
from tallyfall.functions.numbers import total
from tallyfall.functions.predicates import all_not_null, any_of, first_matching_label
from tallyfall.operators.joins import (
    fits_broadcast,
    reset_output_partitioning,
    estimate_key_counts,
    compute_salt_counts,
)
from tallyfall.operators.lookups import (
    LOOKUPS,
    join_lookups,
    lookup_table,
    get_min_per_key,
    get_min_prices,
)
from tallyfall.operators.periods import filter_by_date_range
from tallyfall.operators.reconciliation import validate_row_counts
from tallyfall.operators.waterfall import (
    WATERFALL,
    get_unpriced_sales,
    get_sales_waterfall,
    with_rates,
)
from tallyfall.schemas import (
    CUSTOMER_YEAR,
    CUSTOMERS,
    FREIGHT,
    POST_INVOICE,
    PRE_INVOICE,
    PRICES,
    SALE_KEY,
    SALES,
)
from tallyfall.sources import PathOrTables, open_tables
from tallyfall.sources.base import Tables
from tallyfall.sources.store import TableStore, get_quarantine_table_name

_VALIDATED_AMOUNTS = ("gross_sales", "net_sales", "cost_of_goods", "net_profit")


def validated_sales_pnl(
    spark: SparkSession, data: PathOrTables, output: str | None = None
) -> DataFrame:
    """Publish a waterfall with exactly one row per sale, and quarantine the sales that cannot be priced safely.

    Identical lookup rows are deduplicated. Returns every sale with its ``status``: ``ok``, ``incomplete_row``, or
    ``missing`` or ``conflict`` together with the first ``failed_lookup``. Only ``ok`` rows have amounts.
    """
    tables = open_tables(spark, data)
    sales_df = get_unpriced_sales(tables)
    key_stats = estimate_key_counts(
        sales_df.select(F.xxhash64(*SALE_KEY).alias("sale_key")), "sale_key"
    )
    lookups = _deduplicate_lookups(tables, sales_are_crowded=bool(key_stats.crowded))

    is_complete = all_not_null(*SALE_KEY, "sold_quantity")
    conflict_flags = {name: F.col(f"{name}_conflict") for name in LOOKUPS}
    lookup_errors = {
        name: first_matching_label(missing=flag.isNull(), conflict=flag)
        for name, flag in conflict_flags.items()
    }
    lookup_status = F.coalesce(*lookup_errors.values(), F.lit("ok"))
    failed_lookup = first_matching_label(
        **{name: error.isNotNull() for name, error in lookup_errors.items()}
    )
    is_valid = F.col("status") == "ok"
    flagged_df = (
        reset_output_partitioning(join_lookups(sales_df, lookups))
        .withColumn(
            "status", F.when(is_complete, lookup_status).otherwise("incomplete_row")
        )
        .select(
            *sales_df.columns,
            "status",
            F.when(is_complete & ~is_valid, failed_lookup).alias("failed_lookup"),
            *(
                F.when(is_valid, MEASURES[name].amount()).alias(name)
                for name in _VALIDATED_AMOUNTS
            ),
        )
    )
    with TableStore(spark, output).publish() as snapshot:
        snapshot.write_with_quarantine(WATERFALL, flagged_df, ~is_valid, "fiscal_year")
        published_df = snapshot[WATERFALL]
        quarantined_df = snapshot[get_quarantine_table_name(WATERFALL)]
        validate_row_counts(
            "accepted and quarantined sales",
            key_stats.rows,
            published_df,
            quarantined_df,
        )
    return published_df.unionByName(quarantined_df).drop("fiscal_year")


def _deduplicate_lookups(tables: Tables, sales_are_crowded: bool) -> Tables:
    """Deduplicate each lookup by join key, add a ``<name>_conflict`` flag, and arrange the joins to reduce shuffling."""
    lookups = {name: _deduplicate_by_key(tables, name) for name in LOOKUPS}
    deductions_df = _valid_lookup_rows(tables, POST_INVOICE)
    if not sales_are_crowded and compute_salt_counts(deductions_df, SALE_KEY) is None:
        lookups[POST_INVOICE] = _deduplicate_in_join_shuffle(
            deductions_df, POST_INVOICE
        )
    lookups = with_rates(lookups, _VALIDATED_AMOUNTS)
    # Sales without a pre-invoice discount fail that lookup first, so customers and freight can be pre-joined to it.
    if not fits_broadcast(lookups[PRE_INVOICE]):
        delivery_lookups = {name: lookups.pop(name) for name in (CUSTOMERS, FREIGHT)}
        lookups[PRE_INVOICE] = join_lookups(lookups[PRE_INVOICE], delivery_lookups)
    return lookups


def _valid_lookup_rows(tables: Tables, name: str) -> DataFrame:
    join_keys, value_cols, _ = LOOKUPS[name]
    return lookup_table(tables, name).where(all_not_null(*join_keys, *value_cols))


def _deduplicate_by_key(tables: Tables, name: str) -> DataFrame:
    join_keys, value_cols, _ = LOOKUPS[name]
    has_conflict = any_of(F.min(column) != F.max(column) for column in value_cols)
    deduplicated_df = (
        _valid_lookup_rows(tables, name)
        .groupBy(*join_keys)
        .agg(*each(F.min, value_cols), has_conflict.alias(f"{name}_conflict"))
    )
    return reset_output_partitioning(deduplicated_df)


def _deduplicate_in_join_shuffle(valid_df: DataFrame, name: str) -> DataFrame:
    """Like ``_deduplicate_by_key``, but share the next join's shuffle and sort, which prevents splitting skewed keys."""
    join_keys, value_cols, _ = LOOKUPS[name]
    ordered_window = Window.partitionBy(*join_keys).orderBy(*value_cols)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_conflict = any_of(
        F.col(column) != F.last(column).over(unbounded_window) for column in value_cols
    )
    ranked_df = valid_df.withColumns(
        {
            f"{name}_conflict": has_conflict,
            "position": F.row_number().over(ordered_window),
        }
    )
    return ranked_df.where(F.col("position") == 1).drop("position")


def backfill_fixed_point_sales(
    spark: SparkSession, data: PathOrTables, output: str | None = None
) -> DataFrame:
    """Backfill gross, net invoice and net sale amounts as decimal(22,10) in the stored sales table, and return it.

    The first run writes a narrow working copy of sales; later runs recompute its three amount columns.
    """
    tables = open_tables(spark, data)
    store = TableStore(spark, output)
    if SALES not in store.current():
        with store.publish() as snapshot:
            snapshot.write(SALES, get_unpriced_sales(tables), "fiscal_year")
    with store.publish() as snapshot:
        existing_df = snapshot[SALES]
        snapshot.write(
            SALES, with_fixed_point_amounts(existing_df, tables), "fiscal_year"
        )
        validate_row_counts("backfilled sales", existing_df, snapshot[SALES])
    return snapshot[SALES]


def with_fixed_point_amounts(sales_df: DataFrame, tables: Tables) -> DataFrame:
    """Add or replace the three amount columns. Each is rounded to ten decimal places before the next uses it.

    Duplicate lookup keys resolve to the lowest price or rate to avoid join fan-out. An amount is null if a
    lookup has no match or if it overflows the decimal type.
    """
    post_invoice_df = lookup_table(tables, POST_INVOICE).withColumn(
        "post_invoice_pct", F.col("discounts_pct") + F.col("other_deductions_pct")
    )
    lookups = {
        POST_INVOICE: get_min_per_key(post_invoice_df, SALE_KEY, "post_invoice_pct"),
        PRE_INVOICE: get_min_per_key(
            lookup_table(tables, PRE_INVOICE), CUSTOMER_YEAR, "pre_invoice_discount_pct"
        ),
        PRICES: get_min_prices(tables),
    }
    gross = F.col("gross_sale")
    priced_df = (
        join_lookups(sales_df, lookups)
        .withColumn(
            "gross_sale", to_money(F.col("sold_quantity") * F.col("gross_price"))
        )
        .withColumn(
            "net_invoice_sale", deduct(gross, gross, F.col("pre_invoice_discount_pct"))
        )
        .withColumn(
            "net_sale",
            deduct(F.col("net_invoice_sale"), gross, F.col("post_invoice_pct")),
        )
    )
    return priced_df.select(
        *dict.fromkeys(
            [*sales_df.columns, "gross_sale", "net_invoice_sale", "net_sale"]
        )
    )


@dataclass(frozen=True)
class Load:
    """An incremental load of the full calendar months from ``first`` to ``last``. None means unbounded."""

    number: int
    first: datetime.date | None = None
    last: datetime.date | None = None
    undated: bool = False

    @property
    def first_day(self) -> datetime.date | None:
        """The first day covered."""
        return self.first and self.first.replace(day=1)

    @property
    def last_day(self) -> datetime.date | None:
        """The last day covered."""
        return self.last and month_end(self.last)

    def covers(self, month: str | None) -> bool:
        """Return whether the load overwrites the month starting on this ISO date. None is the null-date partition."""
        if month is None:
            return self.undated
        return (
            str(self.first_day or datetime.date.min)
            <= month
            <= str(self.last_day or datetime.date.max)
        )


# Load all history up to the end of 2021, then reload the open fiscal year from its start.
DEFAULT_LOADS = (
    Load(1, last=datetime.date(2021, 12, 31), undated=True),
    Load(2, first=datetime.date(2021, 9, 1)),
)


def incremental_pnl_load(
    spark: SparkSession,
    data: PathOrTables,
    output: str | None = None,
    loads: Sequence[Load] = DEFAULT_LOADS,
) -> DataFrame:
    """Update the stored waterfall by reloading ranges of monthly partitions. Loads may overlap or repeat.

    Returns, for each stored month, the load that last wrote it and its row count, gross sales and net profit.
    """
    tables = open_tables(spark, data)
    store = TableStore(spark, output)
    for load in loads:
        load_months(store, tables, load)
    return (
        store.current()[WATERFALL]
        .groupBy("month_start", "load_number")
        .agg(
            F.count("*").alias("pnl_rows"), *each(total, ("gross_sales", "net_profit"))
        )
    )


def load_months(store: TableStore, tables: Tables, load: Load) -> None:
    """Overwrite the monthly partitions covered by ``load``, reading only those months' sales and deductions."""
    waterfall_df = get_sales_waterfall(
        filter_by_date_range(tables, load.first_day, load.last_day, load.undated)
    )
    batch_df = waterfall_df.withColumns(
        {"load_number": F.lit(load.number), "month_start": month_start("date")}
    )
    with store.publish() as snapshot:
        # Rebalance to avoid writing one small file per task per month, and to split large months across tasks.
        snapshot.replace_partitions(
            WATERFALL,
            batch_df.hint("rebalance", "month_start"),
            "month_start",
            load.covers,
        )
