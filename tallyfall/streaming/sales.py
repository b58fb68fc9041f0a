"""Streaming tables built from incoming sales. The lookup tables in ``data`` are static while a query runs."""

import datetime
from collections.abc import Callable, Iterator
from functools import cached_property

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.dates import in_periods, month_start
from tallyfall.functions.money import sum_of_ticks
from tallyfall.functions.numbers import as_double
from tallyfall.functions.predicates import all_not_null
from tallyfall.operators.cleaning import normalize_fact
from tallyfall.operators.joins import (
    KeyCounts,
    is_broadcastable_by_count,
    build_skewed_key_predicate,
    fits_broadcast,
    estimate_key_counts_by,
    semi_join,
    prefilter_by_keys,
    union_all,
)
from tallyfall.operators.lookups import LOOKUPS, lookup_table, get_product_categories
from tallyfall.operators.periods import collect_distinct_periods, make_empty_tables
from tallyfall.operators.reconciliation import observe_row_count, column_or_null
from tallyfall.operators.totals import (
    matches,
    aggregate_lookup,
    aggregate_yearly_quantities,
)
from tallyfall.operators.waterfall import WATERFALL, get_sales_waterfall
from tallyfall.schemas import (
    FORECASTS,
    FREIGHT,
    POST_INVOICE,
    PRICES,
    PRODUCT_YEAR,
    PRODUCTS,
    SALE_KEY,
    SALES,
)
from tallyfall.session import clone_session
from tallyfall.sources import PathOrTables, open_tables
from tallyfall.sources.base import Tables, get_table_fingerprint
from tallyfall.sources.literals import create_local_dataframe
from tallyfall.sources.scratch import workspace
from tallyfall.sources.store import PendingSnapshot, TableStore
from tallyfall.streaming.runner import (
    LiveTable,
    UpsertSpec,
    start_table_stream,
    stage_by_month,
)

CATEGORY_REVENUE = "category_revenue"
CATEGORY_TOTALS = "category_totals"
OVERRUNS = "forecast_overruns"
MONTHLY_PLAN = "monthly_plan"

_TOTALS_SCHEMA = (
    "fiscal_year int, category string, sales_rows bigint, gross_sales decimal(38,10)"
)
_YEAR_CATEGORY = ["fiscal_year", "category"]
_PRODUCT_MONTH = ["product_code", "month_start"]

_CUSTOMER_KEYED_LOOKUPS = [
    name for name, lookup in LOOKUPS.items() if "customer_code" in lookup.keys
]
# Lets a join skip the shuffle when its input is already partitioned by a subset of the join keys.
_COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

OVERRUN_UPSERTS = UpsertSpec(_PRODUCT_MONTH, deleted="excess_quantity IS NULL")


def stream_sales_pnl(
    sales: DataFrame,
    data: PathOrTables,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Compute the waterfall for each incoming sale and append it to a stored table.

    The post-invoice deductions are as large as the full sales table, so they are staged by month and each batch reads
    only its own months. Lookups larger than the batch are prefiltered by its join keys before any shuffle.
    """
    spark = sales.sparkSession
    tables = open_tables(spark, data)
    store = TableStore(spark, output)
    normalized_sales = normalize_fact(sales)
    lookups = {name: lookup_table(tables, name) for name in LOOKUPS}
    deductions = (
        lookups[POST_INVOICE]
        .where(all_not_null(*SALE_KEY))
        .withColumn("month_start", month_start("date"))
    )
    staged_deductions = stage_by_month(
        store,
        POST_INVOICE,
        deductions,
        get_table_fingerprint(tables, POST_INVOICE),
        "customer_code",
    )
    static_lookups = _StaticLookups(lookups | {POST_INVOICE: staged_deductions})

    def append_waterfall(batch_df: DataFrame, snapshot: PendingSnapshot) -> None:
        with workspace(spark) as materialize:
            observation = Observation()
            materialized_df = materialize(observe_row_count(observation, batch_df))
            for split_tables in _split_batch(
                materialized_df, observation.get["rows"], static_lookups, materialize
            ):
                snapshot.append(
                    WATERFALL, get_sales_waterfall(split_tables), "fiscal_year"
                )

    schema = get_sales_waterfall(
        make_empty_tables(lookups)
        | {SALES: create_local_dataframe(spark, [], normalized_sales.schema)}
    ).schema
    return start_table_stream(
        normalized_sales, store, {WATERFALL: schema}, append_waterfall, trigger_interval
    )


class _StaticLookups:
    """Lookup tables for a running query. They are static, so their statistics are computed lazily and cached."""

    def __init__(self, lookups: Tables):
        self._lookups = lookups
        self._monthly_counts: dict[datetime.date, KeyCounts] = {}

    def tables(self, months: list[datetime.date]) -> Tables:
        """Return the lookups, with post-invoice deductions filtered to the given months."""
        return {
            **self._lookups,
            POST_INVOICE: self._lookups[POST_INVOICE].where(
                in_periods("month_start", months)
            ),
        }

    def counts(self, months: list[datetime.date]) -> dict[str, KeyCounts]:
        """Return the estimated row count and hot customer keys for each lookup in ``tables(months)``."""
        if uncached_months := [
            month for month in months if month not in self._monthly_counts
        ]:
            estimates = estimate_key_counts_by(
                self.tables(uncached_months)[POST_INVOICE],
                "customer_code",
                "month_start",
            )
            self._monthly_counts |= {
                month: estimates.get(month, KeyCounts()) for month in uncached_months
            }
        return self._whole_counts | {
            POST_INVOICE: sum(
                (self._monthly_counts[month] for month in months), KeyCounts()
            )
        }

    @cached_property
    def _whole_counts(self) -> dict[str, KeyCounts]:
        unfiltered_lookups = {
            name: lookup
            for name, lookup in self._lookups.items()
            if name != POST_INVOICE
        }
        customer_keys = union_all(
            lookup.select(
                F.lit(name).alias("lookup"),
                column_or_null(lookup, "customer_code", "long"),
            )
            for name, lookup in unfiltered_lookups.items()
        )
        return dict.fromkeys(unfiltered_lookups, KeyCounts()) | estimate_key_counts_by(
            customer_keys, "customer_code", "lookup"
        )


def _split_batch(
    batch_df: DataFrame,
    row_count: int,
    static_lookups: _StaticLookups,
    materialize: Callable[[DataFrame], DataFrame],
) -> Iterator[Tables]:
    """Split a materialized batch into one or two sets of tables whose waterfalls together cover the batch.

    A large batch is repartitioned by customer once for all customer-keyed lookups. Only skewed customers, which
    would overload a task, are processed separately, through joins that Spark can split.
    """
    months = collect_distinct_periods(batch_df, month_start("date"))
    lookups = static_lookups.tables(months)
    tables = {**lookups, SALES: batch_df}
    large_lookups = [
        name
        for name, lookup in lookups.items()
        if name != FREIGHT and not fits_broadcast(lookup)
    ]
    if is_broadcastable_by_count(batch_df, row_count):
        broadcast_df = F.broadcast(batch_df)
        yield tables | {
            name: materialize(semi_join(tables[name], broadcast_df, LOOKUPS[name].keys))
            for name in large_lookups
        }
        return

    key_counts = static_lookups.counts(months)
    for name in large_lookups:
        if key_counts[name].rows > row_count:
            tables[name] = prefilter_by_keys(
                tables[name], batch_df, LOOKUPS[name].keys, materialize, row_count
            )
    large_customer_lookups = [
        name
        for name in large_lookups
        if name in _CUSTOMER_KEYED_LOOKUPS and name != POST_INVOICE
    ]
    if not large_customer_lookups:
        yield tables
        return

    tables_to_split = [SALES, *_CUSTOMER_KEYED_LOOKUPS]
    is_skewed = build_skewed_key_predicate(
        [batch_df],
        "customer_code",
        [key_counts[name] for name in _CUSTOMER_KEYED_LOOKUPS],
    )
    if is_skewed is not None:
        skewed_tables = {
            name: tables[name].where(is_skewed) for name in tables_to_split
        }
        yield tables | skewed_tables | {
            name: materialize(skewed_tables[name]) for name in large_customer_lookups
        }
        tables |= {name: tables[name].where(~is_skewed) for name in tables_to_split}
    yield tables | {SALES: _repartition_by_customer(tables[SALES])}


def _repartition_by_customer(df: DataFrame) -> DataFrame:
    """Repartition by customer so that joins whose keys include the customer do not shuffle these rows again."""
    # A query runs in the session of its first DataFrame, so start the union from the cloned session.
    empty_df = create_local_dataframe(
        clone_session(df.sparkSession, _COPARTITION_SETTINGS), [], df.schema
    )
    return empty_df.limit(0).union(df).repartition("customer_code")


def stream_category_revenue(
    sales: DataFrame,
    data: PathOrTables,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain gross sales per category and fiscal year, and flag each year's top three categories.

    Each batch is aggregated by product before the price join, then added to the exact stored totals.
    """
    spark = sales.sparkSession
    tables = open_tables(spark, data)
    prices = aggregate_lookup(tables, PRICES).where(all_not_null("gross_price"))
    revenue = F.col("gross_price") * F.col("sold_quantity")
    listings = F.col("listings")

    def update_totals(batch_df: DataFrame, snapshot: PendingSnapshot) -> None:
        batch_totals = (
            aggregate_yearly_quantities(batch_df)
            .join(prices, PRODUCT_YEAR)
            .join(get_product_categories(tables[PRODUCTS]), "product_code")
            .groupBy(*_YEAR_CATEGORY)
            .agg(
                F.sum(F.col("sales_rows") * matches(PRICES) * listings).alias(
                    "sales_rows"
                ),
                sum_of_ticks(revenue * listings, decimals=10).alias("gross_sales"),
            )
        )
        sum_exprs = each(F.sum, ("sales_rows", "gross_sales"))
        snapshot.write(
            CATEGORY_TOTALS,
            snapshot[CATEGORY_TOTALS]
            .unionByName(batch_totals)
            .groupBy(*_YEAR_CATEGORY)
            .agg(*sum_exprs),
        )
        snapshot.write(
            CATEGORY_REVENUE, _with_top_three_flag(snapshot[CATEGORY_TOTALS])
        )

    empty_totals = create_local_dataframe(spark, [], _TOTALS_SCHEMA)
    schemas = {
        CATEGORY_REVENUE: _with_top_three_flag(empty_totals).schema,
        CATEGORY_TOTALS: empty_totals.schema,
    }
    projected_sales = sales.select("date", "product_code", "sold_quantity")
    return start_table_stream(
        projected_sales,
        TableStore(spark, output),
        schemas,
        update_totals,
        trigger_interval,
    )


def _with_top_three_flag(totals: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("fiscal_year").orderBy(F.desc("gross_sales"), "category")
    )
    return totals.withColumn("in_top_three", rank <= 3).withColumn(
        "gross_sales", as_double("gross_sales")
    )


def stream_forecast_overruns(
    sales: DataFrame,
    data: PathOrTables,
    output: str | None = None,
    trigger_interval: str | None = None,
    limit_pct: int = 150,
) -> LiveTable:
    """Maintain a table of the product-months whose sales exceed ``limit_pct`` percent of a positive forecast.

    Spark's state store holds the running total of units sold. Each batch checks and upserts only the product-months
    that it changed, using ``OVERRUN_UPSERTS``, so product returns can clear an alert.
    """
    spark = sales.sparkSession
    tables = open_tables(spark, data)
    store = TableStore(spark, output)
    forecasts = _aggregate_monthly_quantity(
        tables[FORECASTS], "forecast_quantity"
    ).where(F.col("forecast_quantity") > 0)
    rebalanced_forecasts = forecasts.hint("rebalance", "month_start")
    staged_forecasts = stage_by_month(
        store,
        MONTHLY_PLAN,
        rebalanced_forecasts,
        get_table_fingerprint(tables, FORECASTS),
        "product_code",
    )

    def update_alerts(changed_df: DataFrame, snapshot: PendingSnapshot) -> None:
        pruned_forecasts = staged_forecasts.where(
            in_periods(
                "month_start", collect_distinct_periods(changed_df, "month_start")
            )
        )
        with workspace(spark) as materialize:
            batch_forecasts = prefilter_by_keys(
                pruned_forecasts, changed_df, _PRODUCT_MONTH, materialize
            )
            overruns = _compute_forecast_overruns(
                changed_df, batch_forecasts, limit_pct
            )
            snapshot.append(
                OVERRUNS, OVERRUN_UPSERTS.stamped(overruns, snapshot.version)
            )

    monthly_sales = _aggregate_monthly_quantity(sales, "sold_quantity")
    schemas = {
        OVERRUNS: OVERRUN_UPSERTS.stamped(
            _compute_forecast_overruns(monthly_sales, staged_forecasts, limit_pct)
        ).schema
    }
    return start_table_stream(
        monthly_sales,
        store,
        schemas,
        update_alerts,
        trigger_interval,
        "update",
        OVERRUN_UPSERTS,
    )


def _aggregate_monthly_quantity(fact_df: DataFrame, quantity_column: str) -> DataFrame:
    return (
        fact_df.where(all_not_null("date", "product_code", quantity_column))
        .groupBy("product_code", month_start("date").alias("month_start"))
        .agg(F.sum(quantity_column).alias(quantity_column))
    )


def _compute_forecast_overruns(
    monthly_sales: DataFrame, forecasts: DataFrame, limit_pct: int
) -> DataFrame:
    """Join monthly sales to forecasts and add ``excess_quantity``, which is null unless sales exceed the limit."""
    actual = F.col("sold_quantity")
    forecast = F.col("forecast_quantity")
    excess = F.when(actual * 100 > forecast * limit_pct, actual - forecast)
    return monthly_sales.join(forecasts, _PRODUCT_MONTH).withColumn(
        "excess_quantity", excess
    )
