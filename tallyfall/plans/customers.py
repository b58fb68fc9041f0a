"""Profit and loss by geography and by customer."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.dates import first_day, month_index
from tallyfall.functions.money import sum_of_ticks
from tallyfall.functions.numbers import as_double, or_zero, percent, total
from tallyfall.functions.predicates import all_not_null, first_matching_label
from tallyfall.functions.text import or_unknown
from tallyfall.operators.cleaning import normalize_fact
from tallyfall.operators.lookups import get_market_geography, get_product_categories
from tallyfall.operators.ranking import top_k_per_group
from tallyfall.operators.series import fill_missing_months
from tallyfall.operators.totals import aggregate_waterfall
from tallyfall.operators.waterfall import open_raw_tables, get_sales_waterfall
from tallyfall.schemas import CUSTOMER_YEAR, MARKETS, PRODUCTS, SALE_KEY, SALES
from tallyfall.sources import PathOrTables, open_tables
from tallyfall.sources.scratch import materialize

_GEOGRAPHY = ["region", "sub_zone", "market"]
_REGIONAL_AMOUNTS = ("gross_sales", "net_sales", "cost_of_goods", "net_profit")


def regional_pnl_rollup(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return yearly profit and loss per market, with sub-zone and region subtotals and a company total.

    Missing geography values are labelled ``unknown``, and rolled-up levels are labelled ``all``.
    """
    tables = open_tables(spark, data)
    market_totals_df = (
        aggregate_waterfall(tables, _REGIONAL_AMOUNTS, by=["market"])
        .where(all_not_null("fiscal_year"))
        .groupBy("fiscal_year", "market")
        .agg(
            F.sum("pnl_rows").alias("pnl_rows"), *each(sum_of_ticks, _REGIONAL_AMOUNTS)
        )
        .join(get_market_geography(tables[MARKETS]), "market", "left")
        .withColumns({name: or_unknown(name) for name in _GEOGRAPHY})
    )
    grouping_sets = [
        ["fiscal_year", *_GEOGRAPHY[:depth]] for depth in range(len(_GEOGRAPHY) + 1)
    ]
    geo_level = first_matching_label(
        **{name: F.grouping(name) == 0 for name in reversed(_GEOGRAPHY)},
        total=F.lit(True),
    )
    agg_exprs = (as_double(total(name)).alias(name) for name in _REGIONAL_AMOUNTS)
    return (
        market_totals_df.groupingSets(grouping_sets, "fiscal_year", *_GEOGRAPHY)
        .agg(
            geo_level.alias("geo_level"),
            F.sum("pnl_rows").alias("pnl_rows"),
            *agg_exprs,
        )
        .fillna("all", _GEOGRAPHY)
        .select("fiscal_year", "geo_level", *_GEOGRAPHY, "pnl_rows", *_REGIONAL_AMOUNTS)
    )


def top_customers_per_market(
    spark: SparkSession, data: PathOrTables, k: int = 5
) -> DataFrame:
    """Return the top ``k`` customers by net sales per market and fiscal year, with their profit and market share."""
    market_year_keys = ["fiscal_year", "market"]
    customer_totals_df = materialize(
        aggregate_waterfall(
            open_tables(spark, data),
            ["net_sales", "net_profit"],
            by=["customer_code", "market"],
        )
        .where(all_not_null("market"))
        .groupBy(*market_year_keys, "customer_code")
        .agg(
            sum_of_ticks("net_sales").alias("net_sales"),
            or_zero(sum_of_ticks("net_profit")).alias("net_profit"),
        )
        .where(all_not_null("net_sales"))
    )
    market_totals_df = customer_totals_df.groupBy(*market_year_keys).agg(
        F.sum("net_sales").alias("market_sales")
    )
    top_customers_df = top_k_per_group(
        customer_totals_df,
        market_year_keys,
        [F.desc("net_sales"), "customer_code"],
        k,
        "customer_position",
    )
    return top_customers_df.join(market_totals_df, market_year_keys).select(
        *market_year_keys,
        "customer_position",
        "customer_code",
        as_double("net_sales").alias("net_sales"),
        as_double("net_profit").alias("net_profit"),
        percent("net_sales", "market_sales").alias("market_share_pct"),
    )


def fiscal_year_to_date(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return monthly and fiscal year-to-date (from September) net sales per customer, with year-over-year growth."""
    monthly_df = (
        aggregate_waterfall(
            open_tables(spark, data), ["net_sales"], by=["customer_code", "month"]
        )
        .where("is_complete")
        .groupBy(*CUSTOMER_YEAR, "month")
        .agg(sum_of_ticks("net_sales").alias("sales"))
        .repartition("customer_code")
    )
    ytd_df = monthly_df.withColumn(
        "to_date",
        F.sum("sales").over(Window.partitionBy(*CUSTOMER_YEAR).orderBy("month")),
    )

    prior_year_window = (
        Window.partitionBy("customer_code")
        .orderBy("month")
        .rangeBetween(Window.unboundedPreceding, -12)
    )

    def get_prior_year_value(name: str) -> Column:
        return F.last(name).over(prior_year_window)

    prior_ytd = or_zero(
        F.when(
            get_prior_year_value("fiscal_year") == F.col("fiscal_year") - 1,
            get_prior_year_value("to_date"),
        )
    )
    growth_pct = F.when(
        F.col("prior") > 0, percent(F.col("to_date") - F.col("prior"), "prior")
    )
    return ytd_df.withColumn("prior", prior_ytd).select(
        "customer_code",
        first_day("month").alias("month_start"),
        "fiscal_year",
        as_double("sales").alias("net_sales"),
        as_double("to_date").alias("ytd_net_sales"),
        as_double("prior").alias("prior_ytd_net_sales"),
        growth_pct.alias("growth_pct"),
    )


def customer_category_lists(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return a comma-separated list of purchased categories per customer and fiscal year, by units descending."""
    tables = open_raw_tables(spark, data)
    return (
        normalize_fact(tables[SALES].where(all_not_null(*SALE_KEY)))
        .groupBy(*CUSTOMER_YEAR, "product_code")
        .agg(F.sum("sold_quantity").alias("sold_quantity"))
        .join(get_product_categories(tables[PRODUCTS]), "product_code")
        .groupBy(*CUSTOMER_YEAR, "category")
        .agg(total(F.col("sold_quantity") * F.col("listings")).alias("units"))
        .groupBy(*CUSTOMER_YEAR)
        .agg(
            F.count("*").cast("int").alias("category_count"),
            F.expr(
                "listagg(category, ',') WITHIN GROUP (ORDER BY units DESC, category)"
            ).alias("category_list"),
        )
    )


def customer_cohort_retention(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return active, lapsed and reactivated customer counts, retention and net sales per cohort and month.

    A customer is active in any month with a positive-quantity sale, and their cohort is their first active month.
    Net sales also count for inactive customers, so they include months with only returns.
    """
    month = F.col("month")
    cohort = F.col("cohort")
    is_active = F.col("active")
    sales_df = get_sales_waterfall(open_tables(spark, data)).where(
        all_not_null("date", "customer_code")
    )
    monthly_df = sales_df.groupBy(
        "customer_code", month_index("date").alias("month")
    ).agg(
        (F.count_if(F.col("sold_quantity") > 0) > 0).alias("active"),
        F.sum("net_sales").alias("net_sales"),
    )
    customer_window = Window.partitionBy("customer_code").orderBy("month")
    was_active = (
        F.lag(F.when(is_active, month)).over(customer_window).eqNullSafe(month - 1)
    )
    agg_exprs = {
        "active_customers": F.count_if(is_active),
        "returned_customers": F.count_if(
            is_active & ~F.col("was_active") & (month > cohort)
        ),
        "net_sales": total("net_sales"),
    }
    cohort_metrics_df = materialize(
        monthly_df.withColumns(
            {
                "cohort": F.min(F.when(is_active, month)).over(customer_window),
                "was_active": was_active,
            }
        )
        .where(all_not_null("cohort"))
        .groupBy("cohort", "month")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )

    active_count = F.col("active_customers")
    reactivated_count = F.col("returned_customers")
    last_active_month = F.lit(
        cohort_metrics_df.where(active_count > 0).agg(F.max("month")).first()[0]
    ).cast("int")
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = F.first(active_count).over(cohort_window)
    return fill_missing_months(
        cohort_metrics_df.where(month <= last_active_month),
        "cohort",
        list(agg_exprs),
        last_active_month,
    ).select(
        first_day("cohort").alias("cohort_month"),
        first_day("month").alias("month_start"),
        cohort_size.alias("cohort_customers"),
        active_count,
        or_zero(
            F.lag(active_count).over(cohort_window) + reactivated_count - active_count
        ).alias("lapsed_customers"),
        reactivated_count,
        percent(active_count, cohort_size).alias("retention_pct"),
        "net_sales",
    )
