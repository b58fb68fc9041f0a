"""Inventory planning: safety stock, replenishment orders and stock turnover."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfall.functions.dates import (
    MONTHS_PER_YEAR,
    first_day,
    fiscal_year,
    month_index,
)
from tallyfall.functions.money import multiply, sum_of_ticks, to_scaled_integer
from tallyfall.functions.numbers import WIDE_INTEGER, as_double, or_zero, ratio, total
from tallyfall.functions.predicates import all_not_null
from tallyfall.operators.joins import union_all
from tallyfall.operators.lookups import (
    lookup_table,
    get_min_per_key,
    get_product_categories,
)
from tallyfall.operators.series import (
    get_latest_sales_month,
    monthly_rows,
    aggregate_sales_and_forecasts,
)
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import (
    FORECASTS,
    LEAD_TIMES,
    PRODUCT_YEAR,
    PRODUCTS,
    SALES,
    STOCK,
    UNIT_COSTS,
)
from tallyfall.sources import PathOrTables
from tallyfall.sources.base import Tables

DAYS_PER_MONTH = 30


def safety_stock(
    spark: SparkSession,
    data: PathOrTables,
    service_level: float = 0.95,
    lead_months: float = 1.0,
) -> DataFrame:
    """Return the safety stock each product needs to cover its lead time with probability ``service_level``.

    The estimate uses the forecast error (sales minus forecast) over the review period, the twelve months up to the
    latest sale. Monthly errors are assumed to be independent and normally distributed. Safety stock covers their
    mean plus the service level's z-score times their standard deviation, floored at zero. A month with neither
    sales nor a forecast has zero error.

    As of the end of the review period, ``lead_time_days`` is the maximum on the latest date with a positive lead
    time, and ``on_hand_quantity`` is the minimum on the latest date with a stock count. A missing lead time falls
    back to ``lead_months``. ``at_risk`` flags on-hand stock below safety stock, and is null if the lead time or
    the on-hand quantity is missing.
    """
    tables = open_raw_tables(spark, data)
    return _compute_safety_stock(
        tables, _get_review_end_month(spark, tables), service_level, lead_months
    ).drop("lot_size")


def replenishment_plan(
    spark: SparkSession, data: PathOrTables, service_level: float = 0.95
) -> DataFrame:
    """Plan orders in whole lots so that each month in the forecast horizon closes at or above safety stock.

    Only products with a known lead time and on-hand quantity are included. ``order_by`` is the month start minus
    the lead time. An order due before the plan starts is flagged ``is_overdue`` but still counts towards its month.
    """
    tables = open_raw_tables(spark, data)
    end_month = _get_review_end_month(spark, tables)
    horizon = (
        tables[FORECASTS]
        .where(all_not_null("forecast_quantity"))
        .agg(month_index(F.max("date")))
        .first()[0]
    )
    plan_months = F.lit(list(range(end_month + 1, (horizon or end_month) + 1))).cast(
        "array<int>"
    )
    demand_df = (
        tables[FORECASTS]
        .where(F.col("date") >= first_day(F.lit(end_month + 1)))
        .transform(monthly_rows, ["product_code"], "forecast_quantity")
        .groupBy("product_code", "month")
        .agg(F.sum("forecast_quantity").alias("planned"))
    )

    # Demand is non-negative, so cumulative orders never decrease and each month's order is the increment.
    product_window = Window.partitionBy("product_code").orderBy("month")
    lot_size = F.col("lot_size")
    demand_units = F.col("demand_units")
    cumulative_orders = F.col("ordered")
    shortfall = F.greatest(F.col("safety_units") - F.col("left"), F.lit(0))
    order_units = cumulative_orders - or_zero(
        F.lag(cumulative_orders).over(product_window)
    )
    closing_units = F.col("left") + cumulative_orders
    order_deadline = F.when(
        order_units > 0, F.date_sub(first_day("month"), "lead_time_days")
    )
    return (
        _compute_safety_stock(tables, end_month, service_level)
        .where(all_not_null("at_risk"))
        .withColumn("month", F.explode(plan_months))
        .join(demand_df, ["product_code", "month"], "left")
        .withColumn("demand_units", F.greatest("planned", F.lit(0)))
        .withColumn(
            "left", F.col("on_hand_quantity") - F.sum(demand_units).over(product_window)
        )
        .withColumn("ordered", shortfall + F.pmod(-shortfall, lot_size))
        .select(
            "product_code",
            first_day("month").alias("month_start"),
            "lead_time_days",
            lot_size,
            "safety_units",
            (closing_units - order_units + demand_units).alias("opening_units"),
            demand_units,
            order_units.alias("order_units"),
            closing_units.alias("closing_units"),
            order_deadline.alias("order_by"),
            (order_deadline < first_day(F.lit(end_month + 1)))
            .eqNullSafe(True)
            .alias("is_overdue"),
        )
    )


def stock_turnover(
    spark: SparkSession, data: PathOrTables, idle_months: int = 6
) -> DataFrame:
    """Return the average stock value at unit cost, idle stock value and turnover per category and fiscal year.

    A month's stock is the minimum quantity on its latest count date, floored at zero. Months without a stock count
    or unit cost are excluded. Stock is idle if the product had no sales in the trailing ``idle_months``, including
    the current month.
    """
    tables = open_raw_tables(spark, data)
    stock_df = tables[STOCK].where(
        all_not_null("date", "product_code", "on_hand_quantity")
    )
    sales_df = monthly_rows(tables[SALES], ["product_code"], "sold_quantity")
    input_dfs = [stock_df.withColumn("month", month_index("date")), sales_df]
    trailing_window = (
        Window.partitionBy("product_code")
        .orderBy("month")
        .rangeBetween(1 - idle_months, 0)
    )
    monthly_df = (
        union_all(input_dfs)
        .groupBy("product_code", "month")
        .agg(
            _latest_on_hand_quantity(),
            F.sum("sold_quantity").alias("sold"),
            F.max("sold_quantity").alias("largest"),
        )
        .withColumn("is_idle", or_zero(F.max("largest").over(trailing_window)) <= 0)
        .withColumn("fiscal_year", fiscal_year(first_day("month")))
        .where(all_not_null("on_hand_quantity"))
    )

    def sum_cost(units: Column) -> Column:
        return as_double(
            or_zero(
                sum_of_ticks(
                    multiply(to_scaled_integer(F.col("manufacturing_cost")), units),
                    decimals=10,
                )
            )
        )

    stock_units = F.greatest("on_hand_quantity", F.lit(0))
    month_count = F.size(F.collect_set("month"))
    return (
        monthly_df.join(
            get_min_per_key(
                lookup_table(tables, UNIT_COSTS), PRODUCT_YEAR, "manufacturing_cost"
            ),
            PRODUCT_YEAR,
        )
        .join(get_product_categories(tables[PRODUCTS]), "product_code")
        .groupBy("category", "fiscal_year")
        .agg(
            month_count.alias("counted_months"),
            (sum_cost(stock_units) / month_count).alias("average_stock_value"),
            (sum_cost(F.when(F.col("is_idle"), stock_units)) / month_count).alias(
                "idle_stock_value"
            ),
            sum_cost(F.col("sold")).alias("cost_of_sales"),
        )
        .withColumn("stock_turns", ratio("cost_of_sales", "average_stock_value"))
    )


def _get_review_end_month(spark: SparkSession, tables: Tables) -> int:
    return (
        spark.range(1)
        .select(or_zero(get_latest_sales_month(tables[SALES], ["product_code"])))
        .first()[0]
    )


def _latest_on_hand_quantity() -> Column:
    """Return an aggregate expression for the minimum ``on_hand_quantity`` on the latest date where it is non-null."""
    sort_key = F.when(
        all_not_null("on_hand_quantity"),
        F.struct(-F.unix_date("date"), "on_hand_quantity"),
    )
    return F.min(sort_key)["on_hand_quantity"].alias("on_hand_quantity")


def _compute_safety_stock(
    tables: Tables, end_month: int, service_level: float, lead_months: float = 1.0
) -> DataFrame:
    error = (or_zero("sold_quantity") - or_zero("forecast_quantity")).cast(WIDE_INTEGER)
    totals_df = (
        aggregate_sales_and_forecasts(tables, ["product_code"])
        .where(F.col("month").between(end_month - MONTHS_PER_YEAR + 1, end_month))
        .groupBy("product_code")
        .agg(
            total("sold_quantity").alias("sold"),
            F.sum(error).alias("sum"),
            F.sum(error * error).alias("squares"),
        )
    )
    before_cutoff = F.col("date") < first_day(F.lit(end_month + 1))
    stock_df = (
        tables[STOCK]
        .where(before_cutoff)
        .groupBy("product_code")
        .agg(_latest_on_hand_quantity())
    )
    lot_size = F.greatest("lot_size", F.lit(1)).alias("lot_size")
    supplier_terms_df = (
        tables[LEAD_TIMES]
        .where(before_cutoff & (F.col("lead_time_days") > 0))
        .groupBy("product_code")
        .agg(F.max(F.struct("date", "lead_time_days", lot_size)).alias("terms"))
        .select("product_code", "terms.lead_time_days", "terms.lot_size")
    )

    variance_numerator = F.col("squares") * MONTHS_PER_YEAR - F.col("sum") * F.col(
        "sum"
    )
    mean = as_double("sum") / MONTHS_PER_YEAR
    stddev = F.sqrt(
        as_double(variance_numerator) / (MONTHS_PER_YEAR * (MONTHS_PER_YEAR - 1))
    )
    lead_time = F.coalesce(F.col("lead_time_days") / DAYS_PER_MONTH, F.lit(lead_months))
    required_units = mean * lead_time + stddev * NormalDist().inv_cdf(
        service_level
    ) * F.sqrt(lead_time)
    # Round before ceil so that floating-point error does not push a whole number up by one unit.
    safety_units = F.ceil(F.greatest(F.round(required_units, 9), F.lit(0.0)))
    return (
        totals_df.join(supplier_terms_df, "product_code", "left")
        .join(stock_df, "product_code", "left")
        .select(
            "product_code",
            (F.col("sold") / MONTHS_PER_YEAR).alias("monthly_units"),
            mean.alias("mean_excess"),
            stddev.alias("excess_stddev"),
            safety_units.alias("safety_units"),
            "lead_time_days",
            "lot_size",
            "on_hand_quantity",
            F.when(
                all_not_null("lead_time_days"), F.col("on_hand_quantity") < safety_units
            ).alias("at_risk"),
        )
    )
