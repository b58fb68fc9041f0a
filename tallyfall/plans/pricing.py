"""Point-in-time list prices, price elasticity and discount uplift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfall.functions.dates import fiscal_month, fiscal_year, utc_date
from tallyfall.functions.numbers import (
    as_double,
    exceeds_rounding_error,
    ratio,
    normalize_negative_zero,
)
from tallyfall.functions.predicates import all_not_null
from tallyfall.operators.cleaning import normalize_fact
from tallyfall.operators.joins import join_summary, union_all
from tallyfall.operators.lookups import (
    lookup_table,
    get_min_per_key,
    get_min_prices,
    get_product_categories,
)
from tallyfall.operators.ranking import get_latest_per_key
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import (
    POST_INVOICE,
    PRICE_REVISIONS,
    PRICES,
    PRODUCT_CUSTOMER,
    PRODUCT_YEAR,
    PRODUCTS,
    SALE_KEY,
    SALES,
)
from tallyfall.sources import PathOrTables
from tallyfall.sources.base import Tables


def sales_at_month_end_price(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Value each sale at the list price as of the end of its month, in UTC.

    Uses the latest revision up to month end, falling back to the minimum list price. Each price key's history
    is collected into one short array, so the as-of lookup is a single equi-join for any number of revisions.
    """
    tables = open_raw_tables(spark, data)
    sales = normalize_fact(tables[SALES])
    effective_revision = F.get(
        F.filter(
            "timeline", lambda revision: revision["from_month"] <= fiscal_month("date")
        ),
        0,
    )
    priced_sales = join_summary(
        sales, _build_price_history(tables), PRODUCT_YEAR
    ).withColumn("known", effective_revision)
    return priced_sales.select(
        *sales.columns,
        "known.revision_id",
        F.col("known.gross_price").alias("known_price"),
        normalize_negative_zero(
            F.col("sold_quantity") * as_double("known.gross_price")
        ).alias("gross_sales"),
    )


def _build_price_history(tables: Tables) -> DataFrame:
    """Collect each fiscal month's latest revision per price key, newest first, with the list price as month 0."""
    revision_date = utc_date("revised_at")
    price_year = F.col("fiscal_year")
    from_month = F.when(fiscal_year(revision_date) < price_year, 1).when(
        fiscal_year(revision_date) == price_year, fiscal_month(revision_date)
    )
    revisions = tables[PRICE_REVISIONS].withColumn("from_month", from_month)
    valid_revisions = revisions.where(
        all_not_null(*PRODUCT_YEAR, "gross_price", "from_month")
    )
    latest_revisions = get_latest_per_key(
        valid_revisions, [*PRODUCT_YEAR, "from_month"], "revised_at", "revision_id"
    )
    price_entries = F.collect_list(F.struct("from_month", "revision_id", "gross_price"))
    return (
        union_all(
            [
                latest_revisions,
                get_min_prices(tables).withColumn("from_month", F.lit(0)),
            ]
        )
        .groupBy(*PRODUCT_YEAR)
        .agg(F.sort_array(price_entries, asc=False).alias("timeline"))
    )


def price_elasticity(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Estimate the elasticity of order size with respect to list price for each category.

    Mean order size is compared year over year for each product and customer. ``elasticity`` is the
    least-squares slope of the log change in order size on the log change in price. Both it and the
    intercept are null if all prices changed by the same proportion.
    """
    tables = open_raw_tables(spark, data)
    order_sizes = (
        normalize_fact(
            tables[SALES].where(all_not_null(*SALE_KEY) & (F.col("sold_quantity") > 0))
        )
        .groupBy(*PRODUCT_CUSTOMER, "fiscal_year")
        .agg(F.avg("sold_quantity").alias("order_size"))
    )
    prices = get_min_per_key(
        tables[PRICES].where(F.col("gross_price") > 0), PRODUCT_YEAR, "gross_price"
    )
    price_changes = _compute_yearly_log_change(
        prices, ["product_code"], "gross_price", "x"
    )
    observations = _compute_yearly_log_change(
        order_sizes, PRODUCT_CUSTOMER, "order_size", "y"
    ).join(
        price_changes.join(get_product_categories(tables[PRODUCTS]), "product_code"),
        PRODUCT_YEAR,
    )

    def has_variation(column: str) -> Column:
        return exceeds_rounding_error(F.max(column) - F.min(column), F.lit(1.0))

    return observations.groupBy("category").agg(
        F.count("*").alias("observations"),
        F.when(has_variation("x"), F.regr_slope("y", "x")).alias("elasticity"),
        F.when(has_variation("x"), F.regr_intercept("y", "x")).alias("intercept"),
        F.when(
            has_variation("x") & has_variation("y"),
            F.regr_slope("y", "x") * F.regr_slope("x", "y"),
        ).alias("r_squared"),
    )


def _compute_yearly_log_change(
    df: DataFrame, keys: list[str], value_column: str, output_column: str
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy("fiscal_year")
    is_consecutive = F.lag("fiscal_year").over(key_window) + 1 == F.col("fiscal_year")
    log_change = F.when(
        is_consecutive, F.log(ratio(value_column, F.lag(value_column).over(key_window)))
    )
    return df.select(
        "product_code", "fiscal_year", log_change.alias(output_column)
    ).where(all_not_null(output_column))


def discount_uplift(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Estimate each category's percentage uplift in units per percentage point of post-invoice discount.

    Log units are regressed on the discount with product-customer fixed effects, so large customers who
    always get large discounts don't confound the estimate. The slope is null if no pair's discount varies.
    """
    tables = open_raw_tables(spark, data)
    discounts = lookup_table(tables, POST_INVOICE).where(
        F.col("discounts_pct").between(0, 1)
    )
    observations = (
        union_all([tables[SALES].select(*SALE_KEY, "sold_quantity"), discounts])
        .where(all_not_null(*SALE_KEY))
        .groupBy(*SALE_KEY)
        .agg(
            F.log(F.sum("sold_quantity")).alias("y"),
            as_double(F.min("discounts_pct")).alias("x"),
        )
        .where(all_not_null("x", "y"))
    )
    discount_varies = F.min("x") < F.max("x")
    pair_stats = observations.groupBy(*PRODUCT_CUSTOMER).agg(
        F.count("*").alias("observations"),
        F.lit(1).alias("pair_count"),
        F.when(discount_varies, F.regr_sxy("y", "x")).alias("products"),
        F.when(discount_varies, F.regr_sxx("y", "x")).alias("squares"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("observations", "pair_count", "products", "squares")
    ]
    slope = ratio("products", "squares")
    return (
        pair_stats.groupBy("product_code")
        .agg(*sum_exprs)
        .join(get_product_categories(tables[PRODUCTS]), "product_code")
        .groupBy("category")
        .agg(*sum_exprs)
        .withColumns(
            {"slope": slope, "uplift_pct_per_point": 100 * F.expm1(slope / 100)}
        )
        .drop("products", "squares")
    )
