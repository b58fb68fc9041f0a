"""Decompose margins into product and customer effects to adjust for sales mix."""

from collections import ChainMap
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.functions.money import sum_of_ticks
from tallyfall.functions.numbers import as_double, ratio
from tallyfall.operators.joins import (
    fits_broadcast,
    compute_salt_counts,
    get_shuffle_partitions,
    union_all,
    explode_salts,
)
from tallyfall.operators.totals import aggregate_waterfall
from tallyfall.operators.waterfall import is_waterfall
from tallyfall.schemas import PRICES, PRODUCT_CUSTOMER, SALES
from tallyfall.sources import PathOrTables, open_tables
from tallyfall.sources.base import Tables
from tallyfall.sources.scratch import iterations, materialize


def mix_adjusted_margins(
    spark: SparkSession, data: PathOrTables, sweeps: int = 10
) -> DataFrame:
    """Return raw and mix-adjusted profit as a percentage of gross sales for each product and customer.

    A sale's margin is modelled as the overall margin plus a product effect plus a customer effect, weighted
    by gross sales. Each backfitting sweep refits the product effects given the customer effects, then vice versa.
    Only sales with positive gross sales and a non-null profit are included. They are pre-aggregated by product
    and customer, which leaves the weighted means unchanged.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    pairs = materialize(
        _positive_totals(open_tables(spark, data))
        .where("is_complete")
        .groupBy(*PRODUCT_CUSTOMER)
        .agg(
            as_double(sum_of_ticks("gross_sales")).alias("weight"),
            (100 * as_double(sum_of_ticks("net_profit"))).alias("weighted_margin"),
        )
    )

    # Product effects absorb the overall margin, so the iterations don't need a separate intercept.
    pairs_with_customer_effects = pairs.withColumn("effect", F.lit(0.0))
    with (
        _salted_joiner(pairs, "product_code") as join_product_effects,
        _salted_joiner(pairs, "customer_code") as join_customer_effects,
        iterations(spark) as checkpoint,
    ):
        for _ in range(sweeps):
            product_effects = checkpoint(
                _refit(pairs_with_customer_effects, "product_code")
            )
            customer_effects = _refit(
                join_product_effects(product_effects), "customer_code"
            )
            pairs_with_customer_effects = join_customer_effects(customer_effects)

        overall_margin = pairs.agg(_weighted_mean(F.col("weighted_margin"))).scalar()
        effect = F.col("effect")
        return materialize(
            _format_effects("product", product_effects, effect).union(
                _format_effects("customer", customer_effects, overall_margin + effect)
            )
        )


def _positive_totals(tables: Tables) -> DataFrame:
    """Aggregate the rows with positive gross sales, i.e. those whose quantity and price have the same sign."""
    sales = tables[SALES]
    prices = tables[PRICES]
    price = F.col("gross_price")
    if is_waterfall(sales):
        overrides = [{SALES: sales.where(F.col("gross_sales") > 0)}]
    else:
        overrides = [
            {
                SALES: sales.where(F.col("sold_quantity") > 0),
                PRICES: prices.where(price > 0),
            }
        ]
        if not prices.where(price < 0).isEmpty():
            overrides.append(
                {
                    SALES: sales.where(F.col("sold_quantity") < 0),
                    PRICES: prices.where(price < 0),
                }
            )
    measures = ["gross_sales", "net_profit"]
    return union_all(
        aggregate_waterfall(ChainMap(override, tables), measures, by=["customer_code"])
        for override in overrides
    )


def _weighted_mean(weighted_value: Column) -> Column:
    return ratio(F.sum(weighted_value), F.sum("weight"))


@contextmanager
def _salted_joiner(
    pairs: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Repartition ``pairs`` once by a salted key, and yield a join function that shuffles only the effects.

    The repartitioned data is cached; if an executor is lost, Spark recomputes its partitions from the materialized
    pairs. If ``pairs`` is itself small enough to broadcast, skip repartitioning and broadcast the effects.
    """
    if fits_broadcast(pairs):
        yield lambda effects: pairs.join(
            F.broadcast(effects.select(key, "effect")), key
        )
        return
    salt_counts = compute_salt_counts(pairs, [key])
    salt_counts = F.lit(1) if salt_counts is None else salt_counts
    salted = pairs.withColumn("salt", F.pmod(F.hash(*PRODUCT_CUSTOMER), salt_counts))
    partitioned = salted.repartition(
        get_shuffle_partitions(pairs.sparkSession), key, "salt"
    ).sortWithinPartitions(key, "salt")
    try:
        partitioned.persist().count()
        yield lambda effects: partitioned.join(
            explode_salts(effects.select(key, "effect"), salt_counts), [key, "salt"]
        )
    finally:
        partitioned.unpersist()


def _refit(pairs: DataFrame, key: str) -> DataFrame:
    residual = F.col("weighted_margin") - F.col("weight") * F.col("effect")
    return pairs.groupBy(key).agg(
        _weighted_mean(F.col("weighted_margin")).alias("raw_margin_pct"),
        _weighted_mean(residual).alias("effect"),
    )


def _format_effects(
    entity_kind: str, effects: DataFrame, adjusted_margin: Column
) -> DataFrame:
    return effects.select(
        F.lit(entity_kind).alias("entity_kind"),
        F.col(f"{entity_kind}_code").cast("string").alias("entity_code"),
        "raw_margin_pct",
        adjusted_margin.alias("adjusted_margin_pct"),
    )
