"""Customer segmentation by order size and discounts, using k-means on standardised features."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.numbers import as_double, exceeds_rounding_error
from tallyfall.functions.predicates import all_not_null
from tallyfall.models.linear import feature_vector
from tallyfall.operators.joins import union_all
from tallyfall.operators.lookups import lookup_table
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import POST_INVOICE, PRE_INVOICE, SALES
from tallyfall.session import map_concurrently
from tallyfall.sources import PathOrTables
from tallyfall.sources.base import Tables
from tallyfall.sources.literals import create_local_dataframe
from tallyfall.sources.scratch import materialize
from tallyfall.sources.store import TableStore

SCALING = "segment_scaling"
CENTRES = "segment_centres"

_FEATURES = ("mean_log_quantity", "mean_pre_discount", "mean_post_discount")
_SCALED_FEATURES = tuple(f"scaled_{feature}" for feature in _FEATURES)

# K-means can converge to a poor local optimum, so fit with several fixed seeds and keep the best result.
_SEEDS = (1, 2, 3)
_CUSTOMERS_PER_TASK = 500_000

# Distributed floating-point sums vary slightly between runs. Round saved values well above that noise.
_SAVED_DECIMALS = 9


def customer_segments(
    spark: SparkSession,
    data: PathOrTables,
    output: str | None = None,
    segments: int = 4,
) -> DataFrame:
    """Cluster customers by mean log order size and mean pre- and post-invoice discount, and save the model.

    Segments are numbered from 1 by ascending order size. Customers missing any of the three features are excluded.
    """
    profiles = materialize(_profiles(open_raw_tables(spark, data)))
    with TableStore(spark, output).publish() as draft:
        draft.write(SCALING, _fit_scaling(profiles))
        scaled_profiles = _standardise(profiles, draft[SCALING])
        centres = enumerate(_fit_centres(scaled_profiles, segments), start=1)
        draft.write(
            CENTRES,
            create_local_dataframe(
                spark, centres, "segment_id int, centre array<double>"
            ),
        )
    return _assign_nearest_centre(scaled_profiles, draft[CENTRES])


def assign_segments(spark: SparkSession, data: PathOrTables, model: str) -> DataFrame:
    """Assign the customers in ``data`` to the segments saved at ``model``."""
    snapshot = TableStore(spark, model).current()
    return _assign_nearest_centre(
        _standardise(_profiles(open_raw_tables(spark, data)), snapshot[SCALING]),
        snapshot[CENTRES],
    )


def _profiles(tables: Tables) -> DataFrame:
    order_size, pre_discount, post_discount = _FEATURES

    def select_valid_rates(table_name: str, rate_col: str, feature: str) -> DataFrame:
        rates = lookup_table(tables, table_name).where(F.col(rate_col).between(0, 1))
        return rates.select("customer_code", as_double(rate_col).alias(feature))

    observations = [
        tables[SALES]
        .where(F.col("sold_quantity") > 0)
        .select("customer_code", F.log("sold_quantity").alias(order_size)),
        select_valid_rates(PRE_INVOICE, "pre_invoice_discount_pct", pre_discount),
        select_valid_rates(POST_INVOICE, "discounts_pct", post_discount),
    ]
    means = (
        union_all(observations).groupBy("customer_code").agg(*each(F.avg, _FEATURES))
    )
    return means.where(all_not_null("customer_code", *_FEATURES))


def _fit_scaling(profiles: DataFrame) -> DataFrame:
    mean = F.avg("value")
    stddev = F.stddev_pop("value")
    return (
        profiles.unpivot([], list(_FEATURES), "trait", "value")
        .groupBy("trait")
        .agg(
            mean.alias("mean"),
            F.when(exceeds_rounding_error(stddev, mean), stddev).alias("stddev"),
        )
    )


def _standardise(profiles: DataFrame, scaling: DataFrame) -> DataFrame:
    z_scores = {
        feature: (F.col(feature) - mean) / stddev
        for feature, mean, stddev in scaling.collect()
        if stddev
    }
    return profiles.withColumns(
        {
            f"scaled_{feature}": z_scores.get(feature, F.lit(0.0))
            for feature in _FEATURES
        }
    )


def _fit_centres(scaled_profiles: DataFrame, num_segments: int) -> list[list[float]]:
    num_customers = scaled_profiles.count()
    if not num_customers:
        return []
    # Seeded initialisation depends on partitioning and row order, so derive both from the data alone.
    num_partitions = math.ceil(num_customers / _CUSTOMERS_PER_TASK)
    partitioned = scaled_profiles.repartition(
        num_partitions, "customer_code"
    ).sortWithinPartitions("customer_code")
    vectors = partitioned.select(feature_vector(_SCALED_FEATURES))

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(vectors)
        centres = sorted(
            centre.round(_SAVED_DECIMALS).tolist() for centre in model.clusterCenters()
        )
        return (
            round(model.summary.trainingCost / num_customers, _SAVED_DECIMALS),
            centres,
        )

    _, best_centres = min(
        map_concurrently(scaled_profiles.sparkSession, fit_kmeans, _SEEDS)
    )
    return best_centres


def _assign_nearest_centre(scaled_profiles: DataFrame, centres: DataFrame) -> DataFrame:
    distances = F.array(
        *(
            sum(
                F.pow(F.col(name) - coordinate, 2)
                for name, coordinate in zip(_SCALED_FEATURES, centre, strict=True)
            )
            for _, centre in sorted(centres.collect())
        )
    ).cast("array<double>")
    segment_id = F.array_position(distances, F.array_min(distances)).cast("int")
    return scaled_profiles.select(
        "customer_code", *_FEATURES, segment_id.alias("segment_id")
    )
