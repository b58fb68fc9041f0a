"""Correlations and exact distribution statistics. Undefined results are null rather than NaN."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfall.functions.numbers import (
    as_double,
    exceeds_rounding_error,
    finite_or_null,
    ratio,
    total,
)
from tallyfall.functions.predicates import all_not_null
from tallyfall.operators.joins import union_all
from tallyfall.operators.ranking import with_running_totals
from tallyfall.sources.literals import create_local_dataframe


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return Pearson correlations in long format: ``column_a``, ``column_b``, ``pair_count`` and ``correlation``.

    Uses pairwise complete observations. The coefficient is null if a pair has fewer than two
    observations or if either column is constant across them.

    Moments are computed per null pattern in a single pass, then pooled over the patterns where both columns
    are non-null. This is far cheaper than tracking means and variances separately for every pair.
    """
    pair_cols = ["column_a", "column_b"]
    all_pairs_df = create_local_dataframe(
        df.sparkSession, product(columns, repeat=2), "column_a string, column_b string"
    )
    moments_df = union_all(
        [_compute_moments_by_null_pattern(df, columns), all_pairs_df]
    )

    row_count = F.col("rows")
    pair_window = Window.partitionBy(*pair_cols)

    def subtract_pooled_mean(mean_col: str) -> Column:
        return F.col(mean_col) - ratio(
            F.sum(row_count * F.col(mean_col)).over(pair_window),
            F.sum(row_count).over(pair_window),
        )

    shift_a = F.col("shift_a")
    shift_b = F.col("shift_b")
    pooled_df = (
        moments_df.withColumns(
            {
                "shift_a": subtract_pooled_mean("mean_a"),
                "shift_b": subtract_pooled_mean("mean_b"),
            }
        )
        .groupBy(*pair_cols)
        .agg(
            total(row_count).alias("pair_count"),
            F.max(F.abs("mean_a")).alias("size_a"),
            F.max(F.abs("mean_b")).alias("size_b"),
            F.sum(row_count * (F.col("variance_a") + shift_a * shift_a)).alias(
                "squares_a"
            ),
            F.sum(row_count * (F.col("variance_b") + shift_b * shift_b)).alias(
                "squares_b"
            ),
            F.sum(row_count * (F.col("covariance") + shift_a * shift_b)).alias(
                "products"
            ),
        )
    )

    def has_variance(side: str) -> Column:
        return exceeds_rounding_error(
            F.sqrt(ratio(f"squares_{side}", "pair_count")), F.col(f"size_{side}")
        )

    coefficient = ratio("products", F.sqrt(F.col("squares_a") * F.col("squares_b")))
    clamped_coefficient = F.greatest(F.least(coefficient, F.lit(1.0)), F.lit(-1.0))
    return pooled_df.select(
        *pair_cols,
        "pair_count",
        F.when(has_variance("a") & has_variance("b"), clamped_coefficient).alias(
            "correlation"
        ),
    )


def _compute_moments_by_null_pattern(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    indices = range(len(columns))
    values_df = df.select(
        *(
            finite_or_null(as_double(name)).alias(f"x{i}")
            for i, name in enumerate(columns)
        )
    )
    moments_df = values_df.groupBy(*(F.isnull(f"x{i}") for i in indices)).agg(
        F.count("*").alias("rows"),
        *(F.avg(f"x{i}").alias(f"mean{i}") for i in indices),
        *(
            (F.var_pop(f"x{i}") if i == j else F.covar_pop(f"x{i}", f"x{j}")).alias(
                f"moment{i}_{j}"
            )
            for i, j in combinations_with_replacement(indices, 2)
        ),
    )
    pair_structs = (
        F.struct(
            F.lit(columns[i]).alias("column_a"),
            F.lit(columns[j]).alias("column_b"),
            F.col(f"mean{i}").alias("mean_a"),
            F.col(f"mean{j}").alias("mean_b"),
            F.col(f"moment{i}_{i}").alias("variance_a"),
            F.col(f"moment{j}_{j}").alias("variance_b"),
            F.col(f"moment{min(i, j)}_{max(i, j)}").alias("covariance"),
        )
        for i, j in product(indices, repeat=2)
    )
    return moments_df.select("rows", F.inline(F.array(*pair_structs))).where(
        all_not_null("covariance")
    )


def summarise_distribution(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: Column,
) -> DataFrame:
    """Return ``rows``, ``lowest``, the exact named quantiles, ``highest`` and the sample ``stddev`` per group.

    ``weight`` is a frequency weight. Quantiles are linearly interpolated as in ``percentile``, but ranks
    are computed in parallel, whereas ``percentile`` collects each group in a single task.
    """
    frequencies_df = (
        df.where(all_not_null(*by, value_col))
        .groupBy(*by, value_col)
        .agg(F.sum(weight).alias("copies"))
    )
    x = as_double(value_col)
    frequency = F.col("copies")
    ranked_df = with_running_totals(
        frequencies_df, by, [value_col], {"rows": frequency, "sum": frequency * x}
    )

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("running_rows") > index, x))

    def compute_quantile(probability: float) -> Column:
        index = (F.col("total_rows") - 1) * probability
        lower = get_value_at(F.floor(index))
        upper = get_value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index - F.floor(index))

    deviation = x - ratio("total_sum", "total_rows")
    sum_of_squares = F.when(
        F.count("*") > 1, F.sum(frequency * deviation * deviation)
    ).otherwise(0.0)
    return ranked_df.groupBy(*by).agg(
        F.sum(frequency).alias("rows"),
        F.min(x).alias("lowest"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
        F.max(x).alias("highest"),
        F.sqrt(ratio(sum_of_squares, F.sum(frequency) - 1)).alias("stddev"),
    )
