"""Estimate a product's expected manufacturing cost from its price using robust (Huber) regression."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.errors import ConvergenceError
from tallyfall.functions.numbers import as_double, or_zero, ratio
from tallyfall.operators.joins import reset_output_partitioning, union_all
from tallyfall.operators.lookups import (
    lookup_table,
    get_min_per_key,
    get_product_categories,
)
from tallyfall.operators.ranking import top_k_per_group
from tallyfall.schemas import PRICES, PRODUCT_YEAR, PRODUCTS, UNIT_COSTS
from tallyfall.sources import PathOrTables, open_tables
from tallyfall.sources.scratch import iterations, materialize

# Scale factors for the outliers' weights in the Hessian. A factor of 1 gives an iteratively reweighted least
# squares (IRLS) step, which always reduces the loss but can converge slowly; 0 would give a Newton step.
_DAMPINGS = (1.0, 0.25, 0.03, 0.001)

# A fit has converged once its IRLS step changes no fitted value by more than this fraction of the Huber threshold.
# This also bounds the relative gap between its loss and the minimum.
_TOLERANCE = 1e-5
_MAX_PASSES = 200


def robust_cost_price_fit(
    spark: SparkSession, data: PathOrTables, threshold: float = 0.2
) -> DataFrame:
    """Return each product-year's unit cost, the expected cost for its price and category, and their ratio.

    Log cost is regressed on log price per category using the Huber loss, which caps the influence of residuals
    larger than ``threshold`` (0.2 is about 20%).
    """
    tables = open_tables(spark, data)

    def get_min_positive(table: str, value_col: str, output_col: str) -> DataFrame:
        positive = (
            lookup_table(tables, table)
            .where(F.col(value_col) > 0)
            .withColumn(output_col, as_double(value_col))
        )
        return get_min_per_key(positive, PRODUCT_YEAR, output_col)

    points = materialize(
        get_min_positive(PRICES, "gross_price", "unit_price")
        .join(
            get_min_positive(UNIT_COSTS, "manufacturing_cost", "unit_cost"),
            PRODUCT_YEAR,
        )
        .join(get_product_categories(tables[PRODUCTS]).drop("listings"), "product_code")
        .withColumns({"x": F.log("unit_price"), "y": F.log("unit_cost")})
    )
    expected_cost = F.exp(_fitted_value())
    return points.join(huber_lines(points, "category", threshold), "category").select(
        *PRODUCT_YEAR,
        "category",
        "unit_price",
        "unit_cost",
        expected_cost.alias("expected_cost"),
        (F.col("unit_cost") / expected_cost).alias("cost_ratio"),
    )


def huber_lines(points: DataFrame, group_col: str, threshold: float) -> DataFrame:
    """Fit the line ``y = level + slope * (x - middle)`` that minimizes the Huber loss for each group.

    All groups are fitted together, starting from least squares. Each iteration runs one aggregation to evaluate
    a few candidate lines per group, then derives new candidates from the best. Converged groups are not refitted.
    """
    midpoint = (F.min("x") + F.max("x")) / 2
    slope = or_zero(F.when(F.min("x") < F.max("x"), F.regr_slope("y", "x")))
    unconverged = points.groupBy(group_col).agg(
        midpoint.alias("middle"),
        (F.max("x") - midpoint).alias("reach"),
        F.array(
            _line_struct(F.avg("y") + slope * (midpoint - F.avg("x")), slope)
        ).alias("candidates"),
    )
    has_converged = F.col("movement") <= _TOLERANCE * threshold
    converged = []
    with iterations(points.sparkSession) as checkpoint:
        for _ in range(_MAX_PASSES):
            lines = checkpoint(
                union_all(
                    [
                        _run_huber_iteration(points, unconverged, group_col, threshold),
                        *converged,
                    ]
                )
            )
            converged = [lines.where(has_converged)]
            unconverged = lines.where(~has_converged).select(
                group_col, "middle", "reach", "candidates"
            )
            if unconverged.isEmpty():
                return materialize(lines.select(group_col, "middle", "level", "slope"))
    raise ConvergenceError(f"the Huber fit has not settled after {_MAX_PASSES} passes")


def _line_struct(level: Column, slope: Column) -> Column:
    return F.struct(level.alias("level"), slope.alias("slope"))


def _apply_step(step: Column) -> Column:
    return _line_struct(F.col("level") + step["level"], F.col("slope") + step["slope"])


def _fitted_value() -> Column:
    return F.col("level") + F.col("slope") * (F.col("x") - F.col("middle"))


def _run_huber_iteration(
    points: DataFrame, lines: DataFrame, group_col: str, threshold: float
) -> DataFrame:
    x = F.col("x") - F.col("middle")
    residual = F.col("residual")
    clipped_residual = F.greatest(
        F.least(residual, F.lit(threshold)), F.lit(-threshold)
    )
    is_inlier = F.abs(residual) <= threshold
    weights = {
        "near": is_inlier.cast("double"),
        "far": F.when(is_inlier, 0.0).otherwise(clipped_residual / residual),
    }
    powers = list(enumerate((F.lit(1.0), x, x * x)))
    candidate_stats = (
        reset_output_partitioning(
            points.join(reset_output_partitioning(lines), group_col)
        )
        .select(group_col, "x", "y", "middle", "reach", F.inline("candidates"))
        .withColumn("residual", F.col("y") - _fitted_value())
        .groupBy(group_col, "middle", "reach", "level", "slope")
        .agg(
            F.sum(clipped_residual * (residual - clipped_residual / 2)).alias("loss"),
            F.sum(clipped_residual).alias("pull0"),
            F.sum(clipped_residual * x).alias("pull1"),
            *(
                F.sum(weight * power).alias(f"{name}{k}")
                for name, weight in weights.items()
                for k, power in powers
            ),
        )
    )

    def compute_step(damping: Column) -> Column:
        sum_w, sum_wx, sum_wxx = (
            F.col(f"near{k}") + damping * F.col(f"far{k}") for k in range(3)
        )
        slope_step = or_zero(
            ratio(
                sum_w * F.col("pull1") - sum_wx * F.col("pull0"),
                sum_w * sum_wxx - sum_wx * sum_wx,
            )
        )
        return _line_struct((F.col("pull0") - sum_wx * slope_step) / sum_w, slope_step)

    irls_step = F.col("steps")[0]
    return (
        top_k_per_group(candidate_stats, [group_col], ["loss", "level", "slope"], 1)
        .withColumn("steps", F.transform(F.lit(list(_DAMPINGS)), compute_step))
        .select(
            group_col,
            "middle",
            "reach",
            "level",
            "slope",
            (
                F.abs(irls_step["level"]) + F.abs(irls_step["slope"]) * F.col("reach")
            ).alias("movement"),
            F.transform("steps", _apply_step).alias("candidates"),
        )
    )
