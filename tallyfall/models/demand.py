"""A single regression across all products that corrects the planners' forecast up to six months ahead.

The model works on ln(1 + units) and predicts the residual between sales and plan from the product's recent sales,
how the plan compared with them, and the plan for the neighbouring months. Months without a plan get separate
weights, since a missing forecast row may mean either a discontinued product or an omission.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.functions.dates import MONTHS_PER_YEAR, first_day
from tallyfall.functions.numbers import or_zero, total
from tallyfall.models.linear import LinearModel, fit_least_squares
from tallyfall.operators.series import aggregate_sales_and_forecasts
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.sources import PathOrTables
from tallyfall.sources.base import Tables
from tallyfall.sources.scratch import materialize
from tallyfall.sources.store import TableStore

logger = logging.getLogger(__name__)

HORIZON = 6
WEIGHTS = "demand_weights"
PREDICTIONS = "demand_predictions"
SCORES = "demand_scores"

_QUARTER = 3
_SIGNALS = ("sold_year", "sold_quarter", "plan_year", "plan_before", "plan_after")
_FEATURES = (
    "has_plan",
    "plan",
    *_SIGNALS,
    *(f"{signal}_without_plan" for signal in _SIGNALS),
)


def demand_model(
    spark: SparkSession, data: PathOrTables, output: str | None = None
) -> DataFrame:
    """Train on all data before the last six months, and predict those months for all recently sold products.

    Returns actual, planned and predicted units. Also saves the weights and the root mean squared log error
    (RMSLE) of both the model and the plan.
    """
    history = _DemandHistory(open_raw_tables(spark, data))
    cutoff = history.last_sold - HORIZON
    examples = materialize(history.examples(history.first_sold, cutoff))
    log_residual = F.log1p("actual_units") - F.log1p("planned_units")
    model = fit_least_squares(
        examples.where(F.col("month") <= cutoff), _FEATURES, log_residual
    )

    def rmsle(units_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.log1p(units_col) - F.log1p("actual_units"), 2)))

    with TableStore(spark, output).publish() as draft:
        holdout = _predict(examples.where(F.col("month") > cutoff), model)
        scores = holdout.agg(
            rmsle("predicted_units").alias("model_error"),
            rmsle("planned_units").alias("plan_error"),
        )
        draft.write_all(
            {WEIGHTS: model.to_table(spark), PREDICTIONS: holdout, SCORES: scores}
        )
    logger.info(
        "held-out log error of the model: %s, of the planners: %s",
        *draft[SCORES].first(),
    )
    return draft[PREDICTIONS]


def predict_demand(spark: SparkSession, data: PathOrTables, model: str) -> DataFrame:
    """Use the saved ``model`` to predict the six months after the latest sale, stopping at the last planned month."""
    history = _DemandHistory(open_raw_tables(spark, data))
    future = history.examples(history.last_sold, history.last_sold).where(
        F.col("month") <= history.last_planned
    )
    return _predict(
        future, LinearModel.from_table(TableStore(spark, model).current()[WEIGHTS])
    ).drop("actual_units")


def _predict(examples: DataFrame, model: LinearModel) -> DataFrame:
    units = F.expm1(F.greatest(F.col("plan") + model.value(), F.lit(0.0)))
    return examples.select(
        "product_code",
        first_day("month").alias("month_start"),
        "actual_units",
        "planned_units",
        units.alias("predicted_units"),
    )


class _DemandHistory:
    """Sold and planned units per product and month, used to build training and prediction examples."""

    def __init__(self, tables: Tables):
        self._monthly = materialize(
            aggregate_sales_and_forecasts(tables, ["product_code"])
        )
        sold_month, planned_month = (
            F.when(F.isnotnull(name), F.col("month"))
            for name in ("sold_quantity", "forecast_quantity")
        )
        bounds = self._monthly.agg(
            F.min(sold_month), F.max(sold_month), F.max(planned_month)
        ).first()
        self.first_sold, self.last_sold, self.last_planned = (
            month or 0 for month in bounds
        )

    def examples(self, min_origin: int, max_origin: int) -> DataFrame:
        """Build examples for the six months after each forecast origin, for products sold in the year up to it.

        Origins step back from ``max_origin`` to ``min_origin`` by six months, so each month is predicted once.
        To avoid leakage, sales after the origin appear only as ``actual_units``, never in a feature.
        """
        offset, step = F.col("offset"), F.col("step")
        sold, planned = (
            F.greatest(name, F.lit(0))
            for name in ("sold_quantity", "forecast_quantity")
        )
        steps = range(1, HORIZON + 1)
        plan_offsets = range(1 - _QUARTER, HORIZON + _QUARTER + 1)

        def trailing_log_mean(units: Column, months: int) -> Column:
            window_size = F.greatest(
                F.least(F.col("origin") - self.first_sold + 1, F.lit(months)), F.lit(1)
            )
            return (
                total(F.when(offset.between(1 - window_size, 0), F.log1p(units)))
                / window_size
            )

        def units_at_offsets(units: Column, offsets: range) -> Column:
            return F.array(
                *(
                    or_zero(F.max(F.when(offset == month_offset, units)))
                    for month_offset in offsets
                )
            )

        def plan_at(month_offset: Column) -> Column:
            return F.col("plans")[month_offset - plan_offsets.start]

        origin_lower_bound = F.col("month") - plan_offsets[-1]
        origins = F.sequence(
            origin_lower_bound + F.pmod(max_origin - origin_lower_bound, HORIZON),
            F.col("month") + MONTHS_PER_YEAR - 1,
            F.lit(HORIZON),
        )
        origin_features = (
            self._monthly.withColumn("origin", F.explode(origins))
            .where(F.col("origin").between(min_origin, max_origin))
            .withColumn("offset", F.col("month") - F.col("origin"))
            .repartition("product_code")
            .groupBy("product_code", "origin")
            .agg(
                trailing_log_mean(sold, MONTHS_PER_YEAR).alias("sold_year"),
                trailing_log_mean(sold, _QUARTER).alias("sold_quarter"),
                trailing_log_mean(planned, MONTHS_PER_YEAR).alias("plan_year"),
                units_at_offsets(sold, steps).alias("outcomes"),
                units_at_offsets(planned, plan_offsets).alias("plans"),
            )
            .where(F.col("sold_year") > 0)
        )

        neighbours = range(1, _QUARTER + 1)
        # Forward-fill the last planned month so that the end of the plan doesn't look like a drop to zero sales.
        plan_end = F.greatest(self.last_planned - F.col("origin"), step)
        has_plan = (F.col("planned_units") > 0).cast("double")
        no_plan_features = {
            f"{name}_without_plan": F.col(name) * (1 - has_plan) for name in _SIGNALS
        }
        return (
            origin_features.withColumn("step", F.explode(F.lit(list(steps))))
            .withColumns(
                {
                    "month": F.col("origin") + step,
                    "actual_units": F.element_at("outcomes", step),
                    "planned_units": plan_at(step),
                    "plan": F.log1p(plan_at(step)),
                    "plan_before": sum(F.log1p(plan_at(step - n)) for n in neighbours)
                    / _QUARTER,
                    "plan_after": sum(
                        F.log1p(plan_at(F.least(step + n, plan_end)))
                        for n in neighbours
                    )
                    / _QUARTER,
                }
            )
            .withColumns({"has_plan": has_plan, **no_plan_features})
            .select(
                "product_code", "month", "actual_units", "planned_units", *_FEATURES
            )
        )
