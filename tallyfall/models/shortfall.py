"""Predict the probability that a customer's monthly purchases of a product exceed the planners' forecast.

The logistic regression uses how often the customer and the category exceeded their plan in the past, the planned
quantity, and how it compares with the same product-customer pair's plan for the neighbouring months.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfall.functions.dates import MONTHS_PER_YEAR, first_day
from tallyfall.functions.numbers import or_zero, ratio
from tallyfall.functions.predicates import all_not_null
from tallyfall.models.linear import LinearModel, fit_logistic
from tallyfall.operators.joins import join_summary
from tallyfall.operators.lookups import get_min_per_key
from tallyfall.operators.ranking import with_running_totals
from tallyfall.operators.series import (
    get_latest_sales_month,
    aggregate_sales_and_forecasts,
)
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import PRODUCT_CUSTOMER, PRODUCTS, SALES
from tallyfall.sources import PathOrTables
from tallyfall.sources.base import Tables
from tallyfall.sources.scratch import materialize
from tallyfall.sources.store import TableStore

logger = logging.getLogger(__name__)

WEIGHTS = "shortfall_weights"
RISKS = "shortfall_risks"
SCORES = "shortfall_scores"

# Saved history features (past log odds of exceeding the plan), mapped to their join keys.
_HISTORY_FEATURE_KEYS = {
    "customer_record": "customer_code",
    "category_record": "category",
}
_FEATURES = (*_HISTORY_FEATURE_KEYS, "log_plan", "inverse_plan", "above_neighbours")

# Pseudocount added to each outcome, which shrinks keys with little history towards even odds.
_PRIOR_LINES = 5


def shortfall_risk_model(
    spark: SparkSession, data: PathOrTables, output: str | None = None
) -> DataFrame:
    """Train on data before the last twelve months, and predict the ``risk`` of each forecast line in those months.

    Each training year uses point-in-time history features as of the start of that year, matching how the holdout
    year is scored. Saves the model and its holdout area under the ROC curve.
    """
    tables = open_raw_tables(spark, data)
    month = F.col("month")
    last_month = _last_sold_month(spark, tables)
    cutoff = last_month - MONTHS_PER_YEAR
    lines = materialize(_planned_lines(tables).where(month <= last_month))

    train_lines = lines.where(month <= cutoff).withColumn(
        "years_ago", F.floor((cutoff - month) / MONTHS_PER_YEAR)
    )
    examples = _with_features(
        train_lines, _yearly_history_features(train_lines), "years_ago"
    )
    model = fit_logistic(
        materialize(examples.select(*_FEATURES, "exceeded")),
        _FEATURES,
        F.col("exceeded"),
    )

    with TableStore(spark, output).publish() as draft:
        draft.write_all(
            {WEIGHTS: model.to_table(spark), **_history_features(train_lines)}
        )
        draft.write(RISKS, _score(lines.where(month > cutoff), model, draft))
        draft.write(SCORES, area_under_roc(draft[RISKS], "risk", "exceeded"))
    logger.info("held-out area under the ROC curve: %s", *draft[SCORES].first())
    return draft[RISKS]


def predict_shortfall_risk(
    spark: SparkSession, data: PathOrTables, model: str
) -> DataFrame:
    """Use the saved ``model`` to predict the ``risk`` of each forecast line after the latest month with sales."""
    tables = open_raw_tables(spark, data)
    snapshot = TableStore(spark, model).current()
    future_lines = _planned_lines(tables).where(
        F.col("month") > _last_sold_month(spark, tables)
    )
    return _score(
        future_lines, LinearModel.from_table(snapshot[WEIGHTS]), snapshot
    ).drop("exceeded")


def _last_sold_month(spark: SparkSession, tables: Tables) -> int:
    return (
        spark.range(1)
        .select(or_zero(get_latest_sales_month(tables[SALES], PRODUCT_CUSTOMER)))
        .first()[0]
    )


def _planned_lines(tables: Tables) -> DataFrame:
    plan = F.greatest("forecast_quantity", F.lit(0))
    centred_window = (
        Window.partitionBy(*PRODUCT_CUSTOMER).orderBy("month").rangeBetween(-3, 3)
    )
    lines = aggregate_sales_and_forecasts(tables, PRODUCT_CUSTOMER).where(
        all_not_null("forecast_quantity")
    )
    return lines.select(
        "month",
        *PRODUCT_CUSTOMER,
        "forecast_quantity",
        (or_zero("sold_quantity") > F.col("forecast_quantity")).alias("exceeded"),
        (F.log1p(plan) - F.avg(F.log1p(plan)).over(centred_window)).alias(
            "above_neighbours"
        ),
    ).join(
        get_min_per_key(tables[PRODUCTS], ["product_code"], "category"),
        "product_code",
        "left",
    )


def _count_outcomes(lines: DataFrame, *keys: str) -> DataFrame:
    exceeded = F.col("exceeded")
    return lines.groupBy(*keys).agg(
        F.count_if(exceeded).alias("over"), F.count_if(~exceeded).alias("within")
    )


def _log_odds(positive_count: Column, negative_count: Column) -> Column:
    return F.log((positive_count + _PRIOR_LINES) / (negative_count + _PRIOR_LINES))


def _history_features(train_lines: DataFrame) -> dict[str, DataFrame]:
    log_odds = _log_odds(F.col("over"), F.col("within"))
    return {
        name: _count_outcomes(train_lines, key).select(key, log_odds.alias(name))
        for name, key in _HISTORY_FEATURE_KEYS.items()
    }


def _yearly_history_features(train_lines: DataFrame) -> dict[str, DataFrame]:
    """Compute the history features as of the start of each year. They are null in a key's first year."""

    def build_yearly_feature(name: str, key: str) -> DataFrame:
        prior_years = (
            Window.partitionBy(key)
            .orderBy(F.desc("years_ago"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        log_odds = _log_odds(
            F.sum("over").over(prior_years), F.sum("within").over(prior_years)
        )
        return _count_outcomes(train_lines, key, "years_ago").select(
            key, "years_ago", log_odds.alias(name)
        )

    return {
        name: build_yearly_feature(name, key)
        for name, key in _HISTORY_FEATURE_KEYS.items()
    }


def _with_features(
    lines: DataFrame, history_tables: Tables, *period_cols: str
) -> DataFrame:
    for name, key in _HISTORY_FEATURE_KEYS.items():
        lines = join_summary(lines, history_tables[name], [key, *period_cols])
    plan = F.greatest("forecast_quantity", F.lit(0))
    return lines.fillna(0.0, list(_HISTORY_FEATURE_KEYS)).withColumns(
        {"log_plan": F.log1p(plan), "inverse_plan": 1 / (1 + plan)}
    )


def _score(lines: DataFrame, model: LinearModel, history_tables: Tables) -> DataFrame:
    return _with_features(lines, history_tables).select(
        first_day("month").alias("month_start"),
        *PRODUCT_CUSTOMER,
        "forecast_quantity",
        "exceeded",
        model.probability().alias("risk"),
    )


def area_under_roc(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return the exact ROC AUC in one row: the probability that a positive outranks a negative, ties counting half."""
    counts = predictions.groupBy(F.lit(0).alias("all"), probability_col).agg(
        F.count_if(label_col).cast("double").alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    cumulative_counts = with_running_totals(
        counts, ["all"], [probability_col], {"negatives": F.col("negatives")}
    )
    negatives_below = F.col("running_negatives") - F.col("negatives") / 2
    concordant_pairs = cumulative_counts.withColumn(
        "wins", F.col("positives") * negatives_below
    )
    return concordant_pairs.agg(
        ratio(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
            "area_under_roc"
        )
    )
