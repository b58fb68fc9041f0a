"""Tests for trained models: holdout accuracy, data leakage and reproducibility."""

import math
import random
from collections import ChainMap
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfall.functions.dates import first_day
from tallyfall.models import demand, shortfall
from tallyfall.models.costs import robust_cost_price_fit
from tallyfall.models.demand import demand_model, predict_demand
from tallyfall.models.hierarchy import LEVELS, hierarchical_demand_forecast
from tallyfall.models.segments import assign_segments, customer_segments
from tallyfall.models.shortfall import predict_shortfall_risk, shortfall_risk_model
from tallyfall.schemas import (
    FORECASTS,
    POST_INVOICE,
    PRE_INVOICE,
    PRICES,
    PRODUCTS,
    SALES,
    UNIT_COSTS,
)
from tallyfall.sources import open_tables
from tallyfall.statements import load_statement
from tests.datasets import to_dataframes
from tests.support import assert_matches_sql, assert_same_rows, parse_date, run_sql


def open_with_modified_sales(spark, data_dir, transform):
    tables = open_tables(spark, data_dir)
    return ChainMap({SALES: transform(tables[SALES])}, tables)


def triple_quantities_from(start_month):
    """Return a transform that triples holdout quantities from ``start_month`` on and repartitions all sales."""
    factor = F.when(F.col("date") >= parse_date(start_month), 3).otherwise(1)
    return lambda df: df.withColumn(
        "sold_quantity", F.col("sold_quantity") * factor
    ).repartition(5)


def capture_training_examples(monkeypatch, module, fit_function_name, train):
    """Return the training examples that ``train`` passes to the module's fit function."""

    def intercept(examples_df, *args):
        raise InterruptedError(examples_df)

    monkeypatch.setattr(module, fit_function_name, intercept)
    with pytest.raises(InterruptedError) as exc_info:
        train()
    return exc_info.value.args[0]


class TestDemandModel:
    @pytest.fixture(scope="class")
    @staticmethod
    def trained(spark, large_sample, tmp_path_factory):
        model_path = str(tmp_path_factory.mktemp("demand"))
        return demand_model(spark, large_sample, model_path), model_path

    def test_outperforms_planner_baseline_and_saves_rmsle(
        self, spark, large_sample, trained
    ):
        predictions_df, model_path = trained
        assert_matches_sql(
            predictions_df.drop("predicted_units"),
            large_sample,
            load_statement("held_out_demand"),
        )
        log_units = np.log1p(
            predictions_df.toPandas()[
                ["actual_units", "predicted_units", "planned_units"]
            ]
        )
        model_rmsle, plan_rmsle = (
            math.sqrt(((log_units[name] - log_units.actual_units) ** 2).mean())
            for name in log_units.columns[1:]
        )
        assert model_rmsle < 0.85 * plan_rmsle
        assert_same_rows(
            open_tables(spark, model_path)[demand.SCORES], [(model_rmsle, plan_rmsle)]
        )

    def test_does_not_leak_holdout_sales(self, spark, large_sample, trained):
        retrained_df = demand_model(
            spark,
            open_with_modified_sales(
                spark, large_sample, triple_quantities_from("2022-03")
            ),
        )
        assert_same_rows(
            retrained_df.drop("actual_units"), trained[0].drop("actual_units")
        )

    def test_trains_on_unique_product_months_after_six_month_warmup(
        self, spark, small_sample, monkeypatch
    ):
        train = partial(demand_model, spark, small_sample)
        examples_df = capture_training_examples(
            monkeypatch, demand, "fit_least_squares", train
        )
        product_months = examples_df.select(
            "product_code", first_day("month").alias("month")
        ).toPandas()
        assert not product_months.duplicated().any()
        months = sorted(set(product_months.month))
        assert (months[0], months[-1], len(months)) == (
            parse_date("2018-03"),
            parse_date("2022-02"),
            48,
        )

    def test_saved_weights_reproduce_predictions(self, spark, large_sample, trained):
        predictions_df, model_path = trained
        training_tables = open_with_modified_sales(
            spark, large_sample, lambda df: df.where("date < '2022-03-01'")
        )
        assert_same_rows(
            predict_demand(spark, training_tables, model_path),
            predictions_df.drop("actual_units"),
        )

    def test_falls_back_to_planned_units_without_training_data(self, spark):
        rows = {
            SALES: [("2021-01", "P1", 1, 5), ("2021-07", "P1", 1, -2)],
            FORECASTS: [("2021-07", "P1", None, 9)],
        }
        actual_df = demand_model(spark, to_dataframes(spark, rows)).select(
            "actual_units", "planned_units", "predicted_units"
        )
        assert_same_rows(actual_df, [(0, 0, 0.0)] * 5 + [(0, 9, 9.0)])


class TestShortfallRisk:
    @pytest.fixture(scope="class")
    @staticmethod
    def trained(spark, large_sample, tmp_path_factory):
        model_path = str(tmp_path_factory.mktemp("shortfall"))
        return shortfall_risk_model(spark, large_sample, model_path), model_path

    def test_meets_auc_threshold_and_saves_score(self, spark, large_sample, trained):
        risks_df, model_path = trained
        assert_matches_sql(
            risks_df.drop("risk"),
            large_sample,
            load_statement("held_out_forecast_lines"),
        )
        predictions = risks_df.toPandas()
        positives = predictions.exceeded.sum()
        auc = (
            predictions.risk.rank()[predictions.exceeded].mean() - (positives + 1) / 2
        ) / (len(predictions) - positives)
        assert auc > 0.75
        assert predictions.risk.mean() == pytest.approx(
            predictions.exceeded.mean(), abs=0.03
        )
        assert open_tables(spark, model_path)[shortfall.SCORES].first()[
            0
        ] == pytest.approx(auc, abs=1e-12)

    def test_does_not_leak_holdout_sales(self, spark, large_sample, trained):
        retrained_df = shortfall_risk_model(
            spark,
            open_with_modified_sales(
                spark, large_sample, triple_quantities_from("2021-09")
            ),
        )
        assert_same_rows(retrained_df.drop("exceeded"), trained[0].drop("exceeded"))

    def test_trains_on_each_year_with_features_as_of_year_start(
        self, spark, monkeypatch
    ):
        keys = [(f"{year}-01", "P1", 1) for year in range(2017, 2022)]
        tables = to_dataframes(
            spark,
            {
                SALES: [(*key, 2) for key in keys],
                FORECASTS: [(*key, 1) for key in keys],
            },
        )
        train = partial(shortfall_risk_model, spark, tables)
        examples_df = capture_training_examples(
            monkeypatch, shortfall, "fit_logistic", train
        )
        assert_same_rows(
            examples_df.select("customer_record"),
            [(math.log((5 + prior_years) / 5),) for prior_years in range(4)],
        )

    def test_saved_model_reproduces_predictions(self, spark, large_sample, trained):
        risks_df, model_path = trained
        training_tables = open_with_modified_sales(
            spark, large_sample, lambda df: df.where("date < '2021-09-01'")
        )
        next_year_df = predict_shortfall_risk(spark, training_tables, model_path).where(
            "month_start < '2022-09-01'"
        )
        assert_same_rows(next_year_df, risks_df.drop("exceeded"))

    def test_predicts_fifty_percent_risk_without_training_data(self, spark):
        rows = {
            SALES: [("2021-01", "P1", 1, 5)],
            FORECASTS: [("2021-01", "P1", 1, -4), ("2021-01", "new", 2, 4)],
        }
        actual_df = shortfall_risk_model(spark, to_dataframes(spark, rows)).select(
            "exceeded", "risk"
        )
        assert_same_rows(actual_df, [(True, 0.5), (False, 0.5)])


class TestSegments:
    def test_clusters_are_compact_deterministic_and_persisted(
        self, spark, large_sample, output
    ):
        segments_df = customer_segments(spark, large_sample, output)
        assert_matches_sql(
            segments_df.drop("segment_id"),
            large_sample,
            load_statement("customer_traits"),
        )

        customers = segments_df.toPandas()
        features = customers.filter(like="mean_")
        scaled_features = (features - features.mean()) / features.std(ddof=0)
        centroids = scaled_features.groupby(customers.segment_id).mean()
        squared_distances = (
            (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert list(centroids.index) == [1, 2, 3, 4]
        assert (
            squared_distances.argmin(axis=1) + 1 == customers.segment_id
        ).mean() >= 0.99
        assert squared_distances.min(axis=1).sum() <= 0.35 * scaled_features.size

        assert_same_rows(assign_segments(spark, large_sample, output), segments_df)
        repartitioned_tables = open_with_modified_sales(
            spark, large_sample, lambda df: df.repartition(5)
        )
        assert_same_rows(customer_segments(spark, repartitioned_tables), segments_df)

    def test_customers_with_identical_features_share_a_segment(self, spark):
        rows = {
            SALES: [
                ("2021-01", "P1", customer, 7)
                for customer in range(1, 6)
                for _ in range(customer)
            ],
            PRE_INVOICE: [
                (customer, 2021, 0.1)
                for customer in range(1, 6)
                for _ in range(customer)
            ],
            POST_INVOICE: [(None, None, customer, 0) for customer in range(1, 5)],
        }
        assert_same_rows(
            customer_segments(spark, to_dataframes(spark, rows)).select("segment_id"),
            [(1,)] * 4,
        )


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 0.2, abs_residuals**2 / 2, 0.2 * (abs_residuals - 0.1)
    ).sum()


def minimize_huber_loss(x, y):
    """Return the minimum Huber loss of a linear fit using nested ternary search, which only requires convexity."""

    def ternary_search(objective):
        low, high = -100.0, 100.0
        for _ in range(60):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    return ternary_search(
        lambda slope: ternary_search(
            lambda intercept: huber_loss(y - intercept - slope * (x - x.mean()))
        )
    )


class TestRobustFit:
    def test_covers_every_product_year_with_price_and_cost(self, spark, messy):
        fit_df = robust_cost_price_fit(spark, messy)
        assert_matches_sql(
            fit_df.drop("expected_cost", "cost_ratio"),
            messy,
            load_statement("cost_price_points"),
        )

    def test_minimizes_huber_loss_for_edge_case_categories(self, spark):
        rng = random.Random(3)
        prices = [rng.uniform(1, 900) for _ in range(30)]
        categories = {
            "few outliers": [
                (price, price * rng.choice([0.3] * 8 + [0.33, 0.9])) for price in prices
            ],
            "all outliers": [
                (price, math.exp(rng.gauss(2, 2))) for price in prices[:7]
            ],
            "one price": [(10, cost) for cost in (1, 3, 3.1, 50, 70)],
            "one product": [(10, 4)],
        }
        points = [
            (f"{name}{n}", name, *pair)
            for name, pairs in categories.items()
            for n, pair in enumerate(pairs)
        ]
        rows = {
            PRODUCTS: [(code, name) for code, name, _, _ in points],
            PRICES: [(code, 2021, f"{price:.4f}") for code, _, price, _ in points],
            UNIT_COSTS: [(code, 2021, f"{cost:.4f}") for code, _, _, cost in points],
        }
        fit = robust_cost_price_fit(spark, to_dataframes(spark, rows)).toPandas()
        assert len(fit) == len(points)
        for _, group in fit.groupby("category"):
            min_loss = minimize_huber_loss(
                np.log(group.unit_price.to_numpy()), np.log(group.unit_cost.to_numpy())
            )
            assert huber_loss(np.log(group.cost_ratio)) == pytest.approx(
                min_loss, rel=1e-5, abs=1e-7
            )


def assert_coherent(forecast):
    levels = dict(tuple(forecast.groupby("level")))
    for child, parent in [
        ("product", "category"),
        ("category", "division"),
        ("division", "total"),
        ("market", "region"),
        ("region", "total"),
    ]:
        group_keys = [*LEVELS[parent], "month_start"]
        child_units, parent_units = (
            levels[name].groupby(group_keys).forecast_units for name in (child, parent)
        )
        assert parent_units.size().max() == 1
        assert child_units.sum().to_dict() == pytest.approx(
            parent_units.sum().to_dict()
        )


class TestHierarchicalForecast:
    def test_is_coherent_on_messy_data(self, spark, messy):
        forecast = hierarchical_demand_forecast(spark, messy).toPandas()
        assert_coherent(forecast)
        assert (forecast.month_start.min(), forecast.month_start.max()) == (
            parse_date("2022-03"),
            parse_date("2023-02"),
        )
        assert forecast.forecast_units.between(
            forecast.lower_units, forecast.upper_units
        ).all()
        assert forecast.lower_units.min() >= 0

    def test_outperforms_seasonal_naive_and_meets_interval_coverage_on_holdout(
        self, spark, large_sample
    ):
        training_tables = open_with_modified_sales(
            spark, large_sample, lambda df: df.where("date < '2021-09-01'")
        )
        forecast = hierarchical_demand_forecast(spark, training_tables).toPandas()
        assert_coherent(forecast)

        actuals = run_sql(
            large_sample, load_statement("product_demand_series")
        ).to_pandas()
        for level, keys in (
            ("product", ["product_code", "month_start"]),
            ("total", ["month_start"]),
        ):
            units_sold = actuals.groupby(keys)[["units", "units_year_before"]].sum()
            rows = (
                forecast[forecast.level == level]
                .join(units_sold, on=keys)
                .fillna({"units": 0, "units_year_before": 0})
            )
            errors = (
                rows[["forecast_units", "units_year_before"]]
                .sub(rows.units, axis=0)
                .abs()
                .sum()
            )
            assert errors.forecast_units < 0.9 * errors.units_year_before
            assert rows.units.between(rows.lower_units, rows.upper_units).mean() >= 0.7


def test_outlier_dates_do_not_affect_hierarchical_forecast(spark):
    sales = [
        (f"{2020 + month // 12}-{month % 12 + 1:02d}", "P1", 1, 10 + month)
        for month in range(26)
    ]

    def run_forecast(*outliers, **options):
        return hierarchical_demand_forecast(
            spark, to_dataframes(spark, {SALES: [*sales, *outliers]}), **options
        ).collect()

    expected = run_forecast()
    assert min(row.month_start for row in expected) == parse_date("2022-03") and all(
        row.forecast_units for row in expected
    )
    assert_same_rows(
        run_forecast(("2030-01", "P1", 1, None), ("1990-01", "P1", 1, None)), expected
    )
    assert_same_rows(
        run_forecast(("2030-01", "P1", 1, 5), as_of="2022-02-28"), expected
    )
