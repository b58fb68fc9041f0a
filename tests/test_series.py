"""Check median polish and level shift detection against brute-force reference implementations."""

from fractions import Fraction
from itertools import groupby
from statistics import median

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfall.functions.series import median_polish_batch, binary_segmentation
from tallyfall.plans.demand import demand_level_shifts
from tallyfall.plans.trends import sales_anomalies
from tallyfall.schemas import PRICES, PRODUCTS, SALES
from tallyfall.statements import load_statement
from tests.datasets import to_dataframes
from tests.support import assert_same_rows, parse_date, run_sql


def sum_squared_errors(units):
    mean = Fraction(sum(units), len(units))
    return sum((value - mean) ** 2 for value in units)


def brute_force_periods(units, start=0):
    splits = [
        (sum_squared_errors(units[:k]) + sum_squared_errors(units[k:]), k)
        for k in range(6, len(units) - 5)
    ]
    if splits and min(splits)[0] < Fraction(7, 10) * sum_squared_errors(units):
        _, k = min(splits)
        return brute_force_periods(units[:k], start) + brute_force_periods(
            units[k:], start + k
        )
    return [(start, len(units), sum(units))]


def brute_force_median_polish(units, offset):
    residuals = list(units)
    effects = [{"year_level": 0, "month_effect": 0} for _ in units]
    for _ in range(5):
        for name, axis in (("year_level", 0), ("month_effect", 1)):
            groups = [divmod(offset + index, 12)[axis] for index in range(len(units))]
            medians = {
                group: median(r for r, g in zip(residuals, groups) if g == group)
                for group in set(groups)
            }
            for index, group in enumerate(groups):
                effects[index][name] += medians[group]
                residuals[index] -= medians[group]
    return effects


segments_strategy = st.lists(
    st.tuples(st.sampled_from([-3, 0, 1, 2, 50, 10**15]), st.integers(1, 9)),
    min_size=1,
    max_size=7,
)


@settings(deadline=None, database=None)
@given(segments_strategy)
def test_binary_segmentation_matches_brute_force(segments):
    units = [level for level, months in segments for _ in range(months)]
    assert binary_segmentation(units, 6, 70) == brute_force_periods(units)


@settings(deadline=None, database=None, max_examples=50)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(-50, 10**6), min_size=1, max_size=40),
            st.integers(0, 11),
        ),
        max_size=4,
    )
)
def test_median_polish_matches_brute_force(series):
    units = pa.array([values for values, _ in series], pa.list_(pa.int64()))
    effects = median_polish_batch(
        units, np.array([offset for _, offset in series], int), sweeps=5
    )
    assert effects.to_pylist() == [brute_force_median_polish(*args) for args in series]


def test_level_shifts_of_all_products_match_brute_force(spark, small_sample, messy):
    for folder in (small_sample, messy):
        series = run_sql(
            folder,
            f"{load_statement('product_demand_series')} ORDER BY product_code, month_start",
        ).to_pylist()
        expected = []
        for product, group in groupby(series, lambda row: row["product_code"]):
            months, units = zip(*((row["month_start"], row["units"]) for row in group))
            for start, length, total_units in brute_force_periods(units):
                expected.append(
                    (
                        product,
                        months[start],
                        months[start + length - 1],
                        length,
                        total_units / length,
                    )
                )
        assert_same_rows(demand_level_shifts(spark, folder), expected)


def test_sales_anomalies_flags_spike_and_ignores_rounding_noise(spark):
    months = [f"{2016 + month // 12}-{month % 12 + 1:02d}" for month in range(72)]
    rows = {
        SALES: [
            (month, "spiky", 1, 100 if month == "2020-03" else 10) for month in months
        ]
        + [(month, "seasonal", 1, 7 * int(month[5:])) for month in months],
        PRODUCTS: [("spiky", "A"), ("seasonal", "B")],
        PRICES: [
            (product, year, "0.1")
            for product in ("spiky", "seasonal")
            for year in range(2016, 2023)
        ],
    }
    anomalies_df = sales_anomalies(spark, to_dataframes(spark, rows)).select(
        "category", "month_start", "direction"
    )
    assert_same_rows(anomalies_df, [("A", parse_date("2020-03"), "spike")])
