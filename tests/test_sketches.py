"""Check that sketch estimates match the exact results within their error bounds."""

import math

import pytest

from tallyfall.plans.sketches import (
    approx_active_customers,
    approx_frequent_keys,
    approx_key_cardinality,
)
from tallyfall.statements import load_statement
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, num_key_columns):
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in collect_sorted_rows(rows)
    }


def near(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_key_cardinality(spark, folder):
    exact = index_by_key(run_sql(folder, load_statement("exact_key_cardinality")), 2)
    expected = {
        key: (row_count, near(distinct_count))
        for key, (row_count, distinct_count) in exact.items()
    }
    assert index_by_key(approx_key_cardinality(spark, folder), 2) == expected


def test_active_customers(spark, folder):
    exact = index_by_key(run_sql(folder, load_statement("exact_active_customers")), 2)
    assert index_by_key(approx_active_customers(spark, folder), 2) == {
        key: near(counts) for key, counts in exact.items()
    }


def test_frequent_keys(spark, folder):
    exact = index_by_key(run_sql(folder, load_statement("exact_key_frequencies")), 3)
    estimates = index_by_key(approx_frequent_keys(spark, folder), 3)
    assert {
        key for key, (row_count, total) in exact.items() if row_count >= 0.005 * total
    } <= set(estimates)
    for key, (estimate,) in estimates.items():
        row_count, total = exact[key]
        assert row_count >= 0.004 * total
        assert abs(estimate - row_count) <= 0.001 * total
