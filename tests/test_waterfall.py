"""Check the P&L waterfall and category reports against hand-calculated values."""

from functools import partial

import pytest

from tallyfall.errors import SchemaError
from tallyfall.jobs.prepare import prepare_dataset
from tallyfall.models.margins import mix_adjusted_margins
from tallyfall.plans.categories import (
    category_margins,
    profit_share_ranking,
    top_categories_by_profit,
    top_categories_by_revenue,
)
from tallyfall.plans.costs import top_unit_costs
from tallyfall.plans.customers import fiscal_year_to_date, top_customers_per_market
from tallyfall.plans.pnl import gross_to_net_bridge, sales_pnl
from tallyfall.plans.quality import orphan_deductions
from tallyfall.plans.trends import sales_trend
from tallyfall.schemas import (
    CUSTOMERS,
    FREIGHT,
    POST_INVOICE,
    PRE_INVOICE,
    PRICES,
    SALES,
    UNIT_COSTS,
)
from tests.datasets import EXAMPLE, to_dataframes
from tests.support import assert_same_rows, parse_date


def test_sales_pnl_computes_amounts_where_lookups_match(spark, example):
    assert_same_rows(
        sales_pnl(spark, example),
        [
            (
                parse_date("2020-08"),
                2020,
                "P1",
                1,
                1000,
                100000.0,
                90000.0,
                70000.0,
                33000.0,
                370 / 7,
                37000.0,
            ),
            (
                parse_date("2020-09"),
                2021,
                "P1",
                1,
                1000,
                110000.0,
                99000.0,
                77000.0,
                36300.0,
                370 / 7,
                40700.0,
            ),
            (
                parse_date("2020-12"),
                2021,
                "P2",
                2,
                400,
                20000.0,
                16000.0,
                12000.0,
                7000.0,
                125 / 3,
                5000.0,
            ),
            (
                parse_date("2021-01"),
                2021,
                "P3",
                2,
                400,
                20000.0,
                16000.0,
                12000.0,
                9000.0,
                25.0,
                3000.0,
            ),
            (
                parse_date("2021-01"),
                2021,
                "P4",
                2,
                400,
                20000.0,
                16000.0,
                12000.0,
                17000.0,
                -125 / 3,
                -5000.0,
            ),
            (parse_date("2021-02"), 2021, "P1", 1, 0, 0.0, 0.0, 0.0, 0.0, None, 0.0),
            (
                parse_date("2020-08"),
                2020,
                "P2",
                1,
                100,
                None,
                None,
                None,
                None,
                None,
                None,
            ),
            (
                parse_date("2021-03"),
                2021,
                "P1",
                2,
                100,
                11000.0,
                8800.0,
                None,
                3850.0,
                None,
                None,
            ),
            (
                parse_date("2021-03"),
                2021,
                "P1",
                3,
                100,
                11000.0,
                8800.0,
                6600.0,
                None,
                None,
                None,
            ),
            (
                parse_date("2021-04"),
                2021,
                "P9",
                1,
                100,
                1000.0,
                900.0,
                700.0,
                330.0,
                370 / 7,
                370.0,
            ),
        ],
    )


def test_duplicate_join_keys_fan_out_and_null_keys_do_not_match(spark):
    rows = {
        SALES: [("2021-01", "P1", 1, 2), ("2021-01", None, 1, 3)],
        PRICES: [("P1", 2021, 10), ("P1", 2021, 11), (None, 2021, 99)],
    }
    result = sales_pnl(spark, to_dataframes(spark, rows)).select(
        "sold_quantity", "gross_sales"
    )
    assert_same_rows(result, [(2, 20.0), (2, 22.0), (3, None)])


def test_top_three_includes_unsold_categories_and_breaks_ties_by_name(spark, example):
    assert_same_rows(
        top_categories_by_revenue(spark, example),
        [
            (2020, 1, "Alpha", 0.1),
            (2020, 2, "Beta", 0.0),
            (2020, 2, "Delta", 0.0),
            (2021, 1, "Alpha", 0.132),
            (2021, 2, "Beta", 0.02),
            (2021, 2, "Delta", 0.02),
        ],
    )
    assert_same_rows(
        top_categories_by_profit(spark, example).where("fiscal_year = 2021"),
        [
            (2021, 1, "Alpha", 0.0407),
            (2021, 2, "Beta", 0.005),
            (2021, 3, "Delta", 0.003),
        ],
    )


def test_margins_are_ratios_of_sums(spark, example):
    margins = {
        (row.category, row.fiscal_year): row[2:]
        for row in category_margins(spark, example).collect()
    }
    assert len(margins) == 6
    assert margins["Alpha", 2021] == pytest.approx(
        (
            0.000132,
            0.04015,
            0.132,
            0.0836,
            0.0407,
            99.9,
            69.5833,
            30.8333,
            48.6842,
            93.1350,
        ),
        rel=1e-5,
    )
    assert margins["Beta", 2020][5:9] == (0, 0, 0, 0)
    assert margins["Gamma", 2021][-1] == pytest.approx(-11.4416, rel=1e-5)


def test_weighting_multiplies_unit_costs_by_quantity(spark, example):
    alpha = (
        category_margins(spark, example, weighted=True)
        .where("category = 'Alpha' AND fiscal_year = 2021")
        .first()
    )
    assert (
        alpha.manufacturing_cost_millions,
        alpha.manufacturing_gross_margin_pct,
    ) == pytest.approx((0.0396, 70))


@pytest.mark.parametrize("year", [0, 2019, 123_456])
def test_ranking_is_empty_for_year_without_sales(spark, example, year):
    assert profit_share_ranking(spark, example, year).collect() == []


def test_unit_costs_exclude_unknown_products(spark, example):
    costs = sorted(top_unit_costs(spark, example).collect())
    assert (len(costs), tuple(costs[0])) == (6, (1, "Gamma", 2021, 40.0))


@pytest.fixture(scope="module")
def prepared(spark, example, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("prepared"))
    prepare_dataset(spark, example, location)
    return location


@pytest.mark.parametrize(
    "report",
    [
        category_margins,
        profit_share_ranking,
        sales_trend,
        fiscal_year_to_date,
        partial(mix_adjusted_margins, sweeps=2),
    ],
)
def test_reports_match_on_prepared_and_raw_datasets(spark, example, prepared, report):
    assert_same_rows(report(spark, prepared), report(spark, example))


def test_reports_requiring_lookups_reject_prepared_dataset(spark, prepared):
    with pytest.raises(SchemaError, match="raw tables"):
        gross_to_net_bridge(spark, prepared)
    with pytest.raises(SchemaError, match="already priced"):
        orphan_deductions(spark, prepared)


@pytest.fixture(scope="module")
def knife_edge(spark):
    """Build tables whose amounts cancel or tie in decimal arithmetic but not in binary floating point."""
    sales = [
        ("2021-01", "even", 1, 3),
        ("2021-01", "free", 2, 7),
        ("2021-01", "dear", 2, 1),
    ]
    rows = {
        SALES: sales,
        PRICES: [("even", 2021, "0.1"), ("free", 2021, "0.1"), ("dear", 2021, "0.3")],
        UNIT_COSTS: [("even", 2021, "0.057"), ("free", 2021, 0), ("dear", 2021, 0)],
        PRE_INVOICE: [(1, 2021, "0.1"), (2, 2021, "0.1")],
        POST_INVOICE: [
            (*sale[:3], "0.2", "0.7" if sale[1] == "free" else "0.1") for sale in sales
        ],
        CUSTOMERS: [(1, "North"), (2, "North")],
        FREIGHT: EXAMPLE[FREIGHT],
    }
    return to_dataframes(spark, rows)


def test_exact_tie_is_broken_by_lowest_customer_code(spark, knife_edge):
    result = top_customers_per_market(spark, knife_edge).select(
        "customer_position", "customer_code", "market_share_pct"
    )
    assert_same_rows(result, [(1, 1, 50.0), (2, 2, 50.0)])
