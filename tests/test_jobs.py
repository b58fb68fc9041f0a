"""Tests for persisted job outputs, failure recovery and idempotency."""

import pytest

from tallyfall.errors import SchemaError
from tallyfall.jobs import changes
from tallyfall.jobs.changes import merge_sales_corrections, restate_pnl_for_prices
from tallyfall.jobs.prepare import (
    conform_deductions,
    keyed_fact_layout,
    narrow_quantities,
    prepare_dataset,
)
from tallyfall.jobs.refresh import refresh_all_stages
from tallyfall.jobs.waterfall import (
    Load,
    backfill_fixed_point_sales,
    incremental_pnl_load,
    validated_sales_pnl,
)
from tallyfall.operators.waterfall import WATERFALL, WATERFALL_COLUMNS
from tallyfall.plans.pnl import sales_pnl
from tallyfall.schemas import (
    CORRECTIONS,
    FREIGHT,
    POST_INVOICE,
    PRE_INVOICE,
    PRICE_REVISIONS,
    PRICES,
    SALES,
)
from tallyfall.sources import open_tables
from tallyfall.sources.store import TableStore, get_quarantine_table_name
from tests.datasets import EXAMPLE, to_dataframes
from tests.support import assert_same_rows, parse_date, get_executed_plan


def stop(*args):
    raise InterruptedError


def test_prepare_dataset_records_data_loss_counts(spark, output):
    rows = {
        POST_INVOICE: [
            (None, "P1", 1),
            ("2021-01", "P1", "n/a"),
            ("2021-01", "P1", None),
        ],
        PRE_INVOICE: [("1.0",)] * 2,
    }
    prepare_dataset(spark, to_dataframes(spark, rows), output)
    dataset = TableStore(spark, output).current()
    assert len(dataset) == 11
    assert dataset.notes["losses"] == {
        "unreadable customer codes in pre_invoice_deductions": 2,
        "unreadable customer codes in post_invoice_deductions": 1,
        "undated rows in post_invoice_deductions": 1,
    }


def test_refresh_writes_nothing_if_sources_are_incomplete(spark, example, tmp_path):
    tables = {name: table for name, table in example.items() if name != FREIGHT} | {
        SALES: example[SALES].drop("date")
    }
    with pytest.raises(
        SchemaError,
        match="table freight_cost is missing; fact_sales_monthly: column date is missing",
    ):
        refresh_all_stages(spark, tables, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_rejected_deductions_preserve_raw_values(spark, output):
    rows = [
        ("2021-01", "P1", " 007", 0, 1),
        ("2021-01", "P1", "C-7", 0, 0),
        ("2021-01", "P1", "7", 0, "1.5"),
    ]
    conform_deductions(spark, to_dataframes(spark, {POST_INVOICE: rows}), output)
    output_tables = open_tables(spark, output)
    assert_same_rows(output_tables[POST_INVOICE].select("customer_code"), [(7,)])
    rejected_df = output_tables[get_quarantine_table_name(POST_INVOICE)].select(
        "raw_customer_code", "reject_reason"
    )
    assert_same_rows(
        rejected_df, [("C-7", "bad_customer_code"), ("7", "rate_out_of_range")]
    )


def test_quantities_are_downcast_without_overflow(spark, output):
    quantities = [-32769, -32768, None, 32767, 32768]
    tables = to_dataframes(
        spark,
        {SALES: [("2021-01", "P1", 2**40, units, "Gear") for units in quantities]},
    )
    narrow_quantities(spark, tables, output)
    output_tables = open_tables(spark, output)
    assert ("sold_quantity", "smallint") in output_tables[SALES].dtypes
    assert_same_rows(
        output_tables[SALES].select("customer_code", "sold_quantity"),
        [(2**40, n) for n in quantities[1:4]],
    )
    assert_same_rows(
        output_tables[get_quarantine_table_name(SALES)],
        tables[SALES].where("sold_quantity IN (-32769, 32768)"),
    )


def test_keyed_layout_supports_partition_pruning_and_predicate_pushdown(
    spark, small_sample, output, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    keyed_fact_layout(spark, small_sample, output)
    sales_2021_df = open_tables(spark, output)[SALES].where("fiscal_year = 2021")
    codes = [
        row.product_code
        for row in sales_2021_df.where("product_code IS NOT NULL").collect()
    ]
    assert codes == sorted(codes)
    plan = get_executed_plan(
        sales_2021_df.where(sales_2021_df.product_code == codes[0])
    )
    assert (
        "= 2021)]"
        in plan.partition("PartitionFilters:")[2].partition("PushedFilters")[0]
    )
    assert f"EqualTo(product_code,{codes[0]})" in plan


def test_validation_allows_duplicates_but_quarantines_conflicts(spark, output):
    prices = [*EXAMPLE[PRICES], ("P1", 2021, 110), ("P1", 2021, None), ("P3", 2021, 51)]
    validated_sales_pnl(spark, to_dataframes(spark, EXAMPLE | {PRICES: prices}), output)
    output_tables = open_tables(spark, output)
    assert output_tables[WATERFALL].count() == 6
    assert_same_rows(
        output_tables[get_quarantine_table_name(WATERFALL)].select(
            "product_code", "status", "failed_lookup"
        ),
        [
            ("P2", "missing", PRICES),
            ("P3", "conflict", PRICES),
            ("P1", "missing", POST_INVOICE),
            ("P1", "missing", FREIGHT),
        ],
    )


def test_backfill_rerun_overwrites_amounts(spark, example, output):
    first_df = backfill_fixed_point_sales(spark, example, output)
    second_df = backfill_fixed_point_sales(
        spark, to_dataframes(spark, EXAMPLE | {PRICES: [("P9", 2021, 20)]}), output
    )
    assert (second_df.columns, second_df.count()) == (first_df.columns, 10)
    backfilled_df = second_df.where("gross_sale IS NOT NULL").select(
        "gross_sale", "net_invoice_sale", "net_sale"
    )
    assert_same_rows(backfilled_df, [(2000, 1800, 1400)])


def test_incremental_load_fully_overwrites_only_months_in_range(spark, output):
    def run_loads(sale_dates, *loads):
        tables = to_dataframes(
            spark, {SALES: [(date, "P1", 1, 1) for date in sale_dates]}
        )
        return incremental_pnl_load(spark, tables, output, loads).select(
            "month_start", "load_number", "pnl_rows"
        )

    run_loads(
        [None, "2021-01-31", "2021-02-01", "2021-03-01", "2021-04-01"],
        Load(1, undated=True),
    )
    reload = Load(2, parse_date("2021-02-15"), parse_date("2021-03-02"))
    assert_same_rows(
        run_loads(
            ["2021-01-01", "2021-01-01", "2021-03-31", "2021-03-31"], reload, reload
        ),
        [
            (None, 1, 1),
            (parse_date("2021-01"), 1, 1),
            (parse_date("2021-03"), 2, 2),
            (parse_date("2021-04"), 1, 1),
        ],
    )


_SALES_TO_CORRECT = [
    ("2021-01", "P1", 1, 5),
    ("2021-01", "P1", 1, 6),
    ("2021-01", "P2", 1, 7),
    ("2019-01", "P3", 1, 8),
]
_NEWER_CORRECTIONS = [
    (3, "2021-03-01", "upsert", "2021-01", "P1", 1, 50),
    (4, "2021-03-01", "delete", "2021-01", "P2", 1),
]
_OLDER_CORRECTIONS = [
    (9, "2021-02-01", "upsert", "2021-01", "P1", 1, 40),
    (2, "2021-03-01", "upsert", "2021-01", "P2", 1, 70),
    (7, "2021-04-01", "hold", "2021-01", "P1", 1, 1),
]


def test_late_and_duplicate_corrections_do_not_revert_newer_changes(spark, output):
    for batch in (
        _NEWER_CORRECTIONS,
        _OLDER_CORRECTIONS,
        _NEWER_CORRECTIONS * 2 + _OLDER_CORRECTIONS,
        _NEWER_CORRECTIONS,
    ):
        merged_df = merge_sales_corrections(
            spark,
            to_dataframes(spark, {SALES: _SALES_TO_CORRECT, CORRECTIONS: batch}),
            output,
        )
        assert_same_rows(
            merged_df.select("product_code", "sold_quantity", "change_id"),
            [("P1", 50, 3), ("P3", 8, None)],
        )
    rejected_df = open_tables(spark, output)[get_quarantine_table_name(CORRECTIONS)]
    assert_same_rows(
        rejected_df.select("change_id", "reject_reason"), [(7, "unknown_kind")]
    )


def test_interrupted_merge_leaves_table_readable_and_can_be_retried(
    spark, output, monkeypatch
):
    tables = to_dataframes(
        spark, {SALES: _SALES_TO_CORRECT, CORRECTIONS: _NEWER_CORRECTIONS}
    )
    original_merge_into = changes.merge_into
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            changes, "merge_into", lambda *args: stop(original_merge_into(*args))
        )
        merge_sales_corrections(spark, tables, output)
    assert open_tables(spark, output)[SALES].count() == 4
    assert merge_sales_corrections(spark, tables, output).count() == 2


def test_restatement_matches_full_recompute_and_is_idempotent(spark, output):
    revisions = [
        (1, "2021-05-02", "P1", 2021, 120),
        (2, "2021-05-01", "P1", 2021, 90),
        (3, "2021-05-01", "P2", 2020, 45),
    ]
    tables = to_dataframes(spark, EXAMPLE | {PRICE_REVISIONS: revisions})
    prices = [price for price in EXAMPLE[PRICES] if price[:2] != ("P1", 2021)] + [
        ("P1", 2021, 120),
        ("P2", 2020, 45),
    ]
    revised_tables = to_dataframes(spark, EXAMPLE | {PRICES: prices})

    report_df = restate_pnl_for_prices(spark, tables, output)
    output_tables = open_tables(spark, output)
    assert_same_rows(output_tables[PRICES], revised_tables[PRICES])
    assert_same_rows(
        output_tables[WATERFALL].select(*WATERFALL_COLUMNS),
        sales_pnl(spark, revised_tables),
    )

    assert_same_rows(restate_pnl_for_prices(spark, tables, output), report_df)
    assert set(open_tables(spark, output)[WATERFALL].inputFiles()) == set(
        output_tables[WATERFALL].inputFiles()
    )
