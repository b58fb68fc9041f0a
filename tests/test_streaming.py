"""Test streaming tables with late-arriving data, restarts and replayed batches."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyfall.operators import joins
from tallyfall.plans.pnl import sales_pnl
from tallyfall.schemas import (
    CORRECTIONS,
    CUSTOMERS,
    FORECASTS,
    POST_INVOICE,
    PRE_INVOICE,
    SALES,
)
from tallyfall.sources.files import HadoopFolder
from tallyfall.sources.store import get_quarantine_table_name
from tallyfall.streaming import runner
from tallyfall.streaming.corrections import (
    stream_correction_state,
    stream_daily_corrections,
)
from tallyfall.streaming.deductions import stream_deduction_match
from tallyfall.streaming.runner import read_parquet_stream
from tallyfall.streaming.sales import (
    stream_category_revenue,
    stream_forecast_overruns,
    stream_sales_pnl,
)
from tests.datasets import (
    EXAMPLE,
    to_arrow_table,
    to_dataframes,
    generate_dirty_rows,
    write_parquet_tables,
)
from tests.support import assert_same_rows, parse_date, get_executed_plan, rows_moved


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one Parquet file per list of rows and streams one file per batch."""

    def write_and_stream(table, *batches, mtime=None):
        folder = tmp_path / table
        folder.mkdir(exist_ok=True)
        for rows in batches:
            file = folder / f"{uuid.uuid4().hex}.parquet"
            pq.write_table(to_arrow_table(table, rows), file)
            if mtime:
                os.utime(file, (mtime, mtime))
        return read_parquet_stream(spark, str(folder), table, files_per_batch=1)

    return write_and_stream


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a stream and fails it just before or after it publishes its first batch."""
    create_text = HadoopFolder.create_text

    def run_until_failure(start_stream, published):
        def create_text_with_failure(folder, name, text):
            is_batch_commit = "last_batch" in text
            if published or not is_batch_commit:
                create_text(folder, name, text)
            if is_batch_commit:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(HadoopFolder, "create_text", create_text_with_failure)
            start_stream().drained()

    return run_until_failure


@pytest.mark.parametrize("published", [False, True])
def test_waterfall_is_appended_exactly_once(
    spark, example, deliver, crash, output, published
):
    initial_rows = EXAMPLE[SALES][1:]
    late_rows = [EXAMPLE[SALES][0], EXAMPLE[SALES][1], (None, None, 1, 5)]
    crash(
        lambda: stream_sales_pnl(deliver(SALES, initial_rows), example, output),
        published,
    )
    streamed_df = stream_sales_pnl(deliver(SALES, late_rows), example, output).drained()
    assert_same_rows(
        streamed_df,
        sales_pnl(
            spark, to_dataframes(spark, EXAMPLE | {SALES: initial_rows + late_rows})
        ),
    )


def test_late_file_updates_top_three_for_its_fiscal_year(example, deliver, output):
    assert (
        stream_category_revenue(deliver(SALES), example, output).drained().collect()
        == []
    )
    stream_category_revenue(deliver(SALES, EXAMPLE[SALES]), example, output).drained()
    late_sales = deliver(SALES, [("2020-10", "P4", 1, 1)], mtime=86_400)
    assert_same_rows(
        stream_category_revenue(late_sales, example, output).drained(),
        [
            (2020, "Alpha", 1, 100000.0, True),
            (2021, "Alpha", 4, 132000.0, True),
            (2021, "Gamma", 2, 20050.0, True),
            (2021, "Beta", 1, 20000.0, True),
            (2021, "Delta", 1, 20000.0, False),
        ],
    )


def test_alerts_are_raised_updated_and_retracted(spark, deliver, crash, output):
    forecasts = to_dataframes(
        spark,
        {
            FORECASTS: [("2021-01", code, None, 10) for code in "ABC"]
            + [("2021-01", "D", 1, 0)]
        },
    )

    def start_stream(*batches):
        return stream_forecast_overruns(deliver(SALES, *batches), forecasts, output)

    def get_alerts(*batches):
        return (
            start_stream(*batches).drained().select("product_code", "excess_quantity")
        )

    units_sold = {"A": 16, "B": 16, "C": 15, "D": 99}
    crash(
        lambda: start_stream(
            [("2021-01-15", code, 1, units) for code, units in units_sold.items()]
        ),
        published=True,
    )
    assert_same_rows(get_alerts(), [("A", 6), ("B", 6)])
    next_batch = [
        ("2021-01-31", "A", 2, -1),
        ("2021-01", "B", 2, 4),
        ("2021-01", "C", None, 1),
    ]
    assert_same_rows(get_alerts(next_batch), [("B", 10), ("C", 6)])


_DELETE = (5, "2021-09-01T00:00:00", "delete", "2021-08", "P1", 1, 3)
_UPSERT = (6, "2021-08-31T23:59:59", "upsert", "2021-07", "P2", 1, 8)
_OLDER_UPSERT = (9, "2021-08-31T12:00:00", "upsert", "2021-08", "P1", 1, 4)
_INVALID = (7, "2021-09-01T08:00:00", "upsert", "2021-08", "P1", 1, None)


def test_out_of_order_upsert_does_not_restore_deleted_key(deliver, crash, output):
    crash(
        lambda: stream_correction_state(
            deliver(CORRECTIONS, [_DELETE, _UPSERT, _INVALID]), output
        ),
        published=True,
    )
    live_table = stream_correction_state(
        deliver(CORRECTIONS, [_OLDER_UPSERT, _DELETE, _INVALID]), output
    )
    state_df = live_table.drained().select(
        "product_code", "change_id", "is_deleted", "sold_quantity", "change_count"
    )
    assert_same_rows(state_df, [("P1", 5, True, None, 2), ("P2", 6, False, 8, 1)])
    rejected_df = live_table.store.current()[get_quarantine_table_name(CORRECTIONS)]
    assert_same_rows(
        rejected_df.select("change_id", "reject_reason"), [(7, "missing_quantity")]
    )


def test_corrections_are_deduplicated_and_counted_by_utc_day(deliver, output):
    stream_daily_corrections(
        deliver(CORRECTIONS, [_DELETE, _UPSERT, _UPSERT, _INVALID]), output
    ).drained()
    daily_df = stream_daily_corrections(
        deliver(CORRECTIONS, [_OLDER_UPSERT, _DELETE, _INVALID]), output
    ).drained()
    assert_same_rows(
        daily_df,
        [
            (parse_date("2021-08-31"), 2, 0, 0, 0),
            (parse_date("2021-09-01"), 0, 1, 1, 1),
        ],
    )


@pytest.mark.parametrize("date", ["2021-01-01", "1582-10-10"])
def test_sales_and_deductions_join_regardless_of_arrival_order(deliver, output, date):
    def get_matches(sales, deductions):
        sales = deliver(SALES, [(date, code, 7, units) for code, units in sales])
        deductions = deliver(
            POST_INVOICE, [(date, code, customer) for code, customer in deductions]
        )
        return (
            stream_deduction_match(sales, deductions, output)
            .drained()
            .select("product_code", "sold_quantity")
        )

    initial_df = get_matches(
        [("both", 1), ("sale first", 2), (None, 3)],
        [("both", "7"), ("sale last", " 07"), (None, "7")],
    )
    assert_same_rows(initial_df, [("both", 1)])
    updated_df = get_matches(
        [("sale last", 4), ("both", None)],
        [("sale first", "7"), ("both", "7"), ("both", "7.0")],
    )
    assert_same_rows(
        updated_df,
        [("both", 1), ("both", None)] * 2 + [("sale first", 2), ("sale last", 4)],
    )


@pytest.mark.parametrize("stream", ["waterfall", "matches", "corrections", "overruns"])
def test_small_late_batch_writes_and_shuffles_few_rows(
    spark, deliver, configure, tmp_path, output, stream
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = [
        (month, f"P{number}", 1)
        for month in ("2020-01", "2020-08", "2021-03")
        for number in range(1_000)
    ]
    lookups = {
        POST_INVOICE: [(*key, 0.1, 0) for key in keys],
        FORECASTS: [(*key, 1) for key in keys],
    }
    data = write_parquet_tables(tmp_path / "data", EXAMPLE | lookups)

    def run_batch(batch_keys, first_id):
        sales = deliver(SALES, [(*key, 9) for key in batch_keys])
        changes = [
            (first_id + n, "2021-04-01T00:00:00", "upsert", *key, 9)
            for n, key in enumerate(batch_keys)
        ]
        stream_factories = {
            "waterfall": lambda: stream_sales_pnl(sales, data, output),
            "matches": lambda: stream_deduction_match(
                sales, deliver(POST_INVOICE, batch_keys), output
            ),
            "corrections": lambda: stream_correction_state(
                deliver(CORRECTIONS, changes), output
            ),
            "overruns": lambda: stream_forecast_overruns(sales, data, output),
        }
        return stream_factories[stream]().drained()

    assert run_batch(keys, 0).count() == len(keys)
    with rows_moved(spark) as metrics:
        run_batch([keys[0], *keys[-4:]], len(keys))
    assert 0 < metrics["written"] <= 50 and metrics["shuffled"] <= 100


def test_large_batches_shuffle_only_matching_deductions_and_partition_by_customer_once(
    spark, deliver, configure, monkeypatch, tmp_path, output
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "_FEW_ROWS", 10)
    customers = range(50)
    keys = [
        ("2021-01", f"P{number}", customer)
        for number in range(120)
        for customer in customers
    ]
    rows = {
        SALES: [(*key, 9) for key in keys],
        POST_INVOICE: [(*key, 0.1, 0) for key in keys],
        PRE_INVOICE: [(customer, 2021, 0.2) for customer in customers],
        CUSTOMERS: [(customer, "North") for customer in customers],
    }
    data = write_parquet_tables(tmp_path / "data", EXAMPLE | rows)
    with rows_moved(spark) as metrics:
        streamed_df = stream_sales_pnl(
            deliver(SALES, *(rows[SALES][n::3] for n in range(3))), data, output
        ).drained()
    assert_same_rows(streamed_df, sales_pnl(spark, data))
    # Deductions shuffle once. Sales shuffle by customer, by product and, since even freight is not broadcast, by market.
    assert metrics["shuffled"] < 4.5 * len(keys) and metrics["written"] < 3.5 * len(
        keys
    )


def test_large_batches_avoid_redundant_scans(
    spark, deliver, configure, monkeypatch, tmp_path, output
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "_FEW_ROWS", 10)
    keys = [
        ("2021-01", f"P{number}", customer)
        for number in range(120)
        for customer in range(50)
    ]
    rows = {
        SALES: [(*key, 9) for key in keys],
        POST_INVOICE: [(*key, 0.1, 0) for key in keys],
        PRE_INVOICE: [(customer, 2021, 0.2) for customer in range(50)],
    }
    data = write_parquet_tables(tmp_path / "data", EXAMPLE | rows)
    with rows_moved(spark) as metrics:
        stream_sales_pnl(
            deliver(SALES, *(rows[SALES][n::3] for n in range(3))), data, output
        ).drained()
    # Sales are stored, then read for the month list, key filter, skew detection and join.
    # Deductions are staged, profiled and joined three times.
    assert metrics["read"] < 10.5 * len(keys)


def test_streamed_waterfall_handles_empty_batches_null_keys_and_missing_deductions(
    spark, deliver, configure, monkeypatch, tmp_path, output
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "_FEW_ROWS", 10)
    null_key_sales = [(None, None, None, 1)] * 11
    unmatched_sales = [("2021-07", "P1", 1, 1)] * 11 + [("2021-07", "P1", None, 1)]
    data = write_parquet_tables(
        tmp_path / "data",
        EXAMPLE | {SALES: null_key_sales + unmatched_sales, CUSTOMERS: []},
    )
    streamed_df = stream_sales_pnl(
        deliver(SALES, [], null_key_sales, unmatched_sales), data, output
    ).drained()
    assert_same_rows(streamed_df, sales_pnl(spark, data))


def test_predicate_for_key_skewed_in_one_month_is_pushed_down(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    spark.range(2_000).selectExpr(
        "id DIV 100 AS month", "if(id < 50, 7, id) AS id"
    ).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    monthly_counts = joins.estimate_key_counts_by(df, "id", "month")
    assert (
        joins.build_skewed_key_predicate(
            [df], "id", [sum(monthly_counts.values(), joins.KeyCounts())]
        )
        is None
    )
    assert "EqualTo(id,7)" in get_executed_plan(
        df.where(
            joins.build_skewed_key_predicate(
                [df], "id", [monthly_counts[0] + monthly_counts[1]]
            )
        )
    )


@pytest.mark.parametrize("customer", [1, None])
def test_streamed_waterfall_handles_large_batches_with_customer_skew(
    spark, deliver, configure, monkeypatch, tmp_path, output, customer
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "_FEW_ROWS", 10)
    rows = generate_dirty_rows(seed=2)
    skewed_keys = [("2021-03", f"P{number}", customer) for number in range(1_000)]
    rows[SALES] += [(*key, 9) for key in skewed_keys]
    rows[POST_INVOICE] += [(*key, 0.1, 0) for key in skewed_keys]
    data = write_parquet_tables(tmp_path / "data", rows)
    sales = deliver(SALES, rows[SALES][::2], rows[SALES][1::2])
    assert_same_rows(
        stream_sales_pnl(sales, data, output).drained(), sales_pnl(spark, data)
    )


@pytest.mark.parametrize("stream", ["matches", "overruns"])
def test_batch_too_large_to_broadcast_avoids_shuffling_unrelated_keys(
    spark, deliver, configure, monkeypatch, tmp_path, output, stream
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "_FEW_ROWS", 10)
    keys = [("2021-01", f"P{number}", 1) for number in range(3_000)]
    data = write_parquet_tables(
        tmp_path / "data", EXAMPLE | {FORECASTS: [(*key, 1) for key in keys]}
    )
    deductions = deliver(POST_INVOICE, keys)

    def run_batch(batch_keys):
        sales = deliver(SALES, [(*key, 9) for key in batch_keys])
        if stream == "matches":
            return stream_deduction_match(sales, deductions, output).drained()
        return stream_forecast_overruns(sales, data, output).drained()

    run_batch(keys[:100])
    with rows_moved(spark) as metrics:
        result = run_batch(keys[100:200])
    assert_same_rows(result.select("product_code"), [key[1:2] for key in keys[:200]])
    assert metrics["shuffled"] < 1_000


@pytest.mark.parametrize(("words", "most_rows"), [(1_000, 1_700), (1, 10_000)])
def test_key_filter_has_no_false_negatives_when_saturated_or_types_differ(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr(joins, "_FEW_ROWS", 10)
    monkeypatch.setattr(joins, "_MOST_WORDS", words)
    keys_df = spark.range(1_000).selectExpr("int(id) AS id")
    filtered_rows = joins.prefilter_by_keys(
        spark.range(10_000), keys_df, ["id"], lambda df: df
    ).collect()
    assert {row.id for row in filtered_rows} >= set(range(1_000)) and len(
        filtered_rows
    ) <= most_rows


def test_detects_skewed_keys_in_any_table_including_null(spark):
    uniform_df = spark.range(1_000)
    skewed_dfs = [
        uniform_df.selectExpr(f"if(id < 500, {key}, id) AS id") for key in (7, "NULL")
    ]
    assert (
        joins.build_skewed_key_predicate([uniform_df, uniform_df.limit(0)], "id")
        is None
    )
    skewed_keys_df = uniform_df.union(skewed_dfs[1]).where(
        joins.build_skewed_key_predicate([uniform_df, *skewed_dfs], "id")
    )
    assert {row.id for row in skewed_keys_df.collect()} == {7, None}


def test_compaction_limits_folder_count_without_restoring_retracted_alerts(
    spark, deliver, output, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_FOLDERS", 2)
    codes = [f"P{number}" for number in range(2_000)]
    forecasts = to_dataframes(
        spark, {FORECASTS: [("2021-01", code, 1, 1) for code in codes]}
    )
    stream_forecast_overruns(
        deliver(SALES, [("2021-01", code, 1, 5) for code in codes]), forecasts, output
    ).drained()
    live_table = stream_forecast_overruns(
        deliver(SALES, *([("2021-01", code, 1, -5)] for code in codes[:4])),
        forecasts,
        output,
    )
    assert {row.product_code for row in live_table.drained().collect()} == set(
        codes[4:]
    )
    assert len(live_table.store.current().entries[live_table.name]["folders"]) <= 2
