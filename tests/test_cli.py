"""Tests for the command-line interface."""

from tallyfall.cli import build_parser, main
from tallyfall.jobs.waterfall import Load
from tests.datasets import EXAMPLE, write_parquet_tables
from tests.support import assert_same_rows, parse_date


def test_help_lists_queries_jobs_models_and_streams():
    help_text = build_parser().format_help()
    assert all(
        name in help_text
        for name in (
            "sales_pnl",
            "refresh_all_stages",
            "demand_model",
            "stream_sales_pnl",
        )
    )


def test_option_types_are_inferred_from_defaults():
    def parse(command):
        return build_parser().parse_args([*command.split(), "--data", "anywhere"])

    assert parse("category_year_matrix --years 2020 2021").years == [2020, 2021]
    assert parse("category_margins --weighted").weighted is True
    assert parse("sales_anomalies --z-limit 2.5").z_limit == 2.5
    loads = parse(
        "incremental_pnl_load --loads 1::2021-12-31:undated 2:2021-09-01:"
    ).loads
    assert loads == [
        Load(1, None, parse_date("2021-12-31"), undated=True),
        Load(2, parse_date("2021-09"), None),
    ]


def test_save_option_writes_result_to_parquet(spark, tmp_path, output):
    data_dir = write_parquet_tables(tmp_path / "data", EXAMPLE)
    assert (
        main(
            [
                "top_categories_by_revenue",
                "--data",
                data_dir,
                "--k",
                "1",
                "--save",
                output,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output), [(2020, 1, "Alpha", 0.1), (2021, 1, "Alpha", 0.132)]
    )


def test_run_sql_prints_query_result(spark, tmp_path, capsys):
    query = "SELECT sum(sold_quantity) FROM fact_sales_monthly WHERE fiscal_year = 2020"
    assert (
        main(
            [
                "run_sql",
                "--data",
                write_parquet_tables(tmp_path / "data", EXAMPLE),
                "--statement",
                query,
            ]
        )
        == 0
    )
    assert "1100" in capsys.readouterr().out


def test_missing_table_is_reported_without_traceback(spark, tmp_path, caplog):
    assert main(["prepare_dataset", "--data", str(tmp_path)]) == 1
    assert "table dim_customer is missing" in caplog.text
    assert main(["sales_pnl", "--data", str(tmp_path)]) == 1
    assert "Path does not exist" in caplog.text
