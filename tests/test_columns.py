"""Tests that inventory and profiling queries use each table's actual schema rather than the declared one."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tallyfall.jobs.prepare import prepare_dataset
from tallyfall.plans.inventory import column_name_index
from tallyfall.plans.profiles import column_sizes, profile_tables, suggest_types
from tallyfall.schemas import PRODUCTS
from tallyfall.sources import open_tables
from tests.datasets import EXAMPLE, to_arrow_table, write_parquet_tables


def test_undeclared_column_is_indexed_profiled_and_preserved(spark, tmp_path, output):
    data_dir = write_parquet_tables(tmp_path / "data", EXAMPLE)
    products = to_arrow_table(PRODUCTS, EXAMPLE[PRODUCTS]).append_column(
        "colour", pa.array(["red"] * 4 + [None])
    )
    pq.write_table(products, f"{data_dir}/{PRODUCTS}.parquet")

    def get_colour_row(query) -> tuple:
        return tuple(query(spark, data_dir).where("column_name = 'colour'").first())

    assert get_colour_row(column_name_index) == ("colour", 1, PRODUCTS)
    assert get_colour_row(profile_tables) == (PRODUCTS, "colour", 5, 1, 1, "red", "red")
    assert get_colour_row(column_sizes)[2:] == (12, 7)
    assert get_colour_row(suggest_types)[-1] == "category"
    prepare_dataset(spark, data_dir, output)
    assert "colour" in open_tables(spark, output)[PRODUCTS].columns


def test_column_index_raises_on_invalid_parquet_file(spark, tmp_path):
    data_dir = write_parquet_tables(tmp_path, EXAMPLE)
    # Deliberately corrupted for this test.
    Path(data_dir, f"{PRODUCTS}.parquet").write_text("not parquet")
    with pytest.raises(Py4JJavaError, match="not a Parquet file"):
        column_name_index(spark, data_dir)
