"""Source-to-target reconciliation, computing metrics for multiple tables in a single query."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyfall.errors import require_same_count
from tallyfall.operators.joins import union_all
from tallyfall.sources.base import Tables
from tallyfall.sources.literals import create_local_dataframe


def summarise_tables(
    tables: Tables,
    selector: Callable[[DataFrame], Sequence[Column]],
    *aggregates: Column
) -> DataFrame:
    """Return ``table_name``, ``row_count``, ``column_list`` and ``aggregates`` for each table, including empty ones.

    ``selector`` returns the columns that the aggregates need from a table.
    """
    projections = [
        table.select(F.lit(name).alias("table_name"), *selector(table))
        for name, table in tables.items()
    ]
    metadata = create_local_dataframe(
        projections[0].sparkSession,
        [(name, ",".join(table.columns)) for name, table in tables.items()],
        "table_name string, column_list string",
    )
    metrics = (
        union_all(projections)
        .groupBy("table_name")
        .agg(F.count("*").alias("row_count"), *aggregates)
    )
    summary = metadata.join(metrics, "table_name", "left").fillna(0, "row_count")
    return summary.select(
        "table_name", "row_count", "column_list", *metrics.columns[2:]
    )


def column_or_null(table: DataFrame, name: str, data_type: str) -> Column:
    """Return the named column cast to ``data_type``, or a typed null if the column is missing."""
    return (
        (F.col(name) if name in table.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
    )


def count_rows(tables: Tables) -> dict[str, int]:
    """Return the row count of each table."""
    names = list(tables)
    tagged_rows = union_all(
        tables[name].select(F.lit(index).alias("number"))
        for index, name in enumerate(names)
    )
    counts = dict(tagged_rows.groupBy("number").count().collect())
    return {name: counts.get(index, 0) for index, name in enumerate(names)}


def observe_row_count(observation: Observation, table: DataFrame) -> DataFrame:
    """Attach ``observation`` so that writing the table records its row count as ``rows``, avoiding an extra scan."""
    return table.observe(observation, F.count("*").alias("rows"))


def reconcile_counts(
    sources: Tables, targets: Tables, source_counts: dict[str, int] | None = None
) -> dict[str, int]:
    """Validate that each target has the same row count as its source, and return the source counts.

    Targets are always read back. Sources are counted unless ``source_counts`` is provided.
    """
    expected = source_counts or count_rows(sources)
    actual = count_rows({name: targets[name] for name in sources})
    for name, row_count in expected.items():
        require_same_count(name, row_count, actual[name])
    return expected


def validate_row_counts(label: str, source: DataFrame | int, *parts: DataFrame) -> None:
    """Validate that the combined row count of ``parts`` matches ``source``, a DataFrame or a known row count."""
    to_count = {} if isinstance(source, int) else {"whole": source}
    counts = count_rows(
        to_count | {"parts": union_all(part.select() for part in parts)}
    )
    require_same_count(label, counts.get("whole", source), counts["parts"])
