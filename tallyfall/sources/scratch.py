"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyfall.errors import ConfigurationError
from tallyfall.session import is_local
from tallyfall.sources.files import HadoopFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tallyfall-")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return HadoopFolder(spark, get_checkpoint_dir(spark)).create_temporary(
        f"tallyfall-{purpose}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back.

    This truncates the lineage like ``checkpoint()``, but the copy is columnar and has a known size, which
    Spark uses to choose downstream join strategies.
    """
    return _write_and_reload(
        df.sparkSession, df, create_scratch_dir(df.sparkSession, "step")
    )


@contextmanager
def materialized(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df``, read it back with ``spark`` and delete the copy on exit. Intended for long-running jobs."""
    with HadoopFolder(spark, get_checkpoint_dir(spark)).temporary(
        "tallyfall-step"
    ) as temp_dir:
        yield _write_and_reload(spark, df, temp_dir)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames. All copies are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(spark, df))


@contextmanager
def iterations(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames in a loop.

    Each copy is deleted once the next is written, and the last is deleted when the context exits.
    """
    with ExitStack() as stack:

        def materialize_next(df: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(materialized(spark, df))

        yield materialize_next


def _write_and_reload(spark: SparkSession, df: DataFrame, temp_dir: str) -> DataFrame:
    df.write.parquet(f"{temp_dir}/rows")
    return spark.read.schema(df.schema).parquet(f"{temp_dir}/rows")
